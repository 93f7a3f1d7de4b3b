"""Loading the forecast tables from Parquet with declared schemas.

Each table is read with its declared ``StructType`` (no inference), its id columns
lose their trailing blanks, and nothing else changes: no row is dropped or
de-duplicated, because repeated rows are part of what the checks report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .fs import files_below
from .schemas import ID_COLUMNS, NESTED_ID_FIELDS, SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def verify_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Fail when any stored file's columns or types differ from the declared ones. Only the
    files' footers are read, several at a time."""
    def check(file: str) -> None:
        stored = spark.read.parquet(file).schema
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(f"{file}: stored {_shape(stored)} differs from declared {_shape(declared)}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(check, [file for file, _, _ in files_below(spark, path)] or [path]))


def _trim_field(field: str):
    def trim(element):
        return element.withField(field, F.rtrim(element[field]))
    return trim


def trim_ids(df: DataFrame, name: str) -> DataFrame:
    """Right-trim the id columns of table ``name``, nested id fields included."""
    replaced = {col: F.rtrim(F.col(col)) for col in ID_COLUMNS.get(name, [])}
    for col, field in NESTED_ID_FIELDS.get(name, []):
        dtype = df.schema[col].dataType
        if isinstance(dtype, ArrayType):
            replaced[col] = F.transform(F.col(col), _trim_field(field))
        else:
            replaced[col] = F.col(col).withField(field, F.rtrim(F.col(col)[field]))
    return df.withColumns(replaced) if replaced else df


def read_raw(spark: SparkSession, data_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema, values exactly as stored."""
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    if verify:
        verify_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema and trimmed ids."""
    return trim_ids(read_raw(spark, data_dir, name, verify), name)


class ForecastTables(Mapping):
    """Lazily loaded forecast tables of one snapshot folder, by name.

    Ids are trimmed unless ``trim`` is false (values exactly as stored).
    """

    def __init__(self, spark: SparkSession, data_dir: str, verify: bool = False,
                 frames: Mapping[str, DataFrame] | None = None, trim: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.verify = verify
        self.trim = trim
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            raw = read_raw(self.spark, self.data_dir, name, self.verify)
            self._frames[name] = trim_ids(raw, name) if self.trim else raw
        return self._frames[name]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def register(self, names: Iterable[str] | None = None) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names or TABLES:
            self[name].createOrReplaceTempView(name)


def tables_of(spark: SparkSession, data_dir: str, verify: bool = False) -> ForecastTables:
    """The snapshot in ``data_dir`` as it is now: its files are listed anew for each call."""
    return ForecastTables(spark, data_dir, verify)


def raw_tables_of(spark: SparkSession, data_dir: str) -> ForecastTables:
    """Like :func:`tables_of`, with every value exactly as stored (ids not trimmed)."""
    return ForecastTables(spark, data_dir, trim=False)
