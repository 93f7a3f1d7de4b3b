"""Current-state tables maintained from a feed of row versions (merge by id, latest wins).

Rows are dealt into buckets by a hash of their id. Each micro-batch reduces its own rows
to the latest version per id, reads only the buckets those ids fall into, merges them and
writes them to a new folder. Then a manifest, the list of every bucket's current folder, is
written; until it is complete, readers see the table as it was. So the cost of a
batch follows the batch, a stop at any point loses nothing, and readers never see half a
merge. Merging again gives the same rows, so a batch replayed after a stop does no harm.
Soft-deleted versions are kept as rows.

Folders that no manifest names any more are left in place for readers that still use them;
remove them with the retention job of your storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import latest_by_key
from ..session import new_work_dir
from ..sources.fs import exists, files_below, list_names
from ..sources.parquet import table_path
from ..sources.schemas import SCHEMAS
from .feed import run_to_end, stream_table

BUCKET = "id_bucket"
_MANIFEST = "bucket int, folder string, buckets int"
# The number of buckets is set when a table is created, from the size of its feed.
BUCKET_BYTES = 256 << 20
LEAST_BUCKETS = 16


def id_bucket(key: Column, buckets: int) -> Column:
    """The bucket of an id: a 64-bit hash modulo the bucket count."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_buckets(spark: SparkSession, table_dir: str) -> tuple[int, int, dict[int, str]]:
    """The newest complete manifest: its number, the table's number of buckets, and the folder
    of each bucket that has rows. One small row per bucket reaches the driver."""
    numbers = [n for n in list_names(spark, f"{table_dir}/manifests")
               if exists(spark, f"{table_dir}/manifests/{n}/_SUCCESS")]
    if not numbers:
        return 0, 0, {}
    rows = spark.read.schema(_MANIFEST).json(f"{table_dir}/manifests/{max(numbers)}").collect()
    return int(max(numbers)), rows[0]["buckets"], {r["bucket"]: r["folder"] for r in rows}


def _read(spark: SparkSession, table_dir: str, name: str, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(
        *[f"{table_dir}/data/{folder}/{BUCKET}={bucket}" for bucket, folder in folders.items()])


def read_current(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The merged table as of the last complete batch (empty before the first)."""
    return _read(spark, table_dir, name, current_buckets(spark, table_dir)[2])


def merge_batch(spark: SparkSession, batch: DataFrame, name: str, table_dir: str,
                key: str = "id", version: str = "date_modified",
                buckets: int = LEAST_BUCKETS) -> None:
    """Merge one batch of row versions into the current table in ``table_dir``; ``buckets``
    counts only when it creates the table."""
    columns = [f.name for f in SCHEMAS[name].fields]
    number, existing, folders = current_buckets(spark, table_dir)
    buckets = existing or buckets
    incoming = latest_by_key(batch.select(*columns), key, version).persist()
    try:
        touched = [r[0] for r in incoming.select(id_bucket(F.col(key), buckets)).distinct().collect()]
        if not touched:
            return
        current = _read(spark, table_dir, name, {b: f for b, f in folders.items() if b in set(touched)})
        rows = current.unionByName(incoming).withColumn(BUCKET, id_bucket(F.col(key), buckets))
        # One shuffle on the bucket serves both the merge (grouping by bucket and id is
        # satisfied by it) and the write: each bucket is written by one task, one file.
        merged = latest_by_key(rows.repartition(BUCKET), [BUCKET, key], version)
        folder = uuid.uuid4().hex
        merged.select(*columns, BUCKET).write.partitionBy(BUCKET).parquet(f"{table_dir}/data/{folder}")
        folders |= dict.fromkeys(touched, folder)
        (spark.createDataFrame([(b, f, buckets) for b, f in sorted(folders.items())], _MANIFEST).coalesce(1)
         .write.mode("overwrite").json(f"{table_dir}/manifests/{number + 1:012d}"))
    finally:
        incoming.unpersist()


def upsert_stream(spark: SparkSession, data_dir: str, name: str, table_dir: str,
                  key: str = "id", version: str = "date_modified",
                  buckets: int | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the feed of table ``name`` into the current table in ``table_dir``; returns it."""
    feed = stream_table(spark, data_dir, name, max_files_per_trigger)
    size = sum(size for _, size, _ in files_below(spark, table_path(data_dir, name)))
    buckets = buckets or max(LEAST_BUCKETS, size // BUCKET_BYTES)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, name, table_dir, key, version, buckets)

    run_to_end(feed.writeStream.foreachBatch(merge), f"{table_dir}/_checkpoint")
    return read_current(spark, table_dir, name)


def _upsert(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return upsert_stream(spark, data_dir, name, new_work_dir(spark, f"{name}-current"))


def totals_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecast_totals: the latest version of every totals row by id."""
    return _upsert(spark, data_dir, "forecast_totals")


def financials_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current financials: the latest version by id, nested assignments in their order."""
    return _upsert(spark, data_dir, "financials")


def targets_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current targets: the latest version of each target by id (surplus ids kept apart)."""
    return _upsert(spark, data_dir, "targets")


def roadmap_facts_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current forecast_roadmap: the latest version of each fact by id."""
    return _upsert(spark, data_dir, "forecast_roadmap")


def _latest_sql(select: str, table: str) -> str:
    return (f"select {select} from {table} "
            f"qualify row_number() over (partition by rtrim(id) order by date_modified desc) = 1")


# Reference SQL (DuckDB, raw tables as views): the latest version of every row by id.
TOTALS_CURRENT_UPSERT_SQL = _latest_sql(
    "rtrim(id) as id, rtrim(node_id) as node_id, rtrim(fdim_date_id) as fdim_date_id, "
    "* exclude (id, node_id, fdim_date_id)", "forecast_totals")
TARGETS_CURRENT_UPSERT_SQL = _latest_sql(
    "rtrim(id) as id, rtrim(node_id) as node_id, rtrim(timeperiod_id) as timeperiod_id, "
    "* exclude (id, node_id, timeperiod_id)", "targets")
FINANCIALS_CURRENT_UPSERT_SQL = _latest_sql(
    "rtrim(id) as id, year, quarter, revenue_type, amount, deleted, "
    "list_transform(budget_assignments, lambda a: struct_pack(node_id := rtrim(a.node_id), "
    "primary_assignment := a.primary_assignment, deleted := a.deleted)) as budget_assignments, "
    "date_modified", "financials")
ROADMAP_FACTS_CURRENT_UPSERT_SQL = _latest_sql(
    "rtrim(id) as id, rtrim(fdim_roadmap_id) as fdim_roadmap_id, rtrim(fdim_misc_id) as fdim_misc_id, "
    "case when misc is null then null else struct_pack(id := rtrim(misc.id), channel_id := misc.channel_id, "
    "deal_size_id := misc.deal_size_id, lio_indc := misc.lio_indc, deleted := misc.deleted) end as misc, "
    "revenue_type, fact_type, rtrim(manager_roadmap_id) as manager_roadmap_id, seller_amount_usd, "
    "manager_amount_usd, deleted, date_modified", "forecast_roadmap")
