"""Sources: declared schemas, Parquet and JDBC loading, id trimming and view registration."""

from .parquet import (ForecastTables, SchemaMismatch, load_table, raw_tables_of, read_raw,
                      table_path, tables_of, trim_ids, verify_schema)
from .schemas import FIXED_SIZE_TABLES, ID_COLUMNS, MEASURES, SCHEMAS, TABLES

__all__ = ["ForecastTables", "SchemaMismatch", "load_table", "raw_tables_of", "read_raw",
           "table_path",
           "tables_of", "trim_ids", "verify_schema", "FIXED_SIZE_TABLES", "ID_COLUMNS",
           "MEASURES", "SCHEMAS", "TABLES"]
