"""Reading forecast tables as streams of row versions, and running streams to completion.

A table is either a folder of Parquet files (new files are new rows) or a single
Parquet file; the latter is streamed from its folder with a name filter. Rows carry
the declared schema and trimmed ids, exactly as the batch loader gives them, so the
checks run unchanged over a stream. Files count as new whatever their age.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ..sources.fs import is_dir
from ..sources.parquet import table_path, trim_ids
from ..sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``name`` of the snapshot folder as a streaming DataFrame (declared schema, trimmed ids)."""
    path = table_path(data_dir, name)
    # By default, files a week older than the newest one would be skipped: late deliveries.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return trim_ids(df, name)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, keeping progress in ``checkpoint``.

    A stopped run started again with the same checkpoint resumes from the last
    committed batch: sources are replayed from their recorded offsets, and every sink
    used here is idempotent per batch, so nothing is lost or doubled.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
