"""Intermediate tables written once and read from several branches, and callers' columns kept out of the way."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared checkpoint folder and read
    back. Unlike a checkpoint, each reader then loads only the columns that it uses."""
    return _written(df, new_work_dir(df.sparkSession, purpose))


@contextmanager
def short_lived(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`stored`, for tables that nothing reads after the ``with`` block: yields a function
    of (df, name). The block's folder, new in each run, is removed at its end."""
    root = new_work_dir(spark, purpose)
    try:
        yield lambda df, name: _written(df, f"{root}/{name}")
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Jobs that run inside the block hand Python workers at most so many rows at a time, so
    that batches of long texts fit in memory."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside the block remove their shuffle files as soon as their result is written.
    Otherwise the files of all steps of a long job stay on the executors' disks until its end."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with its columns under names that no operator uses, and the column that now
    holds each of the old names. So a caller's columns may have any name."""
    names = [f"column {i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), dict(zip(docs.columns, map(F.col, names)))
