"""Small file-system helpers over Hadoop's FileSystem API (local disk, HDFS, object stores).

The suite and the streaming jobs publish results by writing a marker after the data,
so readers only ever see complete outputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, time of change) of every data file at or below ``path``, in order; names
    that start with an underscore or a dot are not data."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found, listing = [], fs.listFiles(hpath, True)
    while listing.hasNext():
        status = listing.next()
        if not str(status.getPath().getName()).startswith(("_", ".")):
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
