"""Spark session helpers shared by the command line, the tests and the streaming jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every ledgerlint job relies on. Adaptive execution re-plans joins at run
# time: it turns a sort-merge join into a broadcast join only when the measured side
# is below the broadcast threshold, coalesces small shuffle partitions and splits
# skewed ones (a catch-all node holds a large share of the totals rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Checkpoint files of intermediates that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlint",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with ledgerlint's defaults.

    ``master`` and ``shuffle_partitions`` are left to the cluster's own settings unless
    given. Size ``spark.sql.shuffle.partitions`` for the largest shuffle (its bytes over
    roughly 200 MB; tens of thousands at 100 TB): adaptive execution coalesces small
    partitions at run time but never splits a partition that is too large.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep restartable state write below it. A session that
    names none gets a fresh temporary folder only when it runs in local mode; on a
    cluster the setting is required, so no job falls back to one machine's disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        path = tempfile.mkdtemp(prefix="ledgerlint-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, for plans that read one
    intermediate from several branches: each branch then reads the written rows instead
    of recomputing their scans and joins, and the rows survive the loss of an executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_root(spark: SparkSession) -> str:
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerlint/{purpose}-{uuid.uuid4().hex[:12]}"
