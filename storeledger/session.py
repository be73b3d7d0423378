"""Session construction and the shared scratch folder.

The caller owns the SparkSession. ``build_session`` is a convenience for jobs
and tests that applies the settings the library relies on; ``scratch_root``
returns the shared folder (``spark.checkpoint.dir``) under which jobs place
checkpoints, journals and staged files.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. UTC keeps reported dates independent of
# the machine; AQE re-plans joins, coalesces shuffle partitions towards the
# advisory size (cached data included) and splits skewed join partitions; RocksDB keeps the
# state of a caller's own streaming queries off the JVM heap so it can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Extra settings for an at-most-once run (start at the newest offsets with
# ``streaming.daily.skip_existing``): a failed task is not retried and no task
# runs twice speculatively, so no message is processed a second time.
AT_MOST_ONCE_CONF = {
    "spark.task.maxFailures": "1",
    "spark.speculation": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "storeledger",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create or get a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster every executor must see the same path, so an unset value is an error
    there; a session that runs inside one machine gets a temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="storeledger-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; later reads don't compute it again."""
    context = df.sparkSession.sparkContext
    root = scratch_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex}")


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None):
    """Start streaming queries inside this block with ``partitions`` shuffle partitions.

    A streaming query copies the session's settings when it starts, and its
    state partitions are fixed by the first run of its checkpoint. This sets
    the count for queries started in the block and restores the session's own
    value afterwards; ``None`` leaves everything as it is.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Apply one runtime setting for the duration of the block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
