"""Spark session settings and the shared scratch location.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. The library only reads that
setting; callers that run without one (local tests) set it before use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Broadcast joins stay behind Spark's own size
# check (autoBroadcastJoinThreshold on the estimated plan size, re-checked by
# AQE at run time); beyond it the planner falls back to a sort-merge join.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "depotflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint location.

    Each call returns a new, unused path so that concurrent or repeated runs
    never share intermediate files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/depotflow/{purpose}/{uuid.uuid4().hex}"


def read_if_exists(read: Callable[[], DataFrame], absent: tuple[str, ...] = ("PATH_NOT_FOUND",)) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist yet. Every other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in absent:
            raise
        return None


def materialize(df: DataFrame, purpose: str = "intermediate", compression: str = "snappy", folder: str | None = None,
                keep_shuffles: bool = True) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint location and read it back.

    Used where one intermediate result feeds several branches of a plan: later
    stages read the written rows instead of recomputing them, and a lost
    executor is recovered from the files rather than from the full lineage.
    (A reliable ``checkpoint()`` would compute its input twice, once to count
    and once to write.)

    A loop can name a ``folder`` it got from ``scratch_root``: what an earlier
    step wrote there is replaced. Without ``keep_shuffles`` the shuffle files
    behind the rows go as soon as they are written, not when the driver next
    collects its garbage.
    """
    spark = df.sparkSession
    path = folder or scratch_root(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    if not keep_shuffles:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite" if folder else "errorifexists").parquet(path, compression=compression)
    finally:
        if not keep_shuffles:
            spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
