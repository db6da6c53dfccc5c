"""Spark session defaults for running the jobs.

On a cluster the session comes from the launcher; these settings are what the
jobs rely on: adaptive execution (coalesced shuffle partitions, skew-join
splitting), UTC session time, Arrow for the few pandas steps, and the RocksDB
state store for the streaming jobs' de-duplication state.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "epitables", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus `conf` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder, setting one only when none is configured.

    `spark.checkpoint.dir` names storage that every executor reaches.  Without it
    and without `fallback`, a single-machine session (master `local[...]`) gets a
    temporary folder; a cluster session is refused, since executors could not read
    each other's files there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    chosen = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not chosen:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        chosen = tempfile.mkdtemp(prefix="epitables-checkpoints-")
    spark.sparkContext.setCheckpointDir(chosen)
    return spark.sparkContext.getCheckpointDir()
