"""Spark session settings for the reports, and the shared folder for durable state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every report benefits from: adaptive execution (coalesced shuffle
# partitions, skew-join splitting, runtime join re-planning), UTC time, and no
# per-call call-site capture in PySpark (each captured Column call costs extra
# JVM round trips, and a report builds hundreds of expressions).
REPORT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "leadscope", **conf: str) -> SparkSession:
    """A session with the report settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REPORT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_report_conf(spark: SparkSession) -> None:
    """Set the report settings on a running session (runtime SQL settings only)."""
    for key, value in REPORT_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state (``spark.checkpoint.dir``).

    Jobs keep durable state only here, never in a machine-local folder, and every
    session with the same setting finds the same folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and (own := spark.sparkContext.getCheckpointDir()):
        found = own.rstrip("/").rpartition("/")[0]  # Spark makes a folder for each session in the one it is given
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return found.rstrip("/")
