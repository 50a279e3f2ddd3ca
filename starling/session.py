"""Session settings suited to the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and partition
# counts from measured sizes and splits skewed partitions; timestamps are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "starling", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``DEFAULT_CONF`` plus ``conf``; ``master`` only when not launched by spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; without it the session's
    warehouse folder is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and written to the shared checkpoint folder, so lost executors cost no recomputation."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()
