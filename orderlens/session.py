"""Session settings and shared storage locations.

Jobs never assume a local disk: checkpoints go to the session's
``spark.checkpoint.dir`` and job output under the warehouse directory, both of
which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed join partitions (hot
# customers and products); no setting here is needed for correct results.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Batch jobs run without the web UI; pass {"spark.ui.enabled": "true"} to build_session to get one.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "orderlens", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Root folder for job output: ``orderlens.work.dir`` or one under the warehouse."""
    configured = spark.conf.get("orderlens.work.dir", None)
    return (configured or f"{warehouse_dir(spark)}/orderlens").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse only where it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{work_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
