"""Spark session settings and the shared work folder.

Jobs never pick a machine-local scratch folder: anything that must outlive a task
(checkpoints, staged tables, saved models) goes under ``spark.checkpoint.dir``,
which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI-safe parsing is done with try_* functions,
# AQE re-plans joins and coalesces shuffle partitions at run time, and skewed
# join keys are split by AQE's skew-join rule.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the library's defaults; used by tests and command-line runs.

    ``checkpoint_dir`` is used only when the deployment names no checkpoint folder.
    """
    builder = SparkSession.builder.master(master).appName("loom")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    When the deployment names none, ``fallback`` is set on the context, or for a session on one machine a
    folder under the SQL warehouse. On a cluster that folder may be local to the driver, so there it
    is an error to name none.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not fallback and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = fallback or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_loom_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    The folder is resolved first, so this works in a session that names none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
