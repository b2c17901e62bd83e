"""Session settings and the shared folders that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (log and CRM times are instants),
# adaptive execution for skewed keys and small shuffles, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shoplens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    Uses ``spark.shoplens.output.dir`` when set, else a folder under the
    cluster's checkpoint directory, else one under the SQL warehouse.
    """
    configured = spark.conf.get("spark.shoplens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/outputs"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting one under the warehouse if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/shoplens-checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_version_dir(spark: SparkSession, table: str) -> str:
    """A fresh, never-reused folder for a new version of ``table``."""
    return f"{output_root(spark)}/{table}/v-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once under the checkpoint directory and return a DataFrame over the files.

    Cuts the lineage like a reliable checkpoint, but computes the rows only
    once (an unpersisted eager checkpoint computes them twice). The files live
    in the shared checkpoint folder, so a lost executor re-reads them instead
    of recomputing earlier stages.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
