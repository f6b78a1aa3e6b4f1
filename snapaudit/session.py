"""Session settings and shared working folders.

Jobs that keep state (archives, ledgers, logs, stream checkpoints) need a
folder every executor can reach. Such folders live under the cluster's
``spark.checkpoint.dir``; a session without that setting is refused, as a
machine-local scratch folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins at run time
# (broadcasting small key sets, splitting skewed partitions), and a fixed
# UTC session zone keeps calendar days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "snapaudit", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus any extra ``conf``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stateful jobs need a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/snapaudit/{name}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in a fresh shared folder and return the stored copy.

    For an intermediate result that several branches of one job read: each
    branch scans the stored copy, and only the columns it needs, instead of
    recomputing it, and the lineage is cut there, so a lost executor costs
    a re-read rather than a recomputation from the source tables.
    """
    path = f"{new_work_dir(spark, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema, format: str = "parquet", **options) -> DataFrame:
    """A store's rows; none if it does not exist yet, or if its first write was stopped before any data."""
    try:
        return spark.read.schema(schema).options(**options).format(format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
