"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes.  Adaptive execution re-plans
# joins at run time (broadcasting a side only once its real size is known to
# be small, splitting skewed partitions) and coalesces small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lodestar", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local use."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store tables or cut lineage write below it.  When it is unset
    on a local session (tests, a laptop) a fresh local folder is made and set;
    on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-"))
        current = sc.getCheckpointDir()
    return current


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder (not created)."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    return a frame reading it back: later branches, subqueries and retries
    start from the stored columnar rows (with pruning and pushdown) instead
    of recomputing the whole lineage."""
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
