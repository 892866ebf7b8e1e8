"""Tables stored as immutable versions: a refresh writes a new folder and
never deletes an older one.

A table at ``path`` is a set of folders ``path/run=r<stamp>``; the newest
committed one is the table.  Spark's commit protocol only moves a run's
files into place when its job succeeds, so a failed run leaves nothing a
reader can see, and readers never observe a half-replaced table.  Old runs
are left for the operator's retention policy to remove.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_stamp() -> str:
    """A sortable, unique version name (UTC time, then a random suffix)."""
    return "r" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``; none if its folder is missing."""
    jpath, fs = _fs(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(jpath) or []]


def committed_versions(spark: SparkSession, path: str, prefix: str = "run=") -> list[str]:
    """Names of the committed version folders under ``path``, oldest first."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the
    version folder."""
    folder = os.path.join(path, "run=" + new_stamp())
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(os.path.join(path, versions[-1]))
