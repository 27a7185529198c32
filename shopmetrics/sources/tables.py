"""Written tables that readers only see once complete.

A table is a folder of versions, ``<table>/v=<version>``. A version counts
only after Spark's job commit has written its ``_SUCCESS`` marker, so a reader
never sees a half-written table and a writer stopped part-way leaves nothing
visible. Versions sort by name; the newest committed one is the table. Paths
go through Hadoop's FileSystem, so the same code works on local disk, HDFS or
object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_versions(spark: SparkSession, table_dir: str, committed_only: bool = True) -> list[str]:
    """Version names under ``table_dir``, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if not committed_only or path_exists(spark, f"{table_dir}/{name}/_SUCCESS"):
                names.append(name[2:])
    return sorted(names)


def new_version_name(run_id: str | None = None) -> str:
    """A unique version name that sorts by time, whatever the run is called: UTC time, run, random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}.{run_id or stamp}.{uuid.uuid4().hex[:8]}"


def committed_in_run(spark: SparkSession, table_dir: str, run_id: str) -> str | None:
    """The newest committed version that the run ``run_id`` wrote."""
    done = [v for v in list_versions(spark, table_dir) if v.partition(".")[2].rpartition(".")[0] == run_id]
    return done[-1] if done else None


def write_version(df: DataFrame, table_dir: str, version: str) -> str:
    """Write ``df`` as a new version; it becomes visible at job commit."""
    target = f"{table_dir}/v={version}"
    df.write.mode("errorifexists").parquet(target)
    return target


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_table(spark: SparkSession, table_dir: str, version: str | None = None) -> DataFrame:
    """The newest committed version, or the named one."""
    version = version or current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/v={version}")


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into a fresh folder of the shared storage and read it back.

    What several later steps use is then computed once, and a lost executor
    costs a re-read.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- batches
#
# A table that grows by batches is kept as the batches themselves, one folder
# each, and grouped by key when it is read. A run writes as much as its batch
# holds; a batch that is there already is not written again.


def _batches(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder's version of each complete batch, by the batch's name."""
    return {version.partition(".")[0]: version for version in list_versions(spark, table_dir)}


def batch_names(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the complete batches, sorted."""
    return sorted(_batches(spark, table_dir))


def write_batch(df: DataFrame, table_dir: str, name: str) -> None:
    """Add ``df`` as the batch ``name`` (without dots), unless that batch is complete already."""
    if name not in _batches(df.sparkSession, table_dir):
        write_version(df, table_dir, f"{name}.{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, table_dir: str, *names: str) -> DataFrame:
    """The rows of all complete batches, or of the named ones, with their ``batch``."""
    found = _batches(spark, table_dir)
    paths = [f"{table_dir}/v={found[name]}" for name in names or sorted(found)]
    if not paths:
        raise FileNotFoundError(f"no complete batch under {table_dir}")
    rows = spark.read.parquet(*paths)
    return rows.withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), r"/v=([^./]+)\.[^/]*/[^/]*$", 1))
