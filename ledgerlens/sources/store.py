"""Written tables: score tables, model bundles, the model registry and run metadata.

Everything lives below the workspace of an input folder (see
:func:`ledgerlens.session.workspace`), which sits in the cluster-shared
folder.  Score tables are parquet partitioned by ``model_version``; a run
overwrites only its own version's partition (dynamic partition overwrite), so
reruns replace rather than append and other versions stay untouched.
Appends (incremental scoring) go through an anti-join on the key first.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import workspace

REGISTRY_SCHEMA = ("model_name string, model_version string, model_path string, features array<string>, "
                   "metrics string, params string, trained_at timestamp")
RUNS_SCHEMA = "job string, model_version string, run_at timestamp, details string"


def table_dir(spark: SparkSession, root: str, name: str) -> str:
    return os.path.join(workspace(spark, root), "tables", name)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names below ``path`` through the Hadoop file system of the path (local, HDFS or object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables that Spark writes are."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a parquet table (plain or partitioned by model version) has been written at ``path``."""
    return any(n.endswith(".parquet") or n.startswith("model_version=") for n in child_names(spark, path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def overwrite_version(df: DataFrame, path: str) -> None:
    """Replace this ``model_version``'s partition of a score table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_version").parquet(path))


def publish(spark: SparkSession, name: str, path: str, columns: str, partition_by: str) -> None:
    """Make the partitioned table written at ``path`` known to SQL as ``name``, with declared ``columns``.

    The catalogue holds the place and the columns only: publishing again, also for
    other inputs, replaces the entry and leaves all files where they are.  A table of that name that owns its files is not replaced.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists and holds data of its own")
        spark.sql(f"DROP TABLE {name}")
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({partition_by}) LOCATION '{place}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def append(df: DataFrame, path: str, partition_by: str | None = "model_version") -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def new_version(prefix: str) -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{prefix}_{now}_{uuid.uuid4().hex[:6]}"


def register_model(spark: SparkSession, root: str, name: str, version: str, model_path: str, features: list[str],
                   metrics: dict, params: dict) -> None:
    """Append one registry row for a trained model."""
    row = [(name, version, model_path, features, json.dumps(metrics, default=float), json.dumps(params, default=str),
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    append(spark.createDataFrame(row, REGISTRY_SCHEMA), table_dir(spark, root, "model_registry"), partition_by=None)


def latest_model(spark: SparkSession, root: str, name: str) -> dict | None:
    """Registry row of the newest model called ``name`` (None when none is registered)."""
    path = table_dir(spark, root, "model_registry")
    if not exists(spark, path):
        return None
    reg = spark.read.parquet(path).filter(F.col("model_name") == name)
    row = reg.orderBy(F.desc("trained_at"), F.desc("model_version")).limit(1).collect()
    return row[0].asDict() if row else None


def record_run(spark: SparkSession, root: str, job: str, version: str, details: dict) -> None:
    """Append one row of run metadata (metrics, parameters, row counts)."""
    row = [(job, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), json.dumps(details, default=str))]
    append(spark.createDataFrame(row, RUNS_SCHEMA), table_dir(spark, root, "model_runs"), partition_by=None)


def run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
