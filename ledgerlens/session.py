"""Spark session settings and the shared working folder.

All jobs run with the session time zone pinned to UTC (timestamps at rest are
timestamp_ntz; streaming casts them before watermarking) and ANSI mode on, so
bad casts fail loudly and every ratio is written with ``try_divide``.

Jobs that persist results (score tables, model bundles, stream checkpoints)
write below one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; the session's own setting wins.  Only when nothing is
set (local runs, tests) a folder below the SQL warehouse is chosen and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the context); sets one below the warehouse only when unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        configured = os.path.join(warehouse, "ledgerlens-shared")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "rdd-checkpoints"))
    return configured


def workspace(spark: SparkSession, root: str) -> str:
    """Folder holding the written tables derived from the input folder ``root``.

    Each input folder gets its own workspace so results computed over one set
    of tables never mix with those of another.
    """
    place = root if re.match("[a-z0-9]+:", root) else os.path.abspath(root)  # a URI doesn't depend on the current folder
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "workspace", tag)
