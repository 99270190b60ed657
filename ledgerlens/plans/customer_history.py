"""Loading changes of customers into a type-2 dimension: one row per stretch of time without change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources import store

CHANGES = "customer_changes"
DIMENSION = "customer_dimension"
ATTRIBUTES = ["cif_number", "customer_full_name", "customer_segment", "risk_rating", "relationship_status", "credit_score"]
KEY = ["customer_key", "effective_from"]


def stretches(changes: DataFrame) -> DataFrame:
    """One row per customer and longest run of successive changes with equal attributes; two nulls are equal.

    ``changes`` says which attributes a customer has from ``effective_from`` on, once for a customer and day.
    """
    in_time = Window.partitionBy("customer_key").orderBy("effective_from")
    state = F.struct(*ATTRIBUTES)
    starts = changes.withColumn("before", F.lag(state).over(in_time)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    until = F.lead("effective_from").over(in_time)
    return starts.select("customer_key", *ATTRIBUTES, "effective_from", until.alias("effective_to"), until.isNull().cast("int").alias("is_current"))


def load_customer_changes(spark: SparkSession, root: str, delivery: DataFrame) -> int:
    """Load one delivery of changes, write the dimension anew, and return the number of new changes.

    All changes are kept beside the dimension.  A late one can split a stretch, and only the changes that the stretch was
    made of tell what holds after it.  So deliveries may come late, twice, in any order and in any parts.  Of several
    different changes of a customer on one day the first loaded counts, within a delivery the greatest.  An interrupted load is simply repeated.
    """
    path = store.table_dir(spark, root, CHANGES)
    rows = delivery.groupBy(*KEY).agg(F.max(F.struct(*ATTRIBUTES)).alias("state")).select(*KEY, "state.*")
    if store.exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*KEY), KEY, "left_anti")
    version = store.new_version("changes")
    store.append(rows.withColumn("loaded_as", F.lit(version)), path, partition_by=None)
    changes = spark.read.parquet(path)
    stretches(changes).write.mode("overwrite").parquet(store.table_dir(spark, root, DIMENSION))
    return changes.where(F.col("loaded_as") == version).count()


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension as last loaded."""
    return spark.read.parquet(store.table_dir(spark, root, DIMENSION)).select("customer_key", *ATTRIBUTES, "effective_from", "effective_to", "is_current")
