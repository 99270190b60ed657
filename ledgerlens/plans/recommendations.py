"""Products that customers with similar holdings most often have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.resolve import current_customers
from ledgerlens.sources.tables import read_table


def recommend(holdings: DataFrame, customers: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """For each customer_key of ``customers`` the ``k`` products not held that follow most often from those held.

    ``holdings`` has customer_key and product_key, repeated rows included.  Customers with equal holdings get equal
    products, so pairs and scores are worked out once for each set of products and weighted by its customers.
    No list is longer than the product catalogue.  Who holds nothing gets what most holders of products have.
    """
    held = holdings.groupBy("customer_key").agg(F.sort_array(F.collect_set("product_key")).alias("held"))
    sets = held.groupBy("held").agg(F.count("*").alias("n"))
    # A null in front stands for holding anything at all: what follows from it is each product's share of all holders.
    bases = sets.select("held", "n", F.explode(F.concat(F.array(F.lit(None).cast("long")), "held")).alias("base"))
    sizes = bases.groupBy("base").agg(F.sum("n").alias("holders"))
    pairs = bases.select("base", "n", F.explode("held").alias("product_key")).where(~F.col("base").eqNullSafe(F.col("product_key")))
    both = pairs.groupBy("base", "product_key").agg(F.sum("n").alias("both")).withColumnRenamed("base", "_base")
    follows = both.join(sizes, F.col("_base").eqNullSafe(F.col("base"))).select("base", "product_key", (F.col("both") / F.col("holders")).alias("follow"))
    follows = follows.join(products.select("product_key"), "product_key", "left_semi").withColumnRenamed("base", "_base")

    wanted = customers.select("customer_key").join(held, "customer_key", "left").withColumn("held", F.coalesce("held", F.array().cast("array<long>")))
    kinds = wanted.select("held").distinct()
    asked = kinds.select("held", F.explode(F.when(F.size("held") > 0, F.col("held")).otherwise(F.array(F.lit(None).cast("long")))).alias("base"))
    scores = asked.join(follows, F.col("base").eqNullSafe(F.col("_base"))).where(~F.array_contains("held", F.col("product_key")))
    scores = scores.groupBy("held", "product_key").agg(F.round(F.sum("follow") / F.greatest(F.size("held"), F.lit(1)), 9).alias("score")).where("score > 0")
    ranked = scores.groupBy("held").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "product_key"))).alias("found"))
    catalogue = products.agg(F.sort_array(F.collect_set("product_key")).alias("catalogue"))  # one row
    # Products that never follow come last, in the order of their keys.
    others = F.array_except(F.array_except("catalogue", "held"), F.coalesce("found.product_key", F.array().cast("array<long>")))
    zeros = F.transform(F.slice(others, 1, k), lambda key: F.struct(F.lit(0.0).alias("minus"), key.alias("product_key")))
    best = F.slice(F.concat(F.coalesce("found", F.array().cast("array<struct<minus:double,product_key:bigint>>")), zeros), 1, k)
    answers = kinds.join(ranked, "held", "left").crossJoin(F.broadcast(catalogue)).select("held", best.alias("best"))
    rows = wanted.join(answers, "held").select("customer_key", F.posexplode("best").alias("at", "one"))
    rows = rows.select("customer_key", (F.col("at") + 1).alias("rank"), "one.product_key", F.abs("one.minus").alias("score"))
    return rows.join(products.select("product_key", "product_name"), "product_key").select("customer_key", "rank", "product_key", "product_name", "score")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three products for every current customer, from what customers with similar holdings have."""
    return recommend(read_table(spark, root, "revenue_monthly").select("customer_key", "product_key"),
                     current_customers(read_table(spark, root, "cust_dim").select("customer_key", "effective_from", "cif_number", "is_current")), read_table(spark, root, "product_dim"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH held AS (SELECT DISTINCT customer_key, product_key FROM revenue_monthly),
holders AS (SELECT product_key, count(*) AS n FROM held GROUP BY product_key),
follow AS (
  SELECT a.product_key AS h, b.product_key AS p, count(*) / any_value(n) AS follow
  FROM held a JOIN held b USING (customer_key) JOIN holders ON holders.product_key = a.product_key GROUP BY ALL),
customers AS (SELECT DISTINCT customer_key FROM cust_dim WHERE is_current = 1),
candidates AS (
  SELECT c.customer_key, d.product_key, d.product_name FROM customers c CROSS JOIN product_dim d
  WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.customer_key = c.customer_key AND held.product_key = d.product_key)),
scores AS (
  SELECT c.customer_key, c.product_key, c.product_name,
         round(CASE WHEN count(held.product_key) > 0 THEN sum(coalesce(follow, 0)) / count(held.product_key)
                    ELSE coalesce((SELECT n FROM holders WHERE holders.product_key = c.product_key), 0) / (SELECT count(DISTINCT customer_key) FROM held) END, 9) AS score
  FROM candidates c LEFT JOIN held USING (customer_key) LEFT JOIN follow ON h = held.product_key AND p = c.product_key
  GROUP BY c.customer_key, c.product_key, c.product_name),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key) AS INTEGER) AS rank FROM scores)
SELECT customer_key, rank, product_key, product_name, score FROM ranked WHERE rank <= 3
"""
