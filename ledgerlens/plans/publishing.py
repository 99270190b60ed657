"""Extracts, rendered report documents and model attribution.

* ``customer_extract``: snapshot the raw banking tables (parquet) and CSV
  copies with header, build the combined customer table, audit row counts.
  The CSV is written from the snapshot just written, so both hold the same
  rows; everything is overwritten on rerun.
* Report documents (weekly risk, monthly executive, executive summary):
  each section is one report query (aggregates or top-k lists, all bounded),
  rendered to a Markdown document in the workspace; the returned frame lists
  the sections with their row counts and the document path.
* ``feature_importance``: each registered boosted-tree model's own importance,
  top 15.  ``permutation_importance``: hold-out AUC drop of the fraud model
  when one feature's values are permuted across rows.  The permutation is a
  random rotation inside hash buckets of about a thousand rows, so it never
  needs a global row order.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans import anomaly, churn_model, credit_model, fraud_model, reports
from ledgerlens.plans.features import customer_analytics_frame, fraud_training_frame_of
from ledgerlens.operators.sampling import stratified_split
from ledgerlens.session import workspace
from ledgerlens.sources import store
from ledgerlens.sources.tables import Tables


# --------------------------------------------------------------------------- extract

def customer_extract(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot and CSV-copy branches, current customers, current accounts, addresses, the raw feed and
    the combined customer table; returns the row-count audit of what was written."""
    t = Tables(spark, root)
    out_dir = os.path.join(workspace(spark, root), "extract")
    tables = {
        "branches": t.branch_dim,
        "customers": t.cust_dim.filter(F.col("is_current") == 1).dropDuplicates(),
        "accounts": t.acct_dim.filter(F.col("is_current") == 1).dropDuplicates(),
        "addresses": t.cust_address,
        "transactions": t.txn_staging,
        "customer_analytics": customer_analytics_frame(t),
    }
    audit = []
    for name, df in tables.items():
        snap = os.path.join(out_dir, "snapshot", name)
        df.write.mode("overwrite").parquet(snap)
        written = spark.read.parquet(snap)
        exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        written.write.mode("overwrite").options(**exact).csv(os.path.join(out_dir, "csv", name))
        audit.append((name, written.count()))
    return spark.createDataFrame(audit, "table_name string, row_count bigint")


# --------------------------------------------------------------------------- documents

def _markdown_table(df: DataFrame) -> str:
    rows = df.collect()
    cols = df.columns
    lines = ["| " + " | ".join(cols) + " |", "| " + " | ".join("---" for _ in cols) + " |"]
    for r in rows:
        lines.append("| " + " | ".join("" if v is None else str(v) for v in r) + " |")
    return "\n".join(lines)


def render_document(spark: SparkSession, root: str, name: str, title: str,
                    sections: list[tuple[str, DataFrame]]) -> DataFrame:
    """Render bounded report sections to Markdown below the workspace; return (section, rows, path).

    The document is written through Spark (one text file in a folder), so the
    workspace may live on any file system the cluster shares.
    """
    out_dir = os.path.join(workspace(spark, root), "documents", name)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    path = os.path.join(out_dir, f"{name}_{stamp}.md")
    parts, index = [f"# {title}", ""], []
    for heading, df in sections:
        table = _markdown_table(df)
        parts += [f"## {heading}", "", table, ""]
        index.append((heading, table.count("\n") - 1, path))
    spark.createDataFrame([("\n".join(parts),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return spark.createDataFrame(index, "section string, row_count bigint, document string")


def weekly_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly risk and fraud document: high-value transactions, fraud levels, delinquency, credit bands, flags."""
    return render_document(spark, root, "weekly_risk_report", "Weekly risk and fraud report", [
        ("High-value transactions, last 7 days", reports.high_value_week(spark, root)),
        ("Fraud risk levels, last 7 days", reports.fraud_level_distribution(spark, root)),
        ("Loan payment delinquency, last 7 days", reports.delinquency_buckets(spark, root)),
        ("Credit score bands", reports.credit_bands(spark, root)),
        ("Flagged transactions", anomaly.flagged_transactions(spark, root)),
    ])


def monthly_executive_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly executive document: KPIs, revenue by product, top branches, churn tiers, monthly trend."""
    return render_document(spark, root, "monthly_executive_report", "Monthly executive report", [
        ("Key figures", reports.monthly_kpis(spark, root)),
        ("Revenue by product", reports.revenue_by_product(spark, root)),
        ("Top branches", reports.top_branches(spark, root)),
        ("Churn risk distribution", churn_model.churn_distribution(spark, root)),
        ("Monthly trend", reports.monthly_trend(spark, root)),
    ])


def executive_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Executive summary document: revenue by month, change and mix, portfolio, engagement, transactions."""
    t = Tables(spark, root)
    risk = t.txn_fact.agg(F.count("*").alias("transactions"), F.count_if(F.col("is_high_value")).alias("high_value"),
                          F.count_if(F.col("is_international")).alias("international"),
                          F.count_if(F.col("fraud_alert_flag")).alias("fraud_alerts"))
    return render_document(spark, root, "executive_summary_report", "Executive summary", [
        ("Revenue by month", reports.revenue_by_month(spark, root)),
        ("Month-over-month change", reports.revenue_mom(spark, root)),
        ("Revenue mix of the latest month", reports.revenue_mix(spark, root)),
        ("Deposit portfolio by day", reports.portfolio_by_day(spark, root)),
        ("Digital engagement by day", reports.engagement_by_day(spark, root)),
        ("Transactions by day", reports.transactions_by_day(spark, root)),
        ("Risk snapshot totals", risk),
    ])


# --------------------------------------------------------------------------- attribution

def feature_importance(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Top ``k`` features of each registered boosted-tree model by its own importance.

    The fraud model is trained when none is registered; credit and churn
    models are listed when a run of theirs exists over these tables.
    """
    fraud_model.registered_fraud_model(spark, root)
    rows = []
    for name in (fraud_model.MODEL_NAME, credit_model.MODEL_NAME, churn_model.MODEL_NAME):
        entry = store.latest_model(spark, root, name)
        if entry is None:
            continue
        imp = json.loads(entry["metrics"]).get("importances", {})
        ranked = sorted(imp.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        rows += [(name, entry["model_version"], i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model_name string, model_version string, rank int, feature string, "
                                       "importance double")


def _permute_within_buckets(df: DataFrame, column: str, key: str, seed: int, bucket_rows: int = 1000,
                            n: int | None = None) -> DataFrame:
    n = n if n is not None else df.count()
    buckets = max(1, n // bucket_rows)
    b = F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit(column)), F.lit(buckets))
    order = F.xxhash64(F.col(key), F.lit(seed + 1), F.lit(column))
    w = Window.partitionBy("_b").orderBy("_o", key)
    shifted = (df.withColumn("_b", b).withColumn("_o", order)
               .withColumn("_next", F.lead(column).over(w))
               .withColumn("_first", F.first(column).over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing))))
    return shifted.withColumn(column, F.when(F.lead(key).over(w).isNull(), F.col("_first")).otherwise(F.col("_next"))) \
        .drop("_b", "_o", "_next", "_first")


def permutation_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """AUC drop of the registered fraud model on its hold-out rows when each feature is permuted."""
    model, entry = fraud_model.registered_fraud_model(spark, root)
    frame = fraud_training_frame_of(Tables(spark, root))
    test = stratified_split(frame, "transaction_key", "is_fraud", 0.8, seed).filter(F.col("split") == "test") \
        .withColumn("label", F.col("is_fraud").cast("double")).cache()
    n = test.count()
    ev = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label")
    base = ev.evaluate(fraud_model.score_features(model, test, entry["features"]))
    rows = []
    for f in entry["features"]:
        permuted = _permute_within_buckets(test, f, "transaction_key", seed, n=n)
        auc = ev.evaluate(fraud_model.score_features(model, permuted, entry["features"]))
        rows.append((f, base, auc, base - auc))
    test.unpersist()
    return spark.createDataFrame(rows, "feature string, baseline_auc double, permuted_auc double, auc_drop double") \
        .orderBy(F.desc("auc_drop"), "feature")
