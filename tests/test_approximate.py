"""Approximate queries against exact brute-force answers; the extract against what it wrote."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.plans import publishing, reports
from ledgerlens.session import workspace
from ledgerlens.sources.tables import read_table


def test_amount_percentiles_rank_error_within_one_percent(spark, root):
    got = reports.amount_percentiles(spark, root).toPandas()
    fact = read_table(spark, root, "txn_fact").select("channel", F.col("transaction_amount").cast("double").alias("a")).toPandas()
    for (channel, p), grp in got.groupby(["channel", "p"], dropna=False):
        vals = np.sort(fact[fact["channel"].isna()]["a"].to_numpy() if channel is None or channel != channel
                       else fact[fact["channel"] == channel]["a"].to_numpy())
        n = len(vals)
        v = float(grp["amount"].iloc[0])
        lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
        assert hi > lo, "value must be present in the group"
        target = p * n
        assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1
    for channel, grp in got.groupby("channel", dropna=False):
        amounts = grp.sort_values("p")["amount"].astype(float).to_numpy()
        assert (np.diff(amounts) >= 0).all()


def test_approx_active_customers_within_five_percent(spark, root):
    got = {r["month"]: r for r in reports.approx_active_customers(spark, root).collect()}
    fact = read_table(spark, root, "txn_fact")
    exact = (fact.groupBy(F.trunc("transaction_timestamp", "month").alias("month"))
             .agg(F.countDistinct("customer_key").alias("c"), F.countDistinct("account_key").alias("a"),
                  F.count("*").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["month"]]
        assert abs(g["customers"] - r["c"]) <= 0.05 * r["c"]
        assert abs(g["accounts"] - r["a"]) <= 0.05 * r["a"]
        assert g["transactions"] == r["n"]


def test_customer_extract_snapshots_equal_csv_and_audit(spark, root):
    audit = {r["table_name"]: r["row_count"] for r in publishing.customer_extract(spark, root).collect()}
    assert set(audit) == {"branches", "customers", "accounts", "addresses", "transactions", "customer_analytics"}
    base = os.path.join(workspace(spark, root), "extract")
    for name, n in audit.items():
        snap = spark.read.parquet(os.path.join(base, "snapshot", name))
        csv = spark.read.option("header", True).csv(os.path.join(base, "csv", name))
        assert snap.count() == csv.count() == n
    assert audit["transactions"] == read_table(spark, root, "txn_staging").count()
    again = {r["table_name"]: r["row_count"] for r in publishing.customer_extract(spark, root).collect()}
    assert again == audit
