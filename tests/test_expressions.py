"""Edge rows for tiers, flags, code maps and guarded ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X


def _one(spark, expr, value, schema="v double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_right_closed_tiers_include_lowest_edge(spark):
    cases = {0.0: "Low", 0.3: "Low", 0.30001: "Medium", 0.6: "Medium", 0.61: "High", 1.0: "High", None: None}
    for v, want in cases.items():
        assert _one(spark, X.churn_risk_tier("v"), v) == want, v
    cases = {0.0: "Low", 0.7: "Low", 0.71: "Medium", 0.85: "Medium", 0.86: "High", 1.0: "High"}
    for v, want in cases.items():
        assert _one(spark, X.anomaly_fraud_tier("v"), v) == want, v


def test_left_closed_ladders_and_null_fallthrough(spark):
    assert _one(spark, X.fraud_risk_level("v"), 0.3) == "Medium"
    assert _one(spark, X.fraud_risk_level("v"), 0.29) == "Low"
    assert _one(spark, X.fraud_risk_level("v"), None) == "High"
    assert _one(spark, X.credit_band("v"), 580.0) == "Fair"
    assert _one(spark, X.credit_band("v"), None) == "Excellent"
    assert _one(spark, X.credit_risk_tier("v"), 0.1) == "MODERATE_RISK"
    assert _one(spark, X.credit_risk_tier("v"), 0.5) == "VERY_HIGH_RISK"
    assert _one(spark, X.credit_risk_tier("v"), 0.0999) == "LOW_RISK"


def test_delinquency_buckets(spark):
    for v, want in {0: "Current", -3: "1-30 Days Late", 30: "1-30 Days Late", 31: "31-60 Days Late",
                    60: "31-60 Days Late", 61: "60+ Days Late", None: "60+ Days Late"}.items():
        assert _one(spark, X.delinquency_bucket("v"), v, "v int") == want, v


def test_time_flags(spark):
    rows = [(dt.datetime(2024, 6, 1, 0, 0),), (dt.datetime(2024, 6, 2, 5, 59),), (dt.datetime(2024, 6, 3, 6, 0),),
            (dt.datetime(2024, 6, 3, 22, 30),), (dt.datetime(2024, 6, 3, 23, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(
        X.flag(X.is_weekend("ts")).alias("we"), X.flag(X.is_late_night("ts")).alias("ln"),
        X.flag(X.is_unusual_hour("ts")).alias("uh"))
    got = [tuple(r) for r in df.collect()]
    # Saturday 00:00, Sunday 05:59, Monday 06:00, Monday 22:30, Monday 23:00
    assert got == [(1, 1, 1), (1, 1, 1), (0, 0, 0), (0, 0, 0), (0, 0, 1)]


def test_code_maps_exact_text(spark):
    df = spark.createDataFrame([("ATM",), (" ATM ",), ("mobile app",), (None,), ("Point of Sale",)], "c string")
    got = [r[0] for r in df.select(X.code_map("c", X.CHANNEL_CODES, 0)).collect()]
    assert got == [2, 0, 0, 0, 4]


def test_guarded_ratio_and_pct_change(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(X.ratio("a", "b")).collect()] == [None, None, 1.5]
    assert [r[0] for r in df.select(X.pct_change("a", "b")).collect()] == [0.0, None, 50.0]
