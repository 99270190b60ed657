"""Operators against brute-force versions on small rows built here (hot keys, ties, gaps)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlens.operators.resolve import canonical_staging, latest_per_key
from ledgerlens.operators.sampling import dealt_for_training, seeded_sample, stratified_split
from ledgerlens.operators.velocity import RangeAgg, velocity_windows


def _events(n=600, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # key 1 is hot
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 9))
        if i % 50 == 0 and rows:
            t = rows[-1][2]  # repeated timestamp
        rows.append((i, key, t, float(rnd.randint(1, 500))))
    return rows


def test_velocity_windows_equal_full_history_windows(spark):
    df = spark.createDataFrame(_events(), "id long, k long, ts timestamp_ntz, amount double")
    for bucket in (24, 6):
        got = velocity_windows(df, "k", "ts", "id",
                               [RangeAgg("c1", "count", 1), RangeAgg("s24", "sum", 24, "amount"),
                                RangeAgg("c24", "count", 24)],
                               prev_mean=("avg10", "amount", 10), bucket_hours=bucket).toPandas()
        t = F.unix_micros(F.col("ts").cast("timestamp"))
        w = Window.partitionBy("k").orderBy(t)
        want = df.select(
            "id",
            F.count(F.lit(1)).over(w.rangeBetween(-3_600_000_000, 0)).alias("c1"),
            F.sum("amount").over(w.rangeBetween(-24 * 3_600_000_000, 0)).alias("s24"),
            F.count(F.lit(1)).over(w.rangeBetween(-24 * 3_600_000_000, 0)).alias("c24"),
            F.avg("amount").over(Window.partitionBy("k").orderBy("ts", "id").rowsBetween(-10, -1)).alias("avg10"),
        ).toPandas()
        m = got.merge(want, on="id", suffixes=("", "_w"))
        assert len(m) == len(want) == 600
        for c in ("c1", "s24", "c24"):
            assert (m[c] == m[f"{c}_w"]).all(), (bucket, c)
        assert np.allclose(m["avg10"].fillna(-1), m["avg10_w"].fillna(-1)), bucket


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, 5), ("a", 0, 9), ("b", None, 1)], "k string, o int, v int")
    got = {r["k"]: (r["o"], r["v"]) for r in latest_per_key(df, ["k"], ["o", "v"]).collect()}
    assert got == {"a": (1, 5), "b": (None, 1)}


def test_canonical_staging_keeps_latest_arrival(spark):
    t0 = dt.datetime(2024, 12, 1, 10)
    # made-up feed rows: a replay, a re-send arriving later, and a null timestamp
    rows = [("T1", "AC0000000001", t0, 10.0, t0), ("T1", "AC0000000001", t0, 10.0, t0),
            ("T1", "AC0000000001", t0, 10.0, t0 + dt.timedelta(minutes=3)), ("T2", "AC0000000002", None, 5.0, t0)]
    df = spark.createDataFrame(rows, "transaction_id string, account_number string, transaction_timestamp timestamp_ntz, "
                                     "transaction_amount double, record_created_ts timestamp_ntz")
    got = {r["transaction_id"]: r["record_created_ts"] for r in canonical_staging(df).collect()}
    assert got == {"T1": t0 + dt.timedelta(minutes=3), "T2": t0}


def test_stratified_split_shares_and_determinism(spark):
    rows = [(i, i % 40 == 0) for i in range(20_000)]
    df = spark.createDataFrame(rows, "key long, label boolean")
    a = stratified_split(df, "key", "label", 0.8, 11)
    share = a.groupBy("label").agg(F.avg((F.col("split") == "train").cast("double")).alias("s")).collect()
    for r in share:
        assert abs(r["s"] - 0.8) <= 0.01
    b = stratified_split(df.repartition(13).orderBy(F.rand(3)), "key", "label", 0.8, 11)
    assert a.select("key", "split").exceptAll(b.select("key", "split")).count() == 0
    c = stratified_split(df, "key", "label", 0.8, 12)
    assert a.select("key", "split").exceptAll(c.select("key", "split")).count() > 0


def test_seeded_sample_exact_size_and_reproducible(spark):
    df = spark.createDataFrame([(i,) for i in range(3000)], "key long")
    s1 = {r[0] for r in seeded_sample(df, "key", 500, 5).collect()}
    s2 = {r[0] for r in seeded_sample(df.repartition(7), "key", 500, 5).collect()}
    assert len(s1) == 500 and s1 == s2
    assert len({r[0] for r in seeded_sample(df, "key", 5000, 5).collect()}) == 3000


def test_training_rows_are_dealt_over_the_tasks_that_run_at_once(spark):
    at_once = spark.sparkContext.defaultParallelism
    for rows, partitions in ((0, 1), (90_000, 1), (250_000, min(3, at_once)), (400_000 * at_once, at_once), (1_000_000 * at_once, 2 * at_once)):
        assert dealt_for_training(spark.range(rows)).rdd.getNumPartitions() == partitions
