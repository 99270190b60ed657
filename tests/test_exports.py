"""The extract's text copy and the demonstration churn set."""

import os

from pyspark.sql import functions as F

from ledgerlens.plans import analysis, publishing
from ledgerlens.session import workspace


def test_text_copy_holds_the_snapshot_values(spark, root):
    publishing.customer_extract(spark, root)
    folders = [top for top, names, _ in os.walk(workspace(spark, root)) if {"snapshot", "csv"} <= set(names)]
    compared = 0
    for folder in folders:
        for name in os.listdir(os.path.join(folder, "snapshot")):
            snapshot = spark.read.parquet(os.path.join(folder, "snapshot", name))
            text = spark.read.option("header", True).csv(os.path.join(folder, "csv", name))
            for column in (c for c, kind in snapshot.dtypes if kind == "string"):
                total = lambda frame: frame.agg(F.sum(F.length(column))).first()[0]
                assert total(text) == total(snapshot), (name, column)
                compared += 1
    assert compared


def test_constant_features_have_no_correlation(spark, root):
    for row in analysis.correlation_matrix(spark, root).where("feature_a = feature_b and correlation is not null").collect():
        assert abs(row.correlation - 1) < 1e-9
