"""Boosted trees, ROC points per group, the tuned credit model and the credit class of customers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.boosting import BINS, auc, fit
from ledgerlens.operators.evaluation import roc_by_group
from ledgerlens.plans import customer_credit
from ledgerlens.sources import store
from ledgerlens.sources.tables import Tables
from tests.conftest import DATA_DIR


def test_trees_learn_an_interaction_and_stop_when_the_watched_rows_gain_nothing():
    random = np.random.default_rng(1)
    bins = random.integers(0, BINS, (3000, 5)).astype(np.uint8)
    labels = ((bins[:, 0] > 15) ^ (bins[:, 2] > 20)).astype(float)
    labels = np.where(random.random(3000) < 0.05, 1 - labels, labels)
    model = fit(bins[:2000], labels[:2000], 40, 3, 0.3, 5, 0.8)
    assert auc(labels[2000:], model.probability(bins[2000:])) > 0.92 and set(np.argsort(-model.gains)[:2]) == {0, 2}
    noise = random.integers(0, 2, 3000).astype(float)
    stopped = fit(bins, noise, 200, 3, 0.3, 5, 0.8, watch=np.arange(3000) % 4 == 0, patience=10)
    assert len(stopped.leaves) < 30
    assert fit(bins[:0], labels[:0], 2, 3, 0.3, 5, 0.8).probability(bins[:3]).tolist() == [0.5] * 3


def test_auc_is_the_area_under_the_points_of_each_group(spark):
    random = np.random.default_rng(2)
    rows = [(g, float(s), bool(random.random() < s / 40)) for g in ("a", "b", None) for s in random.integers(0, 40, 300)] + [("one class", 0.5, True), ("a", None, True)]
    points = roc_by_group(spark.createDataFrame(rows, "g string, s double, y boolean"), ["g"], "y", "s").toPandas()
    for group in ("a", "b", None):
        own = points[points.g == group if group else points.g.isna()].sort_values("threshold", ascending=False)
        scores, labels = zip(*((s, y) for g, s, y in rows if g == group and s is not None))
        x, y = np.append(0, own.fpr.astype(float)), np.append(0, own.tpr.astype(float))
        assert x[-1] == y[-1] == 1 and (np.diff(x) >= 0).all() and (np.diff(y) >= 0).all() and len(own) == len(set(scores))
        area = ((x[1:] - x[:-1]) * (y[1:] + y[:-1]) / 2).sum()
        assert np.allclose(own.auc.astype(float), area) and np.isclose(area, auc(np.array(labels, float), np.array(scores)))
    alone = points[points.g == "one class"].iloc[0]
    assert alone.tpr == 1 and np.isnan(alone.fpr) and np.isnan(alone.auc)


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_credit_classes_of_customers(spark, tables):
    root = os.path.join(DATA_DIR, tables)
    found = customer_credit.customer_credit_class(spark, root)
    inputs = customer_credit.customer_inputs(Tables(spark, root))
    assert found.count() == inputs.count() == found.select("customer_key").distinct().count()
    assert found.where("default_probability not between 0 and 1 or (credit_class = 'default') <> (default_probability > 0.5)").count() == 0
    outcomes = found.join(customer_credit.loan_outcomes(Tables(spark, root).loan_applications), "cif_number")
    mean, share, n = outcomes.agg(F.avg("default_probability"), F.avg(F.col("defaulted").cast("double")), F.count("*")).first()
    assert n < 200 or abs(mean - share) < 0.05
    assert store.latest_model(spark, root, customer_credit.MODEL_NAME)["metrics"].startswith('{"test_auc"')


def test_with_one_outcome_every_customer_gets_it(spark, root):
    rows = customer_credit.customer_inputs(Tables(spark, root))
    for defaulted, constant in ((True, 1.0), (False, 0.0), (None, 0.0)):
        assert customer_credit.fit_credit_classes(rows.withColumn("defaulted", F.lit(defaulted).cast("boolean")), 1) == (None, constant, None)


def test_published_table_answers_sql_and_keeps_other_tables(spark, tmp_path):
    path = str(tmp_path / "it's here")
    store.overwrite_version(spark.createDataFrame([(1, "v1"), (2, "v2")], "n int, model_version string"), path)
    for _ in range(2):
        store.publish(spark, "published_numbers", path, "n int, model_version string", "model_version")
        assert spark.sql("SELECT sum(n) FROM published_numbers").first()[0] == 3
    spark.sql("CREATE TABLE own_numbers USING parquet AS SELECT 1 AS n")
    with pytest.raises(ValueError):
        store.publish(spark, "own_numbers", path, "n int, model_version string", "model_version")
    assert spark.table("own_numbers").count() == 1
