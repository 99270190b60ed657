"""Laws of the model jobs: coverage, split shares, quality floors, idempotent scoring, scorer agreement."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.plans import  fraud_model
from ledgerlens.sources import store
from ledgerlens.sources.tables import read_table


def test_fraud_model_training_laws(spark, root):
    out = fraud_model.fraud_model_training(spark, root)
    fact = read_table(spark, root, "txn_fact").select("transaction_key", "is_fraud")
    assert out.count() == fact.count() == out.select("transaction_key").distinct().count()
    j = out.join(fact, "transaction_key")
    for r in j.groupBy("is_fraud").agg(F.avg((F.col("split") == "train").cast("double")).alias("s")).collect():
        assert abs(r["s"] - 0.8) <= 0.01
    test = j.filter(F.col("split") == "test").withColumn("label", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label").evaluate(test)
    assert auc >= 0.80
    assert out.filter(F.col("fraud_prediction") != (F.col("fraud_probability") > 0.5)).count() == 0


def test_incremental_scoring_is_idempotent(spark, root):
    first = fraud_model.score_unscored_transactions(spark, root).count()
    assert fraud_model.score_unscored_transactions(spark, root).count() == 0
    scores = spark.read.parquet(store.table_dir(spark, root, fraud_model.SCORES)).filter(F.col("transaction_key").isNull())
    assert scores.count() == scores.select("transaction_id").distinct().count() >= first
