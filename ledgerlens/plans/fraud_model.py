"""Supervised fraud model: training, registry, batch and incremental scoring, dashboards.

Training reads the labelled feature table, splits it 80/20 per label from a
seed, carves a validation slice out of the training part for early stopping,
weights positives by negatives/positives, and boosts trees on shares of the rows
side by side.  Scores of every transaction go to the ``fraud_scores`` table
(partition per model version); the model is saved and registered.  Incremental scoring reads the raw feed, computes features over
each account's full history, anti-joins the ids already scored and appends
only new ones, so it can run any number of times.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.boosted_tables import BoostedTrees, fit_table
from ledgerlens.operators.evaluation import threshold_metrics
from ledgerlens.operators.histogram import equal_width_histogram
from ledgerlens.operators.resolve import canonical_staging, latest_per_key
from ledgerlens.operators.sampling import stratified_split, uniform_draw
from ledgerlens.plans.features import (
    FRAUD_FEATURES, fraud_training_frame_of, staging_features_frame, staging_history)
from ledgerlens.sources import store
from ledgerlens.sources.tables import Tables, require_columns

log = logging.getLogger(__name__)

MODEL_NAME = "fraud_gbt"
SCORES = "fraud_scores"
SCORE_SCHEMA = ("transaction_id string, transaction_key bigint, fraud_probability double, fraud_prediction boolean, "
                "split string, scored_at timestamp, model_version string")
GBT_PARAMS = dict(trees=200, depth=6, learn_rate=0.1, row_share=0.8, column_share=0.8, patience=10)


def positive_weight(df: DataFrame, label: str) -> float:
    """negatives / positives of ``label`` (1.0 when there are no positives)."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return float(row["n"]) / row["p"] if row["p"] else 1.0


def inputs_of(features: list[str]) -> F.Column:
    return F.array(*[F.col(name).cast("double") for name in features])


def train_fraud_model(spark: SparkSession, root: str, seed: int = 42, params: dict | None = None) -> dict:
    """Train, evaluate, save and register the fraud model; write scores of every transaction."""
    t = Tables(spark, root)
    frame = fraud_training_frame_of(t)
    require_columns(frame, FRAUD_FEATURES + ["is_fraud"], "fraud training frame")
    txn = t.txn_fact.select("transaction_key", "transaction_id")
    data = stratified_split(frame, "transaction_key", "is_fraud", 0.8, seed)
    data = data.withColumn("is_val", (F.col("split") == "train") & (uniform_draw("transaction_key", seed + 1) < 0.1))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.filter(F.col("split") == "train")
    w = positive_weight(train, "is_fraud")
    model = fit_table(train, inputs_of(FRAUD_FEATURES), F.col("is_fraud"), seed=seed, watched=F.col("is_val"), **(params or GBT_PARAMS))
    version = store.new_version("fraud")
    model_path = store.table_dir(spark, root, f"models/{version}")
    model.save(spark, model_path)

    scored = score_features(model, data, FRAUD_FEATURES).select(
        "transaction_key", "is_fraud", "split", "fraud_probability").persist(StorageLevel.MEMORY_AND_DISK)
    test = scored.filter(F.col("split") == "test")
    metrics = threshold_metrics(test, "is_fraud", "fraud_probability", 0.5).first().asDict()
    metrics["auc"] = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="is_fraud",
                                                   metricName="areaUnderROC").evaluate(test)
    importances = dict(zip(FRAUD_FEATURES, model.importances))
    metrics["trees"] = sum(len(share.leaves) for share in model.shares)
    log.info("fraud model %s hold-out: %s", version, {k: metrics[k] for k in
                                                       ("precision", "recall", "f1", "accuracy", "auc")})
    scored_at = store.run_time()
    out = (scored.join(txn, "transaction_key")
           .select("transaction_id", "transaction_key", "fraud_probability",
                   (F.col("fraud_probability") > 0.5).alias("fraud_prediction"), "split",
                   F.lit(scored_at).cast("timestamp").alias("scored_at"), F.lit(version).alias("model_version")))
    store.overwrite_version(out, store.table_dir(spark, root, SCORES))
    store.register_model(spark, root, MODEL_NAME, version, model_path, FRAUD_FEATURES,
                         {**metrics, "importances": importances}, {**(params or GBT_PARAMS), "seed": seed,
                                                                   "positive_weight": w})
    store.record_run(spark, root, "fraud_model_training", version,
                     {"metrics": metrics, "rows": data.count(), "positive_weight": w})
    data.unpersist()
    scored.unpersist()
    return {"version": version, "model_path": model_path, "metrics": metrics, "importances": importances}


def fraud_model_training(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train the fraud model and return this run's score of every transaction."""
    run = train_fraud_model(spark, root, seed)
    scores = spark.read.parquet(store.table_dir(spark, root, SCORES))
    return scores.filter(F.col("model_version") == run["version"]).select(
        "transaction_key", "fraud_probability", "fraud_prediction", "split", "model_version", "scored_at")


def registered_fraud_model(spark: SparkSession, root: str) -> tuple[BoostedTrees, dict]:
    """The latest registered fraud model; trains one when none is registered yet."""
    entry = store.latest_model(spark, root, MODEL_NAME)
    if entry is None:
        train_fraud_model(spark, root)
        entry = store.latest_model(spark, root, MODEL_NAME)
    return BoostedTrees.load(spark, entry["model_path"]), entry


def score_features(model: BoostedTrees, feats: DataFrame, features: list[str]) -> DataFrame:
    require_columns(feats, features, "scoring features")
    return feats.withColumn("fraud_probability", model.probability(inputs_of(features)))


def score_unscored(spark: SparkSession, root: str) -> tuple[DataFrame, int, int]:
    """Append scores for raw-feed ids that have none yet; returns (appended rows, appended, skipped)."""
    t = Tables(spark, root)
    model, entry = registered_fraud_model(spark, root)
    canonical = canonical_staging(t.txn_staging)
    skipped = canonical.filter(F.col("transaction_timestamp").isNull() | F.col("transaction_amount").isNull()).count()
    history = staging_history(t.txn_staging)
    path = store.table_dir(spark, root, SCORES)
    existing = store.read_or_empty(spark, path, SCORE_SCHEMA).select("transaction_id").distinct()
    pending = history.join(existing, "transaction_id", "left_anti").select("transaction_id")
    version = entry["model_version"]
    if pending.limit(1).count() == 0:
        log.info("no unscored raw-feed transactions (%d skipped for missing timestamp or amount)", skipped)
        return spark.createDataFrame([], SCORE_SCHEMA), 0, skipped
    # features need each pending id's whole account history, but only for accounts with pending ids
    accounts = history.join(pending, "transaction_id", "left_semi").select("account_number").distinct()
    feats = (staging_features_frame(history.join(accounts, "account_number", "left_semi"), t.acct_dim, t.cust_dim)
             .join(pending, "transaction_id", "left_semi"))
    scored_at = store.run_time()
    rows = score_features(model, feats, list(entry["features"])).select(
        "transaction_id", F.lit(None).cast("long").alias("transaction_key"), "fraud_probability",
        (F.col("fraud_probability") > 0.5).alias("fraud_prediction"), F.lit(None).cast("string").alias("split"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"), F.lit(version).alias("model_version"))
    store.append(rows, path)
    appended = (spark.read.parquet(path)
                .filter((F.col("model_version") == version) & (F.col("scored_at") == F.lit(scored_at).cast("timestamp"))
                        & F.col("transaction_key").isNull()))
    n = appended.count()
    log.info("scored %d new raw-feed transactions (%d skipped for missing timestamp or amount)", n, skipped)
    return appended, n, skipped


def score_unscored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Incrementally score raw-feed transactions without a score; returns the rows appended by this run."""
    rows, _, _ = score_unscored(spark, root)
    return rows.select("transaction_id", "fraud_probability", "fraud_prediction", "model_version", "scored_at")


def fraud_staging_scoring(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00",
                          hours: int = 24) -> DataFrame:
    """Score the raw feed's last ``hours`` with the registered model; logs the high-risk count and top 10."""
    t = Tables(spark, root)
    model, entry = registered_fraud_model(spark, root)
    history = staging_history(t.txn_staging)
    end = F.lit(as_of).cast("timestamp_ntz")
    feats = staging_features_frame(history, t.acct_dim, t.cust_dim).filter(
        (F.col("transaction_timestamp") >= end - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("transaction_timestamp") < end))
    amounts = history.select("transaction_id", "transaction_amount")
    out = score_features(model, feats, list(entry["features"])).select(
        "transaction_id", "account_number", "fraud_probability").join(amounts, "transaction_id").select(
        "transaction_id", "account_number", "transaction_amount", "fraud_probability",
        (F.col("fraud_probability") > 0.5).alias("fraud_prediction"))
    high = out.filter(F.col("fraud_probability") > 0.5)
    log.info("raw-feed rows above 0.5: %d; top 10: %s", high.count(),
             [r.asDict() for r in high.orderBy(F.desc("fraud_probability"), "transaction_id").limit(10).collect()])
    return out


# --------------------------------------------------------------------------- dashboard views of the score table

def fraud_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """All fraud score rows written over these tables (training runs and incremental scoring).

    Makes sure a model exists and that the raw feed has been scored, then reads the table.
    """
    score_unscored(spark, root)
    return spark.read.parquet(store.table_dir(spark, root, SCORES))


def latest_score_per_transaction(scores: DataFrame) -> DataFrame:
    """One row per transaction_id: latest scored_at, then greatest model_version (partial aggregate)."""
    return latest_per_key(scores, ["transaction_id"], ["scored_at", "model_version", "fraud_probability"])


def latest_score_per_key(scores: DataFrame) -> DataFrame:
    """The latest score of every transaction; those of the conformed fact go by their key, as an id can stand for several."""
    return latest_per_key(scores, ["transaction_id", "transaction_key"], ["scored_at", "model_version", "fraud_probability"])


def fraud_score_kpis(spark: SparkSession, root: str) -> DataFrame:
    s = latest_score_per_key(fraud_score_rows(spark, root))
    return s.agg(F.count("*").alias("scored"), F.avg("fraud_probability").alias("avg_probability"),
                 F.count_if(F.col("fraud_prediction")).alias("predicted_fraud"),
                 F.try_divide(F.count_if(F.col("fraud_prediction")).cast("double"), F.count("*").cast("double")).alias("fraud_rate"),
                 F.count_if(F.col("fraud_probability") > 0.7).alias("high_risk"))


def predicted_fraud_by_day(spark: SparkSession, root: str) -> DataFrame:
    s = latest_score_per_key(fraud_score_rows(spark, root))
    return (s.groupBy(F.to_date("scored_at").alias("scored_date"))
            .agg(F.count("*").alias("scored"), F.count_if(F.col("fraud_prediction")).alias("predicted_fraud"))
            .orderBy("scored_date"))


def fraud_probability_histogram(spark: SparkSession, root: str, n_bins: int = 50) -> DataFrame:
    s = latest_score_per_key(fraud_score_rows(spark, root))
    return equal_width_histogram(s, "fraud_probability", n_bins, "transaction_count")


def high_risk_predictions(spark: SparkSession, root: str, threshold: float = 0.7, k: int = 20) -> DataFrame:
    s = latest_score_per_key(fraud_score_rows(spark, root)).filter(F.col("fraud_probability") > threshold)
    top = s.orderBy(F.desc("fraud_probability"), F.asc("transaction_id")).limit(k)
    stg = canonical_staging(Tables(spark, root).txn_staging, "channel_name").select(
        "transaction_id", "transaction_amount", "channel_name", "transaction_timestamp")
    return (top.join(stg, "transaction_id", "left")
            .select("transaction_id", "fraud_probability", "transaction_amount", "channel_name", "transaction_timestamp",
                    "scored_at")
            .orderBy(F.desc("fraud_probability"), F.asc("transaction_id")))


def latest_fraud_scores(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    s = fraud_score_rows(spark, root)
    return (s.select("transaction_id", "fraud_probability", "fraud_prediction", "model_version", "scored_at")
            .orderBy(F.desc("scored_at"), F.desc("transaction_id"), F.desc("model_version")).limit(k))


def recent_scored_transactions(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00", hours: int = 24,
                               channel_name: str = "All", transaction_type: str = "All",
                               high_value_only: bool = False, min_probability: float = 0.0,
                               k: int = 10_000) -> DataFrame:
    """Dashboard feed: newest raw-feed rows of the last ``hours`` with fraud probability, filters before the limit."""
    s = latest_score_per_transaction(fraud_score_rows(spark, root)).select(
        "transaction_id", "fraud_probability", "fraud_prediction")
    end = F.lit(as_of).cast("timestamp_ntz")
    stg = canonical_staging(Tables(spark, root).txn_staging).filter(
        (F.col("transaction_timestamp") >= end - F.expr(f"INTERVAL {int(hours)} HOURS"))
        & (F.col("transaction_timestamp") < end))
    if channel_name != "All":
        stg = stg.filter(F.col("channel_name") == channel_name)
    if transaction_type != "All":
        stg = stg.filter(F.col("transaction_type") == transaction_type)
    if high_value_only:
        stg = stg.filter(F.col("transaction_amount") > 5000)
    df = stg.join(s, "transaction_id", "left")
    if min_probability and min_probability > 0:
        df = df.filter(F.col("fraud_probability") >= min_probability)
    return (df.select("transaction_id", "account_number", "transaction_timestamp", "transaction_type",
                      "transaction_amount", "channel_name", "merchant_name", "is_international", "fraud_probability",
                      "fraud_prediction")
            .orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id")).limit(k))

