"""Credit class of customers, learnt from the loans that some of them have.

Attributes and age may be missing; a missing value is an input of its own beside the median that stands in for it.
A logistic regression keeps probabilities in line with how often customers do default.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.evaluation import roc_by_group
from ledgerlens.operators.resolve import current_accounts, current_customers
from ledgerlens.operators.sampling import stratified_split
from ledgerlens.plans.features import AS_OF, account_totals
from ledgerlens.sources import store
from ledgerlens.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_NAME = "customer_credit_class"
SCORES = "ml_customer_credit_classes"
NUMERIC = ["credit_score", "age", "total_accounts", "total_balance"]
RATINGS = list(X.RISK_RATING_CODES)
FLAGS = ["is_business", "kyc_expired", *(f"rating_{rating.lower()}" for rating in RATINGS), *(f"{name}_missing" for name in NUMERIC)]


def customer_inputs(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Model inputs of every current customer with a credit score."""
    accounts = account_totals(current_accounts(t.acct_dim)).select("customer_key", "total_accounts", "total_balance")
    rows = current_customers(t.cust_dim).where("credit_score is not null").join(accounts, "customer_key", "left")
    is_ = lambda name, value: F.coalesce(F.col(name) == value, F.lit(False)).cast("double")
    numbers = {"credit_score": F.col("credit_score"), "age": X.years_between("date_of_birth", F.lit(as_of).cast("date")), "total_accounts": F.col("total_accounts"), "total_balance": F.col("total_balance")}
    return rows.select(
        "customer_key", "cif_number", *(value.cast("double").alias(name) for name, value in numbers.items()),
        is_("customer_type", "BUSINESS").alias("is_business"), is_("kyc_status", "EXPIRED").alias("kyc_expired"),
        *(is_("risk_rating", rating).alias(f"rating_{rating.lower()}") for rating in RATINGS),
        *(value.isNull().cast("double").alias(f"{name}_missing") for name, value in numbers.items()))


def loan_outcomes(loan_applications: DataFrame) -> DataFrame:
    """Per cif_number whether any approved loan defaulted; customers whose loans have no outcome yet are absent."""
    known = loan_applications.where("decision_status = 'APPROVED' and is_default is not null and cif_number is not null")
    return known.groupBy("cif_number").agg(F.max("is_default").alias("defaulted"))


def credit_pipeline() -> Pipeline:
    filled = [f"{name}_filled" for name in NUMERIC]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC, outputCols=filled, strategy="median"), VectorAssembler(inputCols=filled + FLAGS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(labelCol="label", regParam=0.001)])


def fit_credit_classes(rows: DataFrame, seed: int) -> tuple[PipelineModel | None, float, float | None]:
    """Model of the labelled rows (column defaulted), the probability that stands in where there is none, and the AUC on held-out rows.

    There is no model if fewer than two classes occur; then every customer gets the one that does, or ``no_default`` without any.
    """
    labelled = rows.where("defaulted is not null").withColumn("label", F.col("defaulted").cast("double"))
    classes = [row.label for row in labelled.select("label").distinct().collect()]
    if len(classes) < 2:
        return None, max(classes, default=0.0), None
    split = stratified_split(labelled, "customer_key", "defaulted", 0.75, seed).cache()
    # Inputs without any known value can't be imputed by a median; they count as 0, and their flags tell.
    model = credit_pipeline().fit(with_known_columns(split.where("split = 'train'")))
    tested = scored(with_known_columns(split.where("split = 'test'")), model)
    curve = roc_by_group(tested, [], "defaulted", "default_probability").select("auc").first()
    split.unpersist()
    return model, 0.0, curve.auc if curve else None


def with_known_columns(rows: DataFrame) -> DataFrame:
    known = rows.agg(*(F.count(name).alias(name) for name in NUMERIC)).first()
    return rows.withColumns({name: F.lit(0.0) for name in NUMERIC if not known[name]})


def scored(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(rows).withColumn("default_probability", vector_to_array("probability")[1])


def credit_class(probability: str | Column) -> Column:
    return F.when(X.col_of(probability) > 0.5, "default").otherwise("no_default")


def customer_credit_class(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train on customers whose loans have an outcome, save the model, and score every current customer."""
    t = Tables(spark, root)
    inputs = customer_inputs(t)
    model, constant, auc = fit_credit_classes(inputs.join(loan_outcomes(t.loan_applications), "cif_number", "left"), seed)
    version, scored_at = store.new_version("customer_credit"), store.run_time()
    path = store.table_dir(spark, root, f"models/{version}")
    if model:
        model.write().save(path)
    store.register_model(spark, root, MODEL_NAME, version, path if model else "", NUMERIC + FLAGS, {"test_auc": auc}, {"seed": seed, "constant": constant})
    log.info("customer credit classes %s: test AUC %s", version, auc)
    rows = scored(with_known_columns(inputs), model) if model else inputs.withColumn("default_probability", F.lit(constant))
    rows = rows.select("customer_key", "cif_number", "default_probability", credit_class("default_probability").alias("credit_class"),
                       F.lit(version).alias("model_version"), F.lit(scored_at).cast("timestamp").alias("scored_at"))
    target = store.table_dir(spark, root, SCORES)
    store.overwrite_version(rows, target)
    return spark.read.parquet(target).where(F.col("model_version") == version).select(rows.columns)
