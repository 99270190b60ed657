"""Data-quality and statistical analysis jobs.

Upstream fraud-score evaluation, class balance, reproducible splits and
samples, the load audit, and the correlation / variance / principal-component
analysis of the clustering features.  Multi-column statistics are computed in
one distributed pass each (variances as one aggregate, the correlation matrix
as MLlib's tree-aggregated Gramian), and only the small result is reshaped into
long form.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as EV
from ledgerlens.operators.resolve import current_customers
from ledgerlens.operators.sampling import seeded_sample as _seeded_sample
from ledgerlens.operators.sampling import stratified_split as _stratified_split
from ledgerlens.plans.features import (
    CLUSTER_FEATURES, CUSTOMER_360_SQL, PCA_FEATURES, clustering_inputs, customer_360_frame, segment_features_frame)
from ledgerlens.sources.tables import TABLE_COLUMNS, Tables, read_table

DEFAULT_SEED = 42


def _scored_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_fact").filter(F.col("fraud_risk_score").isNotNull())


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Label by prediction counts of the upstream fraud score at ``threshold``."""
    return EV.confusion_counts(_scored_fact(spark, root), "is_fraud", F.col("fraud_risk_score") > threshold)


CONFUSION_MATRIX_SQL = """
WITH t AS (SELECT is_fraud AS actual, fraud_risk_score > 0.5 AS predicted FROM txn_fact WHERE fraud_risk_score IS NOT NULL),
g AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) v(actual, predicted))
SELECT g.actual, g.predicted, count(t.actual) AS row_count
FROM g LEFT JOIN t ON t.actual = g.actual AND t.predicted = g.predicted GROUP BY g.actual, g.predicted"""


def score_evaluation(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1, accuracy and rank-sum AUC of the upstream fraud score."""
    df = _scored_fact(spark, root)
    metrics = EV.threshold_metrics(df, "is_fraud", "fraud_risk_score", threshold).withColumn("_k", F.lit(1))
    auc = EV.rank_sum_auc(df, "is_fraud", "fraud_risk_score").withColumn("_k", F.lit(1))
    return metrics.join(auc, "_k").drop("_k")


SCORE_EVALUATION_SQL = """
WITH t AS (SELECT is_fraud AS a, fraud_risk_score AS s FROM txn_fact WHERE fraud_risk_score IS NOT NULL),
m AS (SELECT count(*) AS rows, count(*) FILTER (WHERE a AND s > 0.5) AS tp, count(*) FILTER (WHERE NOT a AND s > 0.5) AS fp,
             count(*) FILTER (WHERE a AND NOT s > 0.5) AS fn, count(*) FILTER (WHERE NOT a AND NOT s > 0.5) AS tn FROM t),
c AS (SELECT s, count(*) FILTER (WHERE a) AS pos, count(*) FILTER (WHERE NOT a) AS neg FROM t GROUP BY s),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
auc AS (SELECT sum(pos * (nb + neg * 0.5)) / nullif(CAST(sum(pos) * sum(neg) AS DOUBLE), 0) AS auc FROM r),
p AS (SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM m)
SELECT rows, tp, fp, fn, tn, precision, recall, 2 * precision * recall / nullif(precision + recall, 0) AS f1,
       (tp + tn) / nullif(rows, 0) AS accuracy, auc.auc FROM p, auc"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve points of the upstream fraud score, one per distinct score."""
    return EV.roc_points(read_table(spark, root, "txn_fact"), "is_fraud", "fraud_risk_score")


ROC_CURVE_SQL = """
WITH c AS (SELECT fraud_risk_score AS s, count(*) FILTER (WHERE is_fraud) AS pos, count(*) FILTER (WHERE NOT is_fraud) AS neg
           FROM txn_fact WHERE fraud_risk_score IS NOT NULL GROUP BY 1),
r AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM c)
SELECT s AS threshold, tp / nullif(P, 0) AS tpr, fp / nullif(N, 0) AS fpr, tp / nullif(tp + fp, 0) AS precision FROM r"""


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight (negatives / positives) of the fraud and default labels."""
    t = Tables(spark, root)
    fraud = t.txn_fact.agg(F.count_if(F.col("is_fraud")).alias("positives"), F.count_if(~F.col("is_fraud")).alias("negatives")) \
        .withColumn("dataset", F.lit("fraud"))
    loans = t.loan_applications.filter((F.col("decision_status") == "APPROVED") & F.col("is_default").isNotNull())
    default = loans.agg(F.count_if(F.col("is_default")).alias("positives"),
                        F.count_if(~F.col("is_default")).alias("negatives")).withColumn("dataset", F.lit("default"))
    both = fraud.unionByName(default)
    return both.select("dataset", "positives", "negatives",
                       F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("positive_weight"))


CLASS_WEIGHTS_SQL = """
WITH f AS (SELECT 'fraud' AS dataset, count(*) FILTER (WHERE is_fraud) AS positives, count(*) FILTER (WHERE NOT is_fraud) AS negatives
           FROM txn_fact),
d AS (SELECT 'default' AS dataset, count(*) FILTER (WHERE is_default) AS positives, count(*) FILTER (WHERE NOT is_default) AS negatives
      FROM loan_applications WHERE decision_status = 'APPROVED' AND is_default IS NOT NULL)
SELECT dataset, positives, negatives, CAST(negatives AS DOUBLE) / nullif(positives, 0) AS positive_weight
FROM (SELECT * FROM f UNION ALL SELECT * FROM d)"""


def stratified_split(spark: SparkSession, root: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/test assignment of every transaction, stratified by the fraud label, from a seed."""
    fact = read_table(spark, root, "txn_fact").select("transaction_key", "is_fraud")
    return _stratified_split(fact, "transaction_key", "is_fraud", train_fraction, seed).select(
        "transaction_key", "is_fraud", "split")


def seeded_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible sample of n current customers."""
    cust = current_customers(read_table(spark, root, "cust_dim")).select("customer_key", "cif_number")
    return _seeded_sample(cust, "customer_key", n, seed)


AUDIT_TABLES = ["txn_fact", "txn_staging", "cust_dim", "acct_dim", "cust_address", "branch_dim", "product_dim",
                "loan_applications", "loan_payments", "revenue_monthly", "digital_daily", "balance_daily"]


def audit_frame(df: DataFrame, name: str) -> DataFrame:
    key = df.columns[0]
    counts = df.agg(F.count("*").alias("row_count"), F.countDistinct(key).alias("distinct_keys"),
                    F.count_if(F.col(key).isNull()).alias("null_keys")).withColumn("_k", F.lit(1))
    distinct = df.distinct().agg(F.count("*").alias("_distinct")).withColumn("_k", F.lit(1))
    return counts.join(distinct, "_k").select(
        F.lit(name).alias("table_name"), "row_count", F.lit(key).alias("key_column"), "distinct_keys", "null_keys",
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"))


def table_row_audit(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row count, distinct and null keys, and whole-row duplicates of every loaded table."""
    frames = [audit_frame(read_table(spark, root, name), name) for name in (tables or AUDIT_TABLES)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, '{TABLE_COLUMNS[name][0]}' AS key_column, "
    f"count(DISTINCT {TABLE_COLUMNS[name][0]}) AS distinct_keys, count(*) FILTER (WHERE {TABLE_COLUMNS[name][0]} IS NULL) AS null_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows FROM {name}"
    for name in AUDIT_TABLES)


def _clustering_matrix(spark: SparkSession, root: str) -> DataFrame:
    return clustering_inputs(customer_360_frame(Tables(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 19 clustering features (nulls as 0), long form.

    MLlib's ``Correlation`` computes the whole matrix in one distributed pass
    (a tree-aggregated Gramian); only the 19 x 19 result reaches the driver.
    """
    df = _clustering_matrix(spark, root)
    vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_v").transform(df).select("_v")
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)  # the Gramian makes more than one pass
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    vec.unpersist()
    spread = df.agg(*(F.var_samp(c).alias(c) for c in CLUSTER_FEATURES)).first()
    rows = []
    for i, a in enumerate(CLUSTER_FEATURES):
        for j, b in enumerate(CLUSTER_FEATURES):
            v = float(matrix[i, j])
            rows.append((a, b, v if v == v and spread[a] and spread[b] else None))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"


_CLUSTER_INPUTS_SQL = f"SELECT customer_key, {', '.join(_clean_sql(c) for c in CLUSTER_FEATURES)} FROM ({CUSTOMER_360_SQL})"

CORRELATION_MATRIX_SQL = f"WITH x AS ({_CLUSTER_INPUTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + (f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END" if a == b else
       f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN corr({a}, {b}) END")
    + " AS correlation FROM x"
    for a in CLUSTER_FEATURES for b in CLUSTER_FEATURES)


def zero_variance_features(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of each clustering feature (nulls as 0) and whether it is dropped before scaling."""
    df = _clustering_matrix(spark, root)
    one = df.agg(*[F.var_samp(c).alias(c) for c in CLUSTER_FEATURES])
    rows = one.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("variance"))
                                          for c in CLUSTER_FEATURES])).alias("r")).select("r.*")
    return rows.withColumn("variance", F.when(F.isnan("variance"), F.lit(None)).otherwise(F.col("variance"))) \
        .withColumn("dropped", F.coalesce(F.col("variance") == 0, F.lit(True)))


ZERO_VARIANCE_FEATURES_SQL = f"WITH x AS ({_CLUSTER_INPUTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, var_samp({c}) AS variance, coalesce(var_samp({c}) = 0, true) AS dropped FROM x"
    for c in CLUSTER_FEATURES)


def standardised_vectors(df: DataFrame, features: list[str], out: str = "features") -> tuple[DataFrame, list[str]]:
    """Assemble ``features`` and scale to mean 0, sample sd 1 (MLlib StandardScaler)."""
    assembled = VectorAssembler(inputCols=features, outputCol="_raw").transform(df)
    scaler = StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True).fit(assembled)
    return scaler.transform(assembled).drop("_raw"), features


def pca_input(spark: SparkSession, root: str) -> DataFrame:
    """Segment features with no null among the 12 principal-component inputs."""
    seg = segment_features_frame(Tables(spark, root))
    return seg.na.drop(subset=PCA_FEATURES).select(
        "customer_key", "cif_number", *[F.col(c).cast("double").alias(c) for c in PCA_FEATURES])


def pca_components(spark: SparkSession, root: str) -> DataFrame:
    """Variance explained by each principal component of the 12 standardised segment features."""
    df = pca_input(spark, root)
    variances = df.agg(*[F.var_samp(c).alias(c) for c in PCA_FEATURES]).first().asDict()
    flat = [c for c, v in variances.items() if v is None or v == 0]
    if flat:
        raise ValueError(f"zero-variance segment features cannot be standardised: {', '.join(flat)}")
    vec, _ = standardised_vectors(df, PCA_FEATURES)
    k = len(PCA_FEATURES)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vec)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    rows, cum = [], 0.0
    for i, r in enumerate(ratios):
        cum += r
        rows.append((i + 1, r * k, r, cum))
    return spark.createDataFrame(rows, "component int, variance double, explained_ratio double, cumulative_ratio double")
