"""Feature tables: fraud, anomaly, credit, churn, customer-360, segmentation, dashboard customers.

One definition per feature set, used for training, batch scoring and stream
scoring alike.  Fact sources are always aggregated on their own key before
they meet the customer row (aggregate-then-join), and every such aggregate is
a partial (map-side combined) aggregate, so a customer holding a large share
of the facts reduces to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.resolve import (
    CANONICAL_STAGING_CTE, CURRENT_ACCOUNTS_CTE, CURRENT_CUSTOMERS_CTE, canonical_staging, current_accounts, current_customers, distinct_rows, latest_per_key, one_per_id)
from ledgerlens.operators.velocity import RangeAgg, velocity_windows
from ledgerlens.sources.tables import Tables

AS_OF = "2025-01-01"

# The 17 inputs of the supervised fraud model, in model order.
FRAUD_FEATURES = [
    "transaction_amount", "is_international", "is_high_value", "txn_hour", "is_late_night", "is_weekend",
    "channel_encoded", "txn_type_encoded", "txns_last_24h", "txns_last_1h", "amount_last_24h",
    "cust_avg_amount", "cust_stddev_amount", "amount_zscore", "credit_score", "customer_tenure_years",
    "risk_rating_encoded",
]

# Defaults when the customer is unknown or an attribute is null.
DEFAULT_CREDIT_SCORE = 700
DEFAULT_TENURE_YEARS = 5.0
DEFAULT_RISK_CODE = 1


def _supervised_fraud_features(rows: DataFrame, key: str, row_id: str, channel: str, txn_type: str,
                               customer: DataFrame, customer_key: str) -> DataFrame:
    """The 17 supervised features over ``rows`` (one per ``row_id``), windows per ``key``.

    ``rows`` carries: key, row_id, transaction_timestamp, amount (double),
    is_international, channel, type and ``customer_key`` (may be null).
    """
    with_windows = velocity_windows(
        rows, key, "transaction_timestamp", row_id,
        [RangeAgg("txns_last_24h", "count", 24), RangeAgg("txns_last_1h", "count", 1),
         RangeAgg("amount_last_24h", "sum", 24, "amount")])
    per_key = rows.groupBy(key).agg(F.avg("amount").alias("cust_avg_amount"),
                                    F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("cust_stddev_amount"))
    cust = customer.select(
        F.col("customer_key").alias(customer_key),
        F.col("credit_score").alias("_cs"), F.col("customer_tenure_years").alias("_ten"),
        F.col("risk_rating").alias("_rr"))
    df = with_windows.join(per_key, key, "left").join(cust, customer_key, "left")
    ts = F.col("transaction_timestamp")
    return df.select(
        "*",
        F.col("amount").alias("transaction_amount_d"),
        X.bool_to_int("is_international").alias("is_international_i"),
        X.flag(F.col("amount") > X.HIGH_VALUE_THRESHOLD).alias("is_high_value_i"),
        F.hour(ts).alias("txn_hour"),
        X.flag(X.is_late_night(ts)).alias("is_late_night"),
        X.flag(X.is_weekend(ts)).alias("is_weekend"),
        X.code_map(channel, X.CHANNEL_CODES, 0).alias("channel_encoded"),
        X.code_map(txn_type, X.TXN_TYPE_CODES, 0).alias("txn_type_encoded"),
        ((F.col("amount") - F.col("cust_avg_amount")) / (F.col("cust_stddev_amount") + F.lit(0.01))).alias("amount_zscore"),
        F.coalesce(F.col("_cs"), F.lit(DEFAULT_CREDIT_SCORE)).cast("int").alias("credit_score"),
        F.coalesce(F.col("_ten"), F.lit(DEFAULT_TENURE_YEARS)).cast("double").alias("customer_tenure_years"),
        X.code_map("_rr", X.RISK_RATING_CODES, DEFAULT_RISK_CODE).alias("risk_rating_encoded"),
    )


def _fraud_feature_columns() -> list[F.Column]:
    return [
        F.col("transaction_amount_d").alias("transaction_amount"),
        F.col("is_international_i").alias("is_international"),
        F.col("is_high_value_i").alias("is_high_value"),
        "txn_hour", "is_late_night", "is_weekend", "channel_encoded", "txn_type_encoded",
        F.col("txns_last_24h").cast("long").alias("txns_last_24h"),
        F.col("txns_last_1h").cast("long").alias("txns_last_1h"),
        "amount_last_24h", "cust_avg_amount", "cust_stddev_amount", "amount_zscore", "credit_score",
        "customer_tenure_years", "risk_rating_encoded",
    ]


def fraud_features_frame(t: Tables, *carried: str) -> DataFrame:
    """17 supervised fraud features per txn_fact row, windows per account over its whole history; ``carried`` names input columns to keep."""
    rows = t.txn_fact.select(
        "transaction_key", "account_key", "customer_key", "transaction_timestamp", "is_international", "channel",
        "transaction_type", F.col("transaction_amount").cast("double").alias("amount"))
    feats = _supervised_fraud_features(rows, "account_key", "transaction_key", "channel", "transaction_type",
                                       current_customers(t.cust_dim), "customer_key")
    return feats.select("transaction_key", "account_key", *carried, *_fraud_feature_columns())


def fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """The 17 supervised fraud features for every transaction of the conformed fact."""
    return fraud_features_frame(Tables(spark, root))


def staging_history(txn_staging: DataFrame) -> DataFrame:
    """Raw-feed history usable for features: rows with timestamp and amount, one of them per id."""
    return canonical_staging(txn_staging.filter(F.col("transaction_timestamp").isNotNull() & F.col("transaction_amount").isNotNull()))


def staging_features_frame(history: DataFrame, acct_dim: DataFrame, cust_dim: DataFrame) -> DataFrame:
    """Fraud features for every row of a raw-feed ``history`` (one row per transaction_id).

    Windows and account statistics run over the account_number's rows in
    ``history``; customer attributes come from the current account carrying
    that number and its current customer (defaults when unknown).
    """
    from ledgerlens.plans.reports import latest_account_by_number
    acct = latest_account_by_number(acct_dim).select("account_number", F.col("customer_key").alias("_ck"))
    rows = history.select(
        "transaction_id", "account_number", "transaction_timestamp", "is_international", "channel_name",
        "transaction_type", F.col("transaction_amount").cast("double").alias("amount")).join(acct, "account_number", "left")
    feats = _supervised_fraud_features(rows, "account_number", "transaction_id", "channel_name", "transaction_type",
                                       current_customers(cust_dim), "_ck")
    return feats.select("transaction_id", "account_number", "transaction_timestamp", *_fraud_feature_columns())


def fraud_features_staging(spark: SparkSession, root: str, as_of: str = "2025-01-01 00:00:00",
                           hours: int = 24) -> DataFrame:
    """Fraud features of raw-feed transactions in [as_of - hours, as_of), windows over full account history."""
    t = Tables(spark, root)
    feats = staging_features_frame(staging_history(t.txn_staging), t.acct_dim, t.cust_dim)
    end = F.lit(as_of).cast("timestamp_ntz")
    window = (F.col("transaction_timestamp") >= end - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("transaction_timestamp") < end)
    return feats.filter(window).select("transaction_id", "account_number", *FRAUD_FEATURES)


def fraud_training_frame_of(t: Tables) -> DataFrame:
    feats = fraud_features_frame(t)
    label = t.txn_fact.select("transaction_key", X.bool_to_int("is_fraud").alias("is_fraud"))
    out = feats.join(label, "transaction_key").select("transaction_key", *FRAUD_FEATURES, "is_fraud")
    return out.na.fill(0)


def fraud_training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training table: the 17 fraud features (nulls -> 0) and is_fraud as 0/1."""
    return fraud_training_frame_of(Tables(spark, root))


# --------------------------------------------------------------------------- anomaly features

ANOMALY_FEATURES = [
    "transaction_amount", "is_international", "is_high_value", "transaction_hour", "day_of_week",
    "transactions_last_hour", "amount_last_24h", "avg_amount_last_10_txn", "amount_vs_avg_ratio",
    "amount_vs_balance_ratio", "is_unusual_hour", "is_weekend", "credit_score", "credit_limit",
    "channel_encoded", "transaction_type_encoded", "account_type_encoded",
]
ENCODED_SOURCES = {
    "channel_encoded": "channel", "transaction_type_encoded": "transaction_type",
    "account_type_encoded": "account_type", "risk_rating_encoded": "risk_rating",
    "customer_segment_encoded": "customer_segment",
}


def _rank_codes(values: DataFrame, source: str, target: str) -> DataFrame:
    """(value, code): 0-based rank of each distinct non-null value (byte order).

    The distinct values form a small frame (bounded by the category domain);
    AQE broadcasts it to the join when its measured size allows.
    """
    return (values.select(source).filter(F.col(source).isNotNull()).distinct()
            .withColumn(target, (F.dense_rank().over(Window.orderBy(source)) - 1).cast("int")))


def anomaly_features_frame(t: Tables, as_of: str = AS_OF, months: int = 6) -> DataFrame:
    """Anomaly-detection features of transactions in the ``months`` before ``as_of``.

    Velocity windows per customer see the whole history (also before the cut);
    the cut is applied afterwards.  The category codes and the credit-score
    median depend only on which rows are in the cut, so they are computed from
    the cut rows joined to the dimensions, without the windowed frame.
    """
    fact = t.txn_fact.select(
        "transaction_key", "transaction_id", "customer_key", "account_key", "transaction_amount", "transaction_type",
        "channel", "is_international", "is_high_value", "fraud_risk_score", "transaction_timestamp",
        F.col("transaction_amount").cast("double").alias("amount"))
    cut = F.add_months(F.lit(as_of).cast("date"), -months).cast("timestamp_ntz")
    cust = current_customers(t.cust_dim).select("customer_key", "credit_score", "risk_rating", "customer_segment")
    acct = current_accounts(t.acct_dim).select("account_key", "account_type", "account_balance", "credit_limit")

    # rows in the cut with their dimension attributes: source of the codes and the median
    in_cut = (fact.filter(F.col("transaction_timestamp") >= cut)
              .select("customer_key", "account_key", "channel", "transaction_type"))
    attrs = in_cut.join(cust, "customer_key", "left").join(acct.select("account_key", "account_type"), "account_key", "left")
    median = attrs.agg(F.median(F.col("credit_score").cast("double")).alias("_median"))
    codes = {target: _rank_codes(attrs, source, target) for target, source in ENCODED_SOURCES.items()}

    win = velocity_windows(fact, "customer_key", "transaction_timestamp", "transaction_key",
                           [RangeAgg("transactions_last_hour", "count", 1), RangeAgg("amount_last_24h", "sum", 24, "amount")],
                           prev_mean=("avg_amount_last_10_txn", "amount", 10))
    win = win.filter(F.col("transaction_timestamp") >= cut)
    df = win.join(cust, "customer_key", "left").join(acct, "account_key", "left")
    df = df.join(F.broadcast(median), how="left")  # one-row frame
    for target, source in ENCODED_SOURCES.items():
        df = df.join(codes[target], source, "left")
    ts = F.col("transaction_timestamp")
    return df.select(
        "transaction_key", "transaction_id", "customer_key", "account_key",
        F.col("amount").alias("transaction_amount"),
        X.bool_to_int("is_international").alias("is_international"),
        X.bool_to_int("is_high_value").alias("is_high_value"),
        F.col("fraud_risk_score").alias("existing_fraud_score"),
        "transaction_timestamp",
        F.hour(ts).alias("transaction_hour"),
        F.dayofweek(ts).alias("day_of_week"),
        F.col("transactions_last_hour").cast("long").alias("transactions_last_hour"),
        "amount_last_24h", "avg_amount_last_10_txn",
        F.try_divide(F.col("amount"), F.col("avg_amount_last_10_txn") + 1).alias("amount_vs_avg_ratio"),
        X.ratio(F.col("amount"), F.col("account_balance").cast("double") + 1).alias("amount_vs_balance_ratio"),
        X.flag(X.is_unusual_hour(ts)).alias("is_unusual_hour"),
        X.flag(X.is_weekend(ts)).alias("is_weekend"),
        F.coalesce(F.col("credit_score").cast("double"), F.col("_median")).alias("credit_score"),
        F.coalesce(F.col("credit_limit").cast("double"), F.lit(0.0)).alias("credit_limit"),
        *[F.coalesce(F.col(target), F.lit(-1)).alias(target) for target in ENCODED_SOURCES])


def anomaly_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The 17 anomaly-detection features (plus keys and encodings) of the last six months."""
    return anomaly_features_frame(Tables(spark, root), as_of)


# --------------------------------------------------------------------------- customer tables

def account_totals(acct: DataFrame) -> DataFrame:
    """Per customer_key aggregates of current accounts."""
    return acct.groupBy("customer_key").agg(
        F.count("*").alias("total_accounts"),
        F.coalesce(F.sum("account_balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"),
        F.avg(F.col("account_balance").cast("double")).alias("avg_balance"),
        F.coalesce(F.sum("credit_limit"), F.lit(0)).cast("decimal(28,2)").alias("total_credit_limit"),
        F.max(F.col("account_type") == "SAV").cast("int").alias("has_savings"),
        F.max(F.col("account_type") == "DDA").cast("int").alias("has_checking"),
        F.max(F.col("account_type") == "LOAN").cast("int").alias("has_loan"))


def customer_analytics_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    cust = current_customers(t.cust_dim)
    addr = t.cust_address.filter(F.col("is_primary_address")).select("cif_number", "city", "state")
    acc = account_totals(current_accounts(t.acct_dim)).select(
        "customer_key", "total_accounts", "total_balance", "avg_balance", "total_credit_limit")
    df = cust.join(addr, "cif_number", "left").join(acc, "customer_key", "left")
    return df.select(
        "cif_number", "customer_full_name", "customer_type", "risk_rating", "relationship_status", "kyc_status",
        "credit_score", "date_of_birth", "city", "state", "total_accounts", "total_balance", "avg_balance",
        "total_credit_limit", X.years_between("date_of_birth", F.lit(as_of).cast("date")).alias("age"))


def customer_analytics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Current customers with primary address and current-account totals, for the customer dashboard."""
    return customer_analytics_frame(Tables(spark, root), as_of)


def customer_features_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    cust = current_customers(t.cust_dim)
    addr = (t.cust_address.filter(F.col("is_primary_address")).select("cif_number", "city", "state")
            .dropDuplicates())
    acc = account_totals(current_accounts(t.acct_dim))
    d = F.lit(as_of).cast("date")
    df = cust.join(addr, "cif_number", "left").join(acc, "customer_key", "left")
    return df.select(
        "cif_number", "customer_full_name", "email", "phone_number",
        X.years_between("date_of_birth", d).alias("customer_age"),
        F.datediff(d, F.col("customer_since_date")).alias("account_tenure_days"),
        F.coalesce(F.col("total_accounts"), F.lit(0)).cast("long").alias("total_accounts"),
        F.coalesce(F.col("total_balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"),
        F.coalesce(F.col("avg_balance"), F.lit(0.0)).alias("avg_balance"),
        F.coalesce(F.col("total_credit_limit"), F.lit(0)).cast("decimal(28,2)").alias("total_credit_limit"),
        F.coalesce(F.col("has_savings"), F.lit(0)).alias("has_savings"),
        F.coalesce(F.col("has_checking"), F.lit(0)).alias("has_checking"),
        F.coalesce(F.col("has_loan"), F.lit(0)).alias("has_loan"),
        "gender", "marital_status", "city", "state")


def customer_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Customer feature view for SQL churn scoring: age, tenure, account aggregates, product flags, address."""
    return customer_features_frame(Tables(spark, root), as_of)


def _payment_stats(loan_payments: DataFrame) -> DataFrame:
    """Per cif_number payment history, each payment_id counted once."""
    p = one_per_id(loan_payments, "payment_id")
    return p.groupBy("cif_number").agg(
        F.count("*").alias("total_payments"),
        F.avg("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
        F.count_if(F.col("days_late") > 30).alias("late_payment_count"))


def credit_features_frame(t: Tables) -> DataFrame:
    apps = t.loan_applications.filter(F.col("decision_status") == "APPROVED")
    cust = latest_per_key(current_customers(t.cust_dim).select(
        "cif_number", "customer_key", "customer_tenure_years", "risk_rating", "customer_segment", "age_band"),
        ["cif_number"], ["customer_key"]).drop("customer_key")
    df = apps.join(cust, "cif_number", "left").join(_payment_stats(t.loan_payments), "cif_number", "left")
    return df.select(
        "application_id", "cif_number", "loan_type", "requested_amount", "debt_to_income_ratio",
        "credit_score_at_application", "employment_status", "collateral_type", "is_default",
        "customer_tenure_years", "risk_rating", "age_band", "total_payments", "avg_days_late", "max_days_late",
        "late_payment_count",
        X.ratio("requested_amount", "applicant_annual_income").alias("loan_to_income_ratio"),
        F.when(F.col("collateral_type").isNull(), F.lit(None).cast("int"))
         .otherwise((F.col("collateral_type") != "NONE").cast("int")).alias("has_collateral"),
        F.col("co_applicant_income").isNotNull().cast("int").alias("has_coapplicant"),
        F.when(F.col("total_payments") > 0, F.col("late_payment_count") / F.col("total_payments"))
         .when(F.col("total_payments") == 0, F.lit(0.0)).alias("payment_delinquency_rate"),
        "customer_segment", "loan_purpose", "requested_term_months", "applicant_annual_income",
        "application_channel")


CREDIT_FEATURE_COLUMNS = [
    "application_id", "cif_number", "loan_type", "requested_amount", "debt_to_income_ratio",
    "credit_score_at_application", "employment_status", "collateral_type", "is_default", "customer_tenure_years",
    "risk_rating", "age_band", "total_payments", "avg_days_late", "max_days_late", "late_payment_count",
    "loan_to_income_ratio", "has_collateral", "has_coapplicant", "payment_delinquency_rate",
]


def credit_features(spark: SparkSession, root: str) -> DataFrame:
    """Loan-level credit-risk features of approved applications."""
    return credit_features_frame(Tables(spark, root)).select(*CREDIT_FEATURE_COLUMNS)


def _since_months(d: str, months: int) -> F.Column:
    return F.add_months(F.lit(d).cast("date"), -months)


def churn_features_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    cut = _since_months(as_of, 12)
    d = F.lit(as_of).cast("date")
    rev = distinct_rows(t.revenue_monthly.filter(F.col("revenue_month") >= cut))
    month_index = (F.year("revenue_month") * 12 + F.month("revenue_month")).cast("double")
    rev_agg = rev.withColumn("_y", F.col("net_revenue").cast("double")).groupBy("customer_key").agg(
        F.avg("_y").alias("avg_monthly_revenue"), F.stddev_samp("_y").alias("revenue_volatility"),
        F.regr_slope(F.col("_y"), month_index).alias("revenue_trend_slope"),
        F.count("*").alias("months_active"))
    dig = distinct_rows(t.digital_daily.filter(F.col("activity_date") >= cut))
    dig_agg = dig.groupBy("customer_key").agg(
        F.avg("digital_engagement_score").alias("avg_engagement_score"),
        F.sum(F.col("total_login_count").cast("long")).alias("total_logins_12m"),
        F.try_divide(F.avg("mobile_login_count"), F.avg("total_login_count")).alias("mobile_adoption_rate"))
    bal = distinct_rows(t.balance_daily.filter(F.col("snapshot_date") >= cut))
    bal_agg = bal.withColumn("_b", F.col("current_balance").cast("double")).groupBy("customer_key").agg(
        F.avg("_b").alias("avg_balance"), F.stddev_samp("_b").alias("balance_volatility"),
        F.avg("utilization_rate").alias("avg_utilization"),
        (F.count_if(F.col("is_dormant")) / F.count("*")).alias("dormancy_rate"),
        F.datediff(d, F.max("snapshot_date")).alias("days_since_last_activity"))
    cust = current_customers(t.cust_dim)
    df = cust.join(rev_agg, "customer_key", "left").join(dig_agg, "customer_key", "left").join(bal_agg, "customer_key", "left")
    label = (((F.col("relationship_status") == "AT_RISK")
              & ((F.col("avg_engagement_score") < 50) | (F.col("dormancy_rate") > 0.3)))
             | ((F.col("days_since_last_activity") > 90) & (F.col("total_logins_12m") < 5)))
    return df.select(
        "customer_key", "cif_number", "credit_score", "risk_rating", "customer_segment", "customer_tenure_years",
        "relationship_status", "num_products", "avg_monthly_revenue", "revenue_volatility", "revenue_trend_slope",
        "months_active", "avg_engagement_score", "total_logins_12m", "mobile_adoption_rate", "avg_balance",
        "balance_volatility", "avg_utilization", "dormancy_rate", "days_since_last_activity",
        X.flag(label).alias("churned"))


def churn_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per current customer 12-month revenue, engagement and balance trends plus the churn label."""
    return churn_features_frame(Tables(spark, root), as_of)


CLUSTER_FEATURES = [
    "credit_score", "customer_tenure_years", "avg_monthly_revenue", "total_revenue", "avg_fee_revenue",
    "avg_daily_logins", "avg_engagement_score", "avg_session_minutes", "mobile_pct", "num_accounts",
    "num_account_types", "has_dda", "has_credit_card", "has_loan", "avg_current_balance", "avg_utilization_rate",
    "balance_volatility", "avg_days_late", "late_payment_rate",
]


def customer_360_frame(t: Tables) -> DataFrame:
    rev = distinct_rows(t.revenue_monthly).groupBy("customer_key").agg(
        F.countDistinct("revenue_month").alias("total_months"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_monthly_revenue"),
        F.avg(F.col("net_interest_income").cast("double")).alias("avg_net_interest_income"),
        F.avg(F.col("fee_revenue").cast("double")).alias("avg_fee_revenue"),
        F.sum("total_revenue").alias("total_revenue"))
    dig = distinct_rows(t.digital_daily).groupBy("customer_key").agg(
        F.avg("total_login_count").alias("avg_daily_logins"),
        F.avg("digital_engagement_score").alias("avg_engagement_score"),
        F.avg("session_duration_minutes").alias("avg_session_minutes"),
        X.ratio(F.sum("mobile_login_count"), F.sum("total_login_count")).alias("mobile_pct"),
        X.ratio(F.sum("web_login_count"), F.sum("total_login_count")).alias("web_pct"),
        F.countDistinct("activity_date").alias("total_engagement_days"))
    acc = current_accounts(t.acct_dim).groupBy("customer_key").agg(
        F.count("*").alias("num_accounts"), F.countDistinct("account_type").alias("num_account_types"),
        F.max(F.col("account_type") == "DDA").cast("int").alias("has_dda"),
        F.max(F.col("account_type") == "CRD").cast("int").alias("has_credit_card"),
        F.max(F.col("account_type") == "LOAN").cast("int").alias("has_loan"))
    bal = distinct_rows(t.balance_daily).withColumn("_b", F.col("current_balance").cast("double")).groupBy("customer_key").agg(
        F.avg("_b").alias("avg_current_balance"), F.avg("utilization_rate").alias("avg_utilization_rate"),
        F.stddev_samp("_b").alias("balance_volatility"), F.max("current_balance").alias("max_balance"),
        (F.count_if(F.col("is_dormant")) / F.count("*")).alias("dormant_snapshot_pct"))
    pay = one_per_id(t.loan_payments, "payment_id").groupBy("cif_number").agg(
        F.count("*").alias("total_payments"), F.avg("days_late").alias("avg_days_late"),
        (F.count_if(F.col("days_late") > 30) / F.count("*")).alias("late_payment_rate"),
        F.max("days_late").alias("max_days_late"))
    cust = current_customers(t.cust_dim)
    df = (cust.join(rev, "customer_key", "left").join(dig, "customer_key", "left").join(acc, "customer_key", "left")
          .join(bal, "customer_key", "left").join(pay, "cif_number", "left"))
    return df.select(
        "customer_key", "cif_number", "customer_segment", "risk_rating", "relationship_status", "age_band",
        "customer_type", "credit_score", "customer_tenure_years", "total_months", "avg_monthly_revenue",
        "avg_net_interest_income", "avg_fee_revenue", "total_revenue", "avg_daily_logins", "avg_engagement_score",
        "avg_session_minutes", "mobile_pct", "web_pct", "total_engagement_days", "num_accounts",
        "num_account_types", "has_dda", "has_credit_card", "has_loan", "avg_current_balance",
        "avg_utilization_rate", "balance_volatility", "max_balance", "dormant_snapshot_pct", "total_payments",
        "avg_days_late", "late_payment_rate", "max_days_late")


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide profile per current customer from revenue, engagement, accounts, balances and payments."""
    return customer_360_frame(Tables(spark, root))


def clustering_inputs(c360: DataFrame) -> DataFrame:
    """The 19 clustering features as doubles, nulls and non-finite values as 0."""
    def clean(c: str) -> F.Column:
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v).alias(c)
    return c360.select("customer_key", "cif_number", *[clean(c) for c in CLUSTER_FEATURES])


SEGMENT_FEATURES = [
    "credit_score", "customer_tenure_years", "avg_monthly_revenue", "revenue_volatility", "total_revenue",
    "avg_engagement_score", "avg_login_count", "total_transactions", "avg_balance", "balance_volatility",
    "avg_utilization", "num_accounts", "num_product_types", "has_checking", "has_credit", "has_loan",
]
# The 12 behaviour features the principal components are built from.
PCA_FEATURES = [
    "avg_monthly_revenue", "revenue_volatility", "avg_engagement_score", "avg_login_count", "total_transactions",
    "avg_balance", "balance_volatility", "avg_utilization", "num_accounts", "num_product_types", "credit_score",
    "customer_tenure_years",
]


def segment_features_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    cut = _since_months(as_of, 12)
    rev = distinct_rows(t.revenue_monthly.filter(F.col("revenue_month") >= cut)).withColumn(
        "_y", F.col("net_revenue").cast("double")).groupBy("customer_key").agg(
        F.avg("_y").alias("avg_monthly_revenue"), F.stddev_samp("_y").alias("revenue_volatility"),
        F.sum("_y").alias("total_revenue"))
    dig = distinct_rows(t.digital_daily.filter(F.col("activity_date") >= cut)).groupBy("customer_key").agg(
        F.avg("digital_engagement_score").alias("avg_engagement_score"),
        F.avg("total_login_count").alias("avg_login_count"),
        F.sum((F.col("bill_pay_event_count") + F.col("p2p_transfer_count") + F.col("internal_transfer_count")
               + F.col("external_transfer_count")).cast("long")).alias("total_transactions"))
    bal = distinct_rows(t.balance_daily.filter(F.col("snapshot_date") >= cut)).withColumn(
        "_b", F.col("current_balance").cast("double")).groupBy("customer_key").agg(
        F.avg("_b").alias("avg_balance"), F.stddev_samp("_b").alias("balance_volatility"),
        F.avg("utilization_rate").alias("avg_utilization"))
    acc = current_accounts(t.acct_dim).groupBy("customer_key").agg(
        F.countDistinct("account_key").alias("num_accounts"), F.countDistinct("account_type").alias("num_product_types"),
        F.count_if(F.col("account_type") == "DDA").alias("has_checking"),
        F.count_if(F.col("account_type") == "CRD").alias("has_credit"),
        F.count_if(F.col("account_type") == "LOAN").alias("has_loan"))
    cust = current_customers(t.cust_dim).select("customer_key", "cif_number", "credit_score", "customer_tenure_years")
    df = cust.join(rev, "customer_key", "left").join(dig, "customer_key", "left").join(bal, "customer_key", "left") \
        .join(acc, "customer_key", "left")
    doubles = ["avg_monthly_revenue", "revenue_volatility", "total_revenue", "avg_engagement_score", "avg_login_count",
               "avg_balance", "balance_volatility", "avg_utilization"]
    longs = ["total_transactions", "num_accounts", "num_product_types", "has_checking", "has_credit", "has_loan"]
    return df.select(
        "customer_key", "cif_number", "credit_score", "customer_tenure_years",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in doubles[:5]],
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in doubles[5:]],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in longs[1:]])


def segment_features(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The behaviour features per current customer used by the principal-component segmentation."""
    return segment_features_frame(Tables(spark, root), as_of)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_DOUBLE_AMOUNT = "CAST(transaction_amount AS DOUBLE)"

def _fraud_features_sql(source: str, key: str, ids: str, channel: str, customer_join: str, where: str = "") -> str:
    """Reference SQL of the 17 supervised features over ``source`` (a CTE with an ``amount`` column)."""
    frame = f"PARTITION BY {key} ORDER BY transaction_timestamp RANGE BETWEEN INTERVAL"
    return f"""
w AS (SELECT t.*,
        count(*) OVER ({frame} 24 HOUR PRECEDING AND CURRENT ROW) AS txns_last_24h,
        count(*) OVER ({frame} 1 HOUR PRECEDING AND CURRENT ROW) AS txns_last_1h,
        sum(amount) OVER ({frame} 24 HOUR PRECEDING AND CURRENT ROW) AS amount_last_24h,
        avg(amount) OVER (PARTITION BY {key}) AS cust_avg_amount,
        coalesce(stddev_samp(amount) OVER (PARTITION BY {key}), 0) AS cust_stddev_amount
      FROM {source} t)
SELECT {ids}, w.amount AS transaction_amount,
       CAST(coalesce(w.is_international, false) AS INTEGER) AS is_international,
       CASE WHEN w.amount > 5000 THEN 1 ELSE 0 END AS is_high_value,
       hour(w.transaction_timestamp) AS txn_hour,
       CASE WHEN hour(w.transaction_timestamp) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_late_night,
       CASE WHEN dayofweek(w.transaction_timestamp) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE w.{channel} WHEN 'Online Banking' THEN 0 WHEN 'Mobile App' THEN 1 WHEN 'ATM' THEN 2 WHEN 'Branch' THEN 3
                      WHEN 'Point of Sale' THEN 4 ELSE 0 END AS channel_encoded,
       CASE w.transaction_type WHEN 'DEBIT' THEN 0 WHEN 'CREDIT' THEN 1 WHEN 'TRANSFER' THEN 2 WHEN 'WITHDRAWAL' THEN 3
                               WHEN 'DEPOSIT' THEN 4 WHEN 'PAYMENT' THEN 5 ELSE 0 END AS txn_type_encoded,
       w.txns_last_24h, w.txns_last_1h, w.amount_last_24h, w.cust_avg_amount, w.cust_stddev_amount,
       (w.amount - w.cust_avg_amount) / (w.cust_stddev_amount + 0.01) AS amount_zscore,
       CAST(coalesce(c.credit_score, 700) AS INTEGER) AS credit_score,
       coalesce(c.customer_tenure_years, 5.0) AS customer_tenure_years,
       CASE c.risk_rating WHEN 'HIGH' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 1 END AS risk_rating_encoded
FROM w {customer_join} {where}"""


FRAUD_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
fact AS (SELECT *, {_DOUBLE_AMOUNT} AS amount FROM txn_fact),
{_fraud_features_sql("fact", "account_key", "w.transaction_key, w.account_key", "channel",
                     "LEFT JOIN current_customers c ON c.customer_key = w.customer_key")}"""

FRAUD_FEATURES_STAGING_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE},
usable AS (SELECT * FROM txn_staging WHERE transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL),
{CANONICAL_STAGING_CTE.replace("FROM txn_staging", "FROM usable")},
hist AS (SELECT *, {_DOUBLE_AMOUNT} AS amount FROM staging
         WHERE transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL),
acc AS (SELECT account_number, max_by(customer_key, account_key) AS customer_key FROM current_accounts GROUP BY 1),
{_fraud_features_sql("hist", "account_number", "w.transaction_id, w.account_number", "channel_name",
                     "LEFT JOIN acc ON acc.account_number = w.account_number "
                     "LEFT JOIN current_customers c ON c.customer_key = acc.customer_key",
                     "WHERE w.transaction_timestamp >= TIMESTAMP '2024-12-31 00:00:00' "
                     "AND w.transaction_timestamp < TIMESTAMP '2025-01-01 00:00:00'")}"""

FRAUD_TRAINING_FRAME_SQL = f"""
WITH f AS ({FRAUD_FEATURES_SQL})
SELECT f.* EXCLUDE (account_key), CASE WHEN t.is_fraud THEN 1 ELSE 0 END AS is_fraud
FROM f JOIN txn_fact t USING (transaction_key)"""


def _enc(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN -1 ELSE CAST(dense_rank() OVER (PARTITION BY {col} IS NULL ORDER BY {col}) - 1"
            f" AS INTEGER) END")


ANOMALY_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE},
t AS (SELECT *, {_DOUBLE_AMOUNT} AS amount FROM txn_fact),
w AS (SELECT t.*,
        count(*) OVER (PARTITION BY customer_key ORDER BY transaction_timestamp
                       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS transactions_last_hour,
        sum(amount) OVER (PARTITION BY customer_key ORDER BY transaction_timestamp
                          RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS amount_last_24h,
        avg(amount) OVER (PARTITION BY customer_key ORDER BY transaction_timestamp, transaction_key
                          ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS avg_amount_last_10_txn
      FROM t),
f AS (SELECT w.*, CAST(c.credit_score AS DOUBLE) AS cs, c.risk_rating, c.customer_segment, a.account_type,
             a.account_balance, a.credit_limit
      FROM w LEFT JOIN current_customers c ON c.customer_key = w.customer_key
             LEFT JOIN current_accounts a ON a.account_key = w.account_key
      WHERE w.transaction_timestamp >= TIMESTAMP '2024-07-01 00:00:00'),
med AS (SELECT median(cs) AS m FROM f)
SELECT transaction_key, transaction_id, customer_key, account_key, amount AS transaction_amount,
       CAST(coalesce(is_international, false) AS INTEGER) AS is_international,
       CAST(coalesce(is_high_value, false) AS INTEGER) AS is_high_value,
       fraud_risk_score AS existing_fraud_score, transaction_timestamp,
       hour(transaction_timestamp) AS transaction_hour, dayofweek(transaction_timestamp) + 1 AS day_of_week,
       transactions_last_hour, amount_last_24h, avg_amount_last_10_txn,
       amount / (avg_amount_last_10_txn + 1) AS amount_vs_avg_ratio,
       amount / nullif(CAST(account_balance AS DOUBLE) + 1, 0) AS amount_vs_balance_ratio,
       CASE WHEN hour(transaction_timestamp) < 6 OR hour(transaction_timestamp) > 22 THEN 1 ELSE 0 END AS is_unusual_hour,
       CASE WHEN dayofweek(transaction_timestamp) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       coalesce(cs, med.m) AS credit_score, coalesce(CAST(credit_limit AS DOUBLE), 0.0) AS credit_limit,
       {_enc('channel')} AS channel_encoded, {_enc('transaction_type')} AS transaction_type_encoded,
       {_enc('account_type')} AS account_type_encoded, {_enc('risk_rating')} AS risk_rating_encoded,
       {_enc('customer_segment')} AS customer_segment_encoded
FROM f, med"""

_ACCOUNT_TOTALS = """
acc AS (SELECT customer_key, count(*) AS total_accounts, coalesce(sum(account_balance), 0) AS total_balance,
               avg(CAST(account_balance AS DOUBLE)) AS avg_balance, coalesce(sum(credit_limit), 0) AS total_credit_limit,
               CAST(max(account_type = 'SAV') AS INTEGER) AS has_savings,
               CAST(max(account_type = 'DDA') AS INTEGER) AS has_checking,
               CAST(max(account_type = 'LOAN') AS INTEGER) AS has_loan
        FROM current_accounts GROUP BY customer_key)"""

CUSTOMER_ANALYTICS_CTE = f"""{CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE}, {_ACCOUNT_TOTALS},
customer_analytics AS (
  SELECT c.cif_number, c.customer_full_name, c.customer_type, c.risk_rating, c.relationship_status, c.kyc_status,
         c.credit_score, c.date_of_birth, ad.city, ad.state, acc.total_accounts, acc.total_balance, acc.avg_balance,
         acc.total_credit_limit, date_diff('day', c.date_of_birth, DATE '2025-01-01') / 365.25 AS age
  FROM current_customers c
  LEFT JOIN (SELECT cif_number, city, state FROM cust_address WHERE is_primary_address) ad ON ad.cif_number = c.cif_number
  LEFT JOIN acc ON acc.customer_key = c.customer_key)"""

CUSTOMER_ANALYTICS_SQL = f"WITH {CUSTOMER_ANALYTICS_CTE} SELECT * FROM customer_analytics"

CUSTOMER_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE}, {_ACCOUNT_TOTALS}
SELECT c.cif_number, c.customer_full_name, c.email, c.phone_number,
       date_diff('day', c.date_of_birth, DATE '2025-01-01') / 365.25 AS customer_age,
       CAST(date_diff('day', c.customer_since_date, DATE '2025-01-01') AS INTEGER) AS account_tenure_days,
       coalesce(acc.total_accounts, 0) AS total_accounts, coalesce(acc.total_balance, 0) AS total_balance,
       coalesce(acc.avg_balance, 0.0) AS avg_balance, coalesce(acc.total_credit_limit, 0) AS total_credit_limit,
       coalesce(acc.has_savings, 0) AS has_savings, coalesce(acc.has_checking, 0) AS has_checking,
       coalesce(acc.has_loan, 0) AS has_loan, c.gender, c.marital_status, ad.city, ad.state
FROM current_customers c
LEFT JOIN (SELECT DISTINCT cif_number, city, state FROM cust_address WHERE is_primary_address) ad ON ad.cif_number = c.cif_number
LEFT JOIN acc ON acc.customer_key = c.customer_key"""

CREDIT_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
cif AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cif_number ORDER BY customer_key DESC) AS rn
                                    FROM current_customers) WHERE rn = 1),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM loan_payments) WHERE rn = 1),
pa AS (SELECT cif_number, count(*) AS total_payments, avg(days_late) AS avg_days_late, max(days_late) AS max_days_late,
              count(*) FILTER (WHERE days_late > 30) AS late_payment_count FROM p GROUP BY cif_number)
SELECT a.application_id, a.cif_number, a.loan_type, a.requested_amount, a.debt_to_income_ratio,
       a.credit_score_at_application, a.employment_status, a.collateral_type, a.is_default, c.customer_tenure_years,
       c.risk_rating, c.age_band, pa.total_payments, pa.avg_days_late, pa.max_days_late, pa.late_payment_count,
       CAST(a.requested_amount AS DOUBLE) / nullif(CAST(a.applicant_annual_income AS DOUBLE), 0) AS loan_to_income_ratio,
       CASE WHEN a.collateral_type IS NULL THEN NULL WHEN a.collateral_type <> 'NONE' THEN 1 ELSE 0 END AS has_collateral,
       CASE WHEN a.co_applicant_income IS NOT NULL THEN 1 ELSE 0 END AS has_coapplicant,
       CASE WHEN pa.total_payments > 0 THEN pa.late_payment_count / pa.total_payments
            WHEN pa.total_payments = 0 THEN 0.0 END AS payment_delinquency_rate
FROM loan_applications a LEFT JOIN cif c ON c.cif_number = a.cif_number LEFT JOIN pa ON pa.cif_number = a.cif_number
WHERE a.decision_status = 'APPROVED'"""

_MONTH_X = "CAST(year(revenue_month) * 12 + month(revenue_month) AS DOUBLE)"

CHURN_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
r AS (SELECT DISTINCT * FROM revenue_monthly WHERE revenue_month >= DATE '2024-01-01'),
ra AS (SELECT customer_key, avg(CAST(net_revenue AS DOUBLE)) AS avg_monthly_revenue,
              stddev_samp(CAST(net_revenue AS DOUBLE)) AS revenue_volatility,
              CASE WHEN regr_sxx(CAST(net_revenue AS DOUBLE), {_MONTH_X}) > 0
                   THEN regr_slope(CAST(net_revenue AS DOUBLE), {_MONTH_X}) END AS revenue_trend_slope,
              count(*) AS months_active FROM r GROUP BY customer_key),
d AS (SELECT DISTINCT * FROM digital_daily WHERE activity_date >= DATE '2024-01-01'),
da AS (SELECT customer_key, avg(digital_engagement_score) AS avg_engagement_score,
              CAST(sum(total_login_count) AS BIGINT) AS total_logins_12m,
              avg(mobile_login_count) / nullif(avg(total_login_count), 0) AS mobile_adoption_rate
       FROM d GROUP BY customer_key),
b AS (SELECT DISTINCT * FROM balance_daily WHERE snapshot_date >= DATE '2024-01-01'),
ba AS (SELECT customer_key, avg(CAST(current_balance AS DOUBLE)) AS avg_balance,
              stddev_samp(CAST(current_balance AS DOUBLE)) AS balance_volatility, avg(utilization_rate) AS avg_utilization,
              count(*) FILTER (WHERE is_dormant) / count(*) AS dormancy_rate,
              CAST(date_diff('day', max(snapshot_date), DATE '2025-01-01') AS INTEGER) AS days_since_last_activity
       FROM b GROUP BY customer_key)
SELECT c.customer_key, c.cif_number, c.credit_score, c.risk_rating, c.customer_segment, c.customer_tenure_years,
       c.relationship_status, c.num_products, ra.avg_monthly_revenue, ra.revenue_volatility, ra.revenue_trend_slope,
       ra.months_active, da.avg_engagement_score, da.total_logins_12m, da.mobile_adoption_rate, ba.avg_balance,
       ba.balance_volatility, ba.avg_utilization, ba.dormancy_rate, ba.days_since_last_activity,
       CASE WHEN coalesce(c.relationship_status = 'AT_RISK' AND (da.avg_engagement_score < 50 OR ba.dormancy_rate > 0.3), false)
              OR coalesce(ba.days_since_last_activity > 90 AND da.total_logins_12m < 5, false) THEN 1 ELSE 0 END AS churned
FROM current_customers c LEFT JOIN ra ON ra.customer_key = c.customer_key LEFT JOIN da ON da.customer_key = c.customer_key
LEFT JOIN ba ON ba.customer_key = c.customer_key"""

CUSTOMER_360_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE},
r AS (SELECT customer_key, count(DISTINCT revenue_month) AS total_months,
             avg(CAST(total_revenue AS DOUBLE)) AS avg_monthly_revenue,
             avg(CAST(net_interest_income AS DOUBLE)) AS avg_net_interest_income,
             avg(CAST(fee_revenue AS DOUBLE)) AS avg_fee_revenue, sum(total_revenue) AS total_revenue
      FROM (SELECT DISTINCT * FROM revenue_monthly) GROUP BY customer_key),
d AS (SELECT customer_key, avg(total_login_count) AS avg_daily_logins, avg(digital_engagement_score) AS avg_engagement_score,
             avg(session_duration_minutes) AS avg_session_minutes,
             CAST(sum(mobile_login_count) AS DOUBLE) / nullif(CAST(sum(total_login_count) AS DOUBLE), 0) AS mobile_pct,
             CAST(sum(web_login_count) AS DOUBLE) / nullif(CAST(sum(total_login_count) AS DOUBLE), 0) AS web_pct,
             count(DISTINCT activity_date) AS total_engagement_days
      FROM (SELECT DISTINCT * FROM digital_daily) GROUP BY customer_key),
a AS (SELECT customer_key, count(*) AS num_accounts, count(DISTINCT account_type) AS num_account_types,
             CAST(max(account_type = 'DDA') AS INTEGER) AS has_dda, CAST(max(account_type = 'CRD') AS INTEGER) AS has_credit_card,
             CAST(max(account_type = 'LOAN') AS INTEGER) AS has_loan
      FROM current_accounts GROUP BY customer_key),
b AS (SELECT customer_key, avg(CAST(current_balance AS DOUBLE)) AS avg_current_balance,
             avg(utilization_rate) AS avg_utilization_rate, stddev_samp(CAST(current_balance AS DOUBLE)) AS balance_volatility,
             max(current_balance) AS max_balance, count(*) FILTER (WHERE is_dormant) / count(*) AS dormant_snapshot_pct
      FROM (SELECT DISTINCT * FROM balance_daily) GROUP BY customer_key),
p AS (SELECT cif_number, count(*) AS total_payments, avg(days_late) AS avg_days_late,
             count(*) FILTER (WHERE days_late > 30) / count(*) AS late_payment_rate, max(days_late) AS max_days_late
      FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM loan_payments)
            WHERE rn = 1) GROUP BY cif_number)
SELECT c.customer_key, c.cif_number, c.customer_segment, c.risk_rating, c.relationship_status, c.age_band, c.customer_type,
       c.credit_score, c.customer_tenure_years, r.total_months, r.avg_monthly_revenue, r.avg_net_interest_income,
       r.avg_fee_revenue, r.total_revenue, d.avg_daily_logins, d.avg_engagement_score, d.avg_session_minutes, d.mobile_pct,
       d.web_pct, d.total_engagement_days, a.num_accounts, a.num_account_types, a.has_dda, a.has_credit_card, a.has_loan,
       b.avg_current_balance, b.avg_utilization_rate, b.balance_volatility, b.max_balance, b.dormant_snapshot_pct,
       p.total_payments, p.avg_days_late, p.late_payment_rate, p.max_days_late
FROM current_customers c LEFT JOIN r ON r.customer_key = c.customer_key LEFT JOIN d ON d.customer_key = c.customer_key
LEFT JOIN a ON a.customer_key = c.customer_key LEFT JOIN b ON b.customer_key = c.customer_key
LEFT JOIN p ON p.cif_number = c.cif_number"""

SEGMENT_FEATURES_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}, {CURRENT_ACCOUNTS_CTE},
r AS (SELECT customer_key, avg(CAST(net_revenue AS DOUBLE)) AS avg_monthly_revenue,
             stddev_samp(CAST(net_revenue AS DOUBLE)) AS revenue_volatility, sum(CAST(net_revenue AS DOUBLE)) AS total_revenue
      FROM (SELECT DISTINCT * FROM revenue_monthly WHERE revenue_month >= DATE '2024-01-01') GROUP BY customer_key),
e AS (SELECT customer_key, avg(digital_engagement_score) AS avg_engagement_score, avg(total_login_count) AS avg_login_count,
             CAST(sum(bill_pay_event_count + p2p_transfer_count + internal_transfer_count + external_transfer_count) AS BIGINT)
               AS total_transactions
      FROM (SELECT DISTINCT * FROM digital_daily WHERE activity_date >= DATE '2024-01-01') GROUP BY customer_key),
b AS (SELECT customer_key, avg(CAST(current_balance AS DOUBLE)) AS avg_balance,
             stddev_samp(CAST(current_balance AS DOUBLE)) AS balance_volatility, avg(utilization_rate) AS avg_utilization
      FROM (SELECT DISTINCT * FROM balance_daily WHERE snapshot_date >= DATE '2024-01-01') GROUP BY customer_key),
p AS (SELECT customer_key, count(DISTINCT account_key) AS num_accounts, count(DISTINCT account_type) AS num_product_types,
             count(*) FILTER (WHERE account_type = 'DDA') AS has_checking, count(*) FILTER (WHERE account_type = 'CRD') AS has_credit,
             count(*) FILTER (WHERE account_type = 'LOAN') AS has_loan
      FROM current_accounts GROUP BY customer_key)
SELECT c.customer_key, c.cif_number, c.credit_score, c.customer_tenure_years,
       coalesce(r.avg_monthly_revenue, 0) AS avg_monthly_revenue, coalesce(r.revenue_volatility, 0) AS revenue_volatility,
       coalesce(r.total_revenue, 0) AS total_revenue, coalesce(e.avg_engagement_score, 0) AS avg_engagement_score,
       coalesce(e.avg_login_count, 0) AS avg_login_count, coalesce(e.total_transactions, 0) AS total_transactions,
       coalesce(b.avg_balance, 0) AS avg_balance, coalesce(b.balance_volatility, 0) AS balance_volatility,
       coalesce(b.avg_utilization, 0) AS avg_utilization, coalesce(p.num_accounts, 0) AS num_accounts,
       coalesce(p.num_product_types, 0) AS num_product_types, coalesce(p.has_checking, 0) AS has_checking,
       coalesce(p.has_credit, 0) AS has_credit, coalesce(p.has_loan, 0) AS has_loan
FROM current_customers c LEFT JOIN r ON r.customer_key = c.customer_key LEFT JOIN e ON e.customer_key = c.customer_key
LEFT JOIN b ON b.customer_key = c.customer_key LEFT JOIN p ON p.customer_key = c.customer_key"""
