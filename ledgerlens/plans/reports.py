"""Report queries of the monthly, weekly and executive documents and of the dashboards.

Each function takes ``(spark, root)`` plus optional parameters and returns a
lazy DataFrame.  Patterns used throughout:

* aggregate facts on their own key first, then look up small dimensions
  (``revenue by branch_key`` -> branch names), so the fact is never shuffled
  for a join;
* revenue and balance facts are aggregated separately and only the one-row
  results are combined, never joined row-to-row (which would multiply sums);
* top-k lists are ``orderBy(...).limit(k)`` with the key as the last sort
  column, planned as TakeOrderedAndProject (a bounded per-partition heap);
* relative time windows use ``as_of`` parameters, never the wall clock, and
  filter the scan (``PushedFilters``) before anything else.

Every query has a DuckDB twin (``*_SQL``) over the same tables stating what
it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import expressions as X
from ledgerlens.operators.histogram import equal_width_histogram, histogram_sql
from ledgerlens.operators.resolve import (
    CANONICAL_STAGING_CTE, CURRENT_ACCOUNTS_CTE, CURRENT_CUSTOMERS_CTE, canonical_staging, current_accounts,
    current_customers, distinct_rows, one_per_id)
from ledgerlens.sources.tables import Tables, read_table
from ledgerlens.operators.broadcast import small
from ledgerlens.plans.features import CUSTOMER_ANALYTICS_CTE

AS_OF = "2025-01-01"


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


# --------------------------------------------------------------------------- monthly executive

def monthly_kpis(spark: SparkSession, root: str, report_month: str = "2024-12-01") -> DataFrame:
    """Headline figures of one month: net revenue, active customers, average balance, dormancy.

    Revenue and balances are aggregated separately to one row each and joined
    on the month, so balances never multiply revenue.
    """
    t = Tables(spark, root)
    month = F.lit(report_month).cast("date")
    rev = (t.revenue_monthly.filter(F.col("revenue_month") == month)
           .agg(F.sum("net_revenue").alias("total_revenue"),
                F.countDistinct("customer_key").alias("active_customers"))
           .withColumn("report_month", month))
    bal = (t.balance_daily.filter((F.col("snapshot_date") >= month) & (F.col("snapshot_date") < F.add_months(month, 1)))
           .agg(F.avg(F.col("current_balance").cast("double")).alias("avg_balance"),
                X.ratio(F.count_if(F.col("is_dormant")), F.count("*")).alias("dormancy_rate"))
           .withColumn("report_month", month))
    return rev.join(bal, "report_month").select(
        "report_month", F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        "active_customers", "avg_balance", "dormancy_rate")


MONTHLY_KPIS_SQL = """
WITH rev AS (SELECT sum(net_revenue) AS total_revenue, count(DISTINCT customer_key) AS active_customers
             FROM revenue_monthly WHERE revenue_month = DATE '2024-12-01'),
bal AS (SELECT avg(CAST(current_balance AS DOUBLE)) AS avg_balance,
               CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_dormant) / count(*) END AS dormancy_rate
        FROM balance_daily WHERE snapshot_date >= DATE '2024-12-01' AND snapshot_date < DATE '2025-01-01')
SELECT DATE '2024-12-01' AS report_month, rev.total_revenue, rev.active_customers, bal.avg_balance, bal.dormancy_rate
FROM rev, bal"""


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and distinct customers per product name over all months, largest first."""
    t = Tables(spark, root)
    joined = t.revenue_monthly.select("product_key", "customer_key", "net_revenue").join(
        small(t.product_dim.select("product_key", "product_name"), "product_dim"), "product_key", "left")
    return (joined.groupBy("product_name")
            .agg(F.sum("net_revenue").alias("revenue"), F.countDistinct("customer_key").alias("customer_count"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_name")))


REVENUE_BY_PRODUCT_SQL = """
SELECT p.product_name, sum(r.net_revenue) AS revenue, count(DISTINCT r.customer_key) AS customer_count
FROM revenue_monthly r LEFT JOIN product_dim p ON r.product_key = p.product_key
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST"""


def top_branches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k branches (name, region) with the highest net revenue.

    Revenue is first summed per branch_key (partial aggregation), then the
    branch names are looked up on the small per-branch result.
    """
    t = Tables(spark, root)
    per_branch = t.revenue_monthly.groupBy("branch_key").agg(F.sum("net_revenue").alias("revenue"))
    named = per_branch.join(small(t.branch_dim.select("branch_key", "branch_name", "region_name"), "branch_dim"),
                            "branch_key", "left")
    return (named.groupBy("branch_name", "region_name").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("branch_name"), F.asc_nulls_first("region_name"))
            .limit(k))


TOP_BRANCHES_SQL = """
SELECT b.branch_name, b.region_name, sum(r.net_revenue) AS revenue
FROM revenue_monthly r LEFT JOIN branch_dim b ON r.branch_key = b.branch_key
GROUP BY b.branch_name, b.region_name
ORDER BY revenue DESC NULLS LAST, branch_name NULLS FIRST, region_name NULLS FIRST LIMIT 10"""


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per revenue month: distinct customers and the six revenue measures."""
    t = Tables(spark, root)
    return (t.revenue_monthly.groupBy("revenue_month")
            .agg(F.countDistinct("customer_key").alias("customers"),
                 F.sum("total_revenue").alias("total_revenue"), F.sum("net_revenue").alias("net_revenue"),
                 F.sum("fee_revenue").alias("fee_revenue"), F.sum("net_interest_income").alias("nii"),
                 F.sum("interchange_revenue").alias("interchange"),
                 F.sum("loan_origination_revenue").alias("loan_orig"))
            .orderBy("revenue_month"))


REVENUE_BY_MONTH_SQL = """
SELECT revenue_month, count(DISTINCT customer_key) AS customers, sum(total_revenue) AS total_revenue,
       sum(net_revenue) AS net_revenue, sum(fee_revenue) AS fee_revenue, sum(net_interest_income) AS nii,
       sum(interchange_revenue) AS interchange, sum(loan_origination_revenue) AS loan_orig
FROM revenue_monthly GROUP BY revenue_month ORDER BY revenue_month"""


def monthly_trend(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Net revenue and distinct customers of the latest ``months`` revenue months, newest first."""
    t = Tables(spark, root)
    return (t.revenue_monthly.groupBy("revenue_month")
            .agg(F.sum("net_revenue").alias("revenue"), F.countDistinct("customer_key").alias("customers"))
            .orderBy(F.desc("revenue_month")).limit(months))


MONTHLY_TREND_SQL = """
SELECT revenue_month, sum(net_revenue) AS revenue, count(DISTINCT customer_key) AS customers
FROM revenue_monthly GROUP BY revenue_month ORDER BY revenue_month DESC LIMIT 12"""


def _large_months(spark: SparkSession, root: str, min_customers: int) -> DataFrame:
    return revenue_by_month(spark, root).filter(F.col("customers") > min_customers)


def revenue_mix(spark: SparkSession, root: str, min_customers: int = 500) -> DataFrame:
    """Revenue composition of the latest month with more than ``min_customers`` customers.

    Works on the per-month frame (one row per month), unpivoted to one row per component.
    """
    months = _large_months(spark, root, min_customers)
    latest = months.agg(F.max("revenue_month").alias("revenue_month"))
    row = months.join(latest, "revenue_month")
    total = (F.coalesce(F.col("fee_revenue"), F.lit(0)) + F.coalesce(F.col("nii"), F.lit(0))
             + F.coalesce(F.col("interchange"), F.lit(0)) + F.coalesce(F.col("loan_orig"), F.lit(0)))
    long = row.withColumn("_total", total.cast("double")).select(
        "revenue_month", "_total",
        F.expr("stack(4, 'fee_revenue', fee_revenue, 'net_interest_income', nii, "
               "'interchange_revenue', interchange, 'loan_origination_revenue', loan_orig) AS (component, amount)"))
    return long.select("revenue_month", "component", F.col("amount").cast("decimal(28,2)").alias("amount"),
                       X.ratio(F.col("amount"), F.col("_total")).alias("share"))


REVENUE_MIX_SQL = """
WITH m AS (SELECT revenue_month, count(DISTINCT customer_key) AS customers, sum(fee_revenue) AS fee,
                  sum(net_interest_income) AS nii, sum(interchange_revenue) AS ic, sum(loan_origination_revenue) AS lo
           FROM revenue_monthly GROUP BY revenue_month HAVING count(DISTINCT customer_key) > 500),
l AS (SELECT * FROM m ORDER BY revenue_month DESC LIMIT 1),
u AS (SELECT revenue_month, 'fee_revenue' AS component, fee AS amount, 1 AS o FROM l
      UNION ALL SELECT revenue_month, 'net_interest_income', nii, 2 FROM l
      UNION ALL SELECT revenue_month, 'interchange_revenue', ic, 3 FROM l
      UNION ALL SELECT revenue_month, 'loan_origination_revenue', lo, 4 FROM l)
SELECT revenue_month, component, amount,
       CAST(amount AS DOUBLE) / nullif(sum(CAST(coalesce(amount, 0) AS DOUBLE)) OVER (), 0) AS share
FROM u ORDER BY o"""


def revenue_mom(spark: SparkSession, root: str, min_customers: int = 500) -> DataFrame:
    """Month-over-month percent change of total, net and interest revenue between the two latest large months."""
    months = _large_months(spark, root, min_customers).select("revenue_month", "total_revenue", "net_revenue", "nii")
    # the per-month frame has one row per month: the two latest are a bounded top-2
    last_two = months.orderBy(F.desc("revenue_month")).limit(2)
    latest = last_two.agg(F.max("revenue_month").alias("latest_month"), F.min("revenue_month").alias("previous_month"),
                          F.count("*").alias("n")).filter(F.col("n") == 2)
    cur = last_two.alias("c")
    prev = last_two.alias("p")
    pair = (latest.join(cur, F.col("c.revenue_month") == F.col("latest_month"))
            .join(prev, F.col("p.revenue_month") == F.col("previous_month")))
    long = pair.select(
        "latest_month", "previous_month",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"c.{m}").alias("latest_value"),
                                     F.col(f"p.{m}").alias("previous_value"))
                            for m in ("total_revenue", "net_revenue", "nii")])).alias("r"))
    return long.select(F.col("r.metric").alias("metric"), "latest_month", "previous_month",
                       F.col("r.latest_value").cast("decimal(28,2)").alias("latest_value"),
                       F.col("r.previous_value").cast("decimal(28,2)").alias("previous_value"),
                       X.pct_change(F.col("r.latest_value"), F.col("r.previous_value")).alias("pct_change"))


REVENUE_MOM_SQL = """
WITH m AS (SELECT revenue_month, sum(total_revenue) AS total_revenue, sum(net_revenue) AS net_revenue,
                  sum(net_interest_income) AS nii
           FROM revenue_monthly GROUP BY revenue_month HAVING count(DISTINCT customer_key) > 500),
r AS (SELECT *, row_number() OVER (ORDER BY revenue_month DESC) AS rn FROM m),
c AS (SELECT * FROM r WHERE rn = 1), p AS (SELECT * FROM r WHERE rn = 2),
pair AS (SELECT c.revenue_month AS latest_month, p.revenue_month AS previous_month,
                c.total_revenue AS ct, p.total_revenue AS pt, c.net_revenue AS cn, p.net_revenue AS pn,
                c.nii AS ci, p.nii AS pi FROM c, p)
SELECT metric, latest_month, previous_month, latest_value, previous_value,
       CASE WHEN CAST(previous_value AS DOUBLE) = 0 THEN 0.0
            ELSE (CAST(latest_value AS DOUBLE) - CAST(previous_value AS DOUBLE)) / CAST(previous_value AS DOUBLE) * 100 END
         AS pct_change
FROM (SELECT 'total_revenue' AS metric, latest_month, previous_month, ct AS latest_value, pt AS previous_value FROM pair
      UNION ALL SELECT 'net_revenue', latest_month, previous_month, cn, pn FROM pair
      UNION ALL SELECT 'nii', latest_month, previous_month, ci, pi FROM pair)"""


def portfolio_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily deposit portfolio from balance snapshots; every snapshot row counts."""
    t = Tables(spark, root)
    return (t.balance_daily.groupBy("snapshot_date")
            .agg(F.countDistinct("account_key").alias("accounts"),
                 F.avg(F.col("current_balance").cast("double")).alias("avg_balance"),
                 F.avg("utilization_rate").alias("avg_utilization"),
                 F.count_if(F.col("is_dormant")).alias("dormant_accounts"),
                 F.sum("current_balance").alias("total_deposits"))
            .orderBy("snapshot_date"))


PORTFOLIO_BY_DAY_SQL = """
SELECT snapshot_date, count(DISTINCT account_key) AS accounts, avg(CAST(current_balance AS DOUBLE)) AS avg_balance,
       avg(utilization_rate) AS avg_utilization, count(*) FILTER (WHERE is_dormant) AS dormant_accounts,
       sum(current_balance) AS total_deposits
FROM balance_daily GROUP BY snapshot_date ORDER BY snapshot_date"""


def engagement_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily digital engagement; verbatim repeated activity rows count once."""
    t = Tables(spark, root)
    dd = distinct_rows(t.digital_daily)
    return (dd.groupBy("activity_date")
            .agg(F.sum(F.col("mobile_login_count").cast("long")).alias("mobile"),
                 F.sum(F.col("web_login_count").cast("long")).alias("web"),
                 F.sum(F.col("tablet_login_count").cast("long")).alias("tablet"),
                 F.sum(F.col("total_login_count").cast("long")).alias("total_logins"),
                 F.avg("digital_engagement_score").alias("avg_score"),
                 F.avg("session_duration_minutes").alias("avg_session_min"))
            .orderBy("activity_date"))


ENGAGEMENT_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM digital_daily)
SELECT activity_date, CAST(sum(mobile_login_count) AS BIGINT) AS mobile, CAST(sum(web_login_count) AS BIGINT) AS web,
       CAST(sum(tablet_login_count) AS BIGINT) AS tablet, CAST(sum(total_login_count) AS BIGINT) AS total_logins,
       avg(digital_engagement_score) AS avg_score, avg(session_duration_minutes) AS avg_session_min
FROM d GROUP BY activity_date ORDER BY activity_date"""


def transactions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily transaction totals by posting date with high-value, international and fraud-alert counts."""
    t = Tables(spark, root)
    return (t.txn_fact.groupBy("transaction_post_date")
            .agg(F.count("*").alias("txn_count"), F.sum("transaction_amount").alias("total_amount"),
                 F.avg(F.col("transaction_amount").cast("double")).alias("avg_amount"),
                 F.count_if(F.col("is_high_value")).alias("high_value_count"),
                 F.count_if(F.col("is_international")).alias("intl_count"),
                 F.count_if(F.col("fraud_alert_flag")).alias("fraud_alerts"))
            .orderBy("transaction_post_date"))


TRANSACTIONS_BY_DAY_SQL = """
SELECT transaction_post_date, count(*) AS txn_count, sum(transaction_amount) AS total_amount,
       avg(CAST(transaction_amount AS DOUBLE)) AS avg_amount,
       count(*) FILTER (WHERE is_high_value) AS high_value_count,
       count(*) FILTER (WHERE is_international) AS intl_count,
       count(*) FILTER (WHERE fraud_alert_flag) AS fraud_alerts
FROM txn_fact GROUP BY transaction_post_date ORDER BY transaction_post_date"""


# --------------------------------------------------------------------------- weekly risk

def _since(days: int, as_of: str) -> F.Column:
    return _ts(as_of) - F.expr(f"INTERVAL {days} DAYS")


def high_value_week(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 20) -> DataFrame:
    """The k largest high-value transactions of the seven days before ``as_of``."""
    t = Tables(spark, root)
    rows = t.txn_fact.filter(F.col("is_high_value") & (F.col("transaction_timestamp") >= _since(7, as_of)))
    return (rows.select("transaction_key", "transaction_id", "customer_key", "transaction_amount", "channel",
                        "is_international", "fraud_risk_score", "transaction_timestamp")
            .orderBy(F.desc("transaction_amount"), F.asc("transaction_key")).limit(k))


HIGH_VALUE_WEEK_SQL = """
SELECT transaction_key, transaction_id, customer_key, transaction_amount, channel, is_international,
       fraud_risk_score, transaction_timestamp
FROM txn_fact WHERE is_high_value AND transaction_timestamp >= TIMESTAMP '2024-12-25 00:00:00'
ORDER BY transaction_amount DESC, transaction_key LIMIT 20"""


def fraud_level_distribution(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Last week's transactions per level of the existing fraud score."""
    t = Tables(spark, root)
    rows = t.txn_fact.filter(F.col("transaction_timestamp") >= _since(7, as_of))
    return (rows.groupBy(X.fraud_risk_level("fraud_risk_score").alias("risk_level"))
            .agg(F.count("*").alias("transaction_count")))


FRAUD_LEVEL_DISTRIBUTION_SQL = """
SELECT CASE WHEN fraud_risk_score < 0.3 THEN 'Low' WHEN fraud_risk_score < 0.6 THEN 'Medium' ELSE 'High' END AS risk_level,
       count(*) AS transaction_count
FROM txn_fact WHERE transaction_timestamp >= TIMESTAMP '2024-12-25 00:00:00' GROUP BY 1"""


def delinquency_buckets(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Loan payments of the last seven days by lateness bucket (each payment once)."""
    t = Tables(spark, root)
    since = F.date_sub(F.lit(as_of).cast("date"), 7)
    rows = one_per_id(t.loan_payments.filter(F.col("payment_date") >= since), "payment_id")
    return (rows.groupBy(X.delinquency_bucket("days_late").alias("delinquency_bucket"))
            .agg(F.count("*").alias("payment_count"), F.sum("payment_amount").alias("total_amount")))


DELINQUENCY_BUCKETS_SQL = """
WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id) AS rn FROM loan_payments
           WHERE payment_date >= DATE '2024-12-25') WHERE rn = 1)
SELECT CASE WHEN days_late = 0 THEN 'Current' WHEN days_late <= 30 THEN '1-30 Days Late'
            WHEN days_late <= 60 THEN '31-60 Days Late' ELSE '60+ Days Late' END AS delinquency_bucket,
       count(*) AS payment_count, sum(payment_amount) AS total_amount
FROM p GROUP BY 1"""


def credit_bands(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per credit score band, most populated first."""
    t = Tables(spark, root)
    return (current_customers(t.cust_dim).groupBy(X.credit_band("credit_score").alias("credit_band"))
            .agg(F.count("*").alias("customer_count"))
            .orderBy(F.desc("customer_count"), F.asc("credit_band")))


CREDIT_BANDS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good' ELSE 'Excellent' END AS credit_band, count(*) AS customer_count
FROM current_customers GROUP BY 1 ORDER BY customer_count DESC, credit_band"""


# --------------------------------------------------------------------------- transaction dashboard

def txn_kpis(spark: SparkSession, root: str, as_of: str = AS_OF, hours: int = 24, channel: str = "All",
             transaction_type: str = "All", high_value_only: bool = False, min_fraud_score: float = 0.0) -> DataFrame:
    """Transaction KPIs over the last ``hours`` before ``as_of`` under optional filters.

    Filters fold into one predicate that reaches the scan; nothing is capped.
    """
    t = Tables(spark, root)
    end = _ts(as_of)
    cond = (F.col("transaction_timestamp") >= end - F.expr(f"INTERVAL {int(hours)} HOURS")) & (F.col("transaction_timestamp") < end)
    if channel != "All":
        cond &= F.col("channel") == channel
    if transaction_type != "All":
        cond &= F.col("transaction_type") == transaction_type
    if high_value_only:
        cond &= F.col("transaction_amount") > X.HIGH_VALUE_THRESHOLD
    if min_fraud_score and min_fraud_score > 0:
        cond &= F.col("fraud_risk_score") >= min_fraud_score
    return (t.txn_fact.filter(cond)
            .agg(F.count("*").alias("total_transactions"), F.sum("transaction_amount").alias("total_amount"),
                 F.avg(F.col("transaction_amount").cast("double")).alias("avg_amount"),
                 F.count_if(F.col("fraud_alert_flag")).alias("fraud_alerts"),
                 F.count_if(F.col("is_international")).alias("international_count"),
                 F.count_if(F.col("is_high_value")).alias("high_value_count"),
                 F.avg("fraud_risk_score").alias("avg_fraud_score")))


TXN_KPIS_SQL = """
SELECT count(*) AS total_transactions, sum(transaction_amount) AS total_amount,
       avg(CAST(transaction_amount AS DOUBLE)) AS avg_amount, count(*) FILTER (WHERE fraud_alert_flag) AS fraud_alerts,
       count(*) FILTER (WHERE is_international) AS international_count,
       count(*) FILTER (WHERE is_high_value) AS high_value_count, avg(fraud_risk_score) AS avg_fraud_score
FROM txn_fact
WHERE transaction_timestamp >= TIMESTAMP '2024-12-31 00:00:00' AND transaction_timestamp < TIMESTAMP '2025-01-01 00:00:00'"""


def _staging(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return canonical_staging(read_table(spark, root, "txn_staging"), *columns)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw-feed transaction count and amount per event-time hour (one row per transaction id)."""
    s = _staging(spark, root, "transaction_amount").filter(F.col("transaction_timestamp").isNotNull())
    return (s.groupBy(F.date_trunc("hour", "transaction_timestamp").cast("timestamp_ntz").alias("hour"))
            .agg(F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount"))
            .orderBy("hour"))


HOURLY_VOLUME_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT date_trunc('hour', transaction_timestamp) AS hour, count(*) AS transaction_count,
       sum(transaction_amount) AS total_amount
FROM staging WHERE transaction_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1"""


def _volume_by(spark: SparkSession, root: str, key: str) -> DataFrame:
    s = _staging(spark, root, key)
    return s.groupBy(key).agg(F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount"))


def volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Raw-feed count and amount per transaction type exactly as stored."""
    return _volume_by(spark, root, "transaction_type")


def volume_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Raw-feed count and amount per channel exactly as stored."""
    return _volume_by(spark, root, "channel_name")


VOLUME_BY_TYPE_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT transaction_type, count(*) AS transaction_count, sum(transaction_amount) AS total_amount
FROM staging GROUP BY 1"""

VOLUME_BY_CHANNEL_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT channel_name, count(*) AS transaction_count, sum(transaction_amount) AS total_amount
FROM staging GROUP BY 1"""


def volume_by_international(spark: SparkSession, root: str) -> DataFrame:
    """Raw-feed volume split into international and domestic."""
    s = _staging(spark, root, "is_international")
    loc = F.when(F.col("is_international"), "International").otherwise("Domestic").alias("location")
    return s.groupBy(loc).agg(F.count("*").alias("transaction_count"), F.sum("transaction_amount").alias("total_amount"),
                              F.avg(F.col("transaction_amount").cast("double")).alias("avg_amount"))


VOLUME_BY_INTERNATIONAL_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT CASE WHEN is_international THEN 'International' ELSE 'Domestic' END AS location, count(*) AS transaction_count,
       sum(transaction_amount) AS total_amount, avg(CAST(transaction_amount AS DOUBLE)) AS avg_amount
FROM staging GROUP BY 1"""


def international_recent(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k newest international raw-feed transactions."""
    s = _staging(spark, root, "is_international", "merchant_name", "channel_name").filter(F.col("is_international") & F.col("transaction_timestamp").isNotNull())
    return (s.select("transaction_id", "account_number", "transaction_timestamp", "transaction_amount",
                     "merchant_name", "channel_name")
            .orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id")).limit(k))


INTERNATIONAL_RECENT_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT transaction_id, account_number, transaction_timestamp, transaction_amount, merchant_name, channel_name
FROM staging WHERE is_international AND transaction_timestamp IS NOT NULL
ORDER BY transaction_timestamp DESC, transaction_id DESC LIMIT 20"""


def top_merchants(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k merchants (as stored) with the largest raw-feed amount."""
    s = _staging(spark, root, "merchant_name")
    return (s.groupBy("merchant_name").agg(F.sum("transaction_amount").alias("total"))
            .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("merchant_name")).limit(k))


TOP_MERCHANTS_SQL = f"""
WITH {CANONICAL_STAGING_CTE}
SELECT merchant_name, sum(transaction_amount) AS total FROM staging GROUP BY 1
ORDER BY total DESC NULLS LAST, merchant_name NULLS FIRST LIMIT 10"""


def recent_transactions_with_names(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k newest raw-feed transactions with the customer's name (via account, then customer).

    The top-k is taken first; only those k rows are joined to the dimensions.
    """
    t = Tables(spark, root)
    s = _staging(spark, root, "transaction_type", "merchant_name", "channel_name").filter(F.col("transaction_timestamp").isNotNull())
    top = (s.select("transaction_id", "account_number", "transaction_timestamp", "transaction_type",
                    "transaction_amount", "merchant_name", "channel_name")
           .orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id")).limit(k))
    acct = latest_account_by_number(t.acct_dim)
    cust = current_customers(t.cust_dim).select("customer_key", F.col("customer_full_name").alias("full_legal_name"))
    joined = top.join(acct, "account_number", "left").join(cust, "customer_key", "left")
    return (joined.select("transaction_id", "full_legal_name", "transaction_timestamp", "transaction_type",
                          "transaction_amount", "merchant_name", "channel_name")
            .orderBy(F.desc("transaction_timestamp"), F.desc("transaction_id")))


def latest_account_by_number(acct_dim: DataFrame) -> DataFrame:
    """Current account row per account_number: (account_number, customer_key, account_type, ...)."""
    from ledgerlens.operators.resolve import latest_per_key
    acc = current_accounts(acct_dim).select("account_number", "account_key", "customer_key", "account_type")
    return latest_per_key(acc, ["account_number"], ["account_key"])


RECENT_TRANSACTIONS_WITH_NAMES_SQL = f"""
WITH {CANONICAL_STAGING_CTE}, {CURRENT_ACCOUNTS_CTE}, {CURRENT_CUSTOMERS_CTE},
acc AS (SELECT account_number, max_by(customer_key, account_key) AS customer_key FROM current_accounts GROUP BY 1)
SELECT s.transaction_id, c.customer_full_name AS full_legal_name, s.transaction_timestamp, s.transaction_type,
       s.transaction_amount, s.merchant_name, s.channel_name
FROM staging s LEFT JOIN acc a ON a.account_number = s.account_number
LEFT JOIN current_customers c ON c.customer_key = a.customer_key
WHERE s.transaction_timestamp IS NOT NULL
ORDER BY s.transaction_timestamp DESC, s.transaction_id DESC LIMIT 100"""


# --------------------------------------------------------------------------- customer dashboard

def customers_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per risk rating (null is a rating)."""
    t = Tables(spark, root)
    return current_customers(t.cust_dim).groupBy("risk_rating").agg(F.count("*").alias("customer_count"))


CUSTOMERS_BY_RATING_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT risk_rating, count(*) AS customer_count FROM current_customers GROUP BY 1"""


def customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Current customers per region of their primary branch; every branch region listed."""
    t = Tables(spark, root)
    per_branch = (current_customers(t.cust_dim).groupBy("primary_branch_key").agg(F.count("*").alias("n"))
                  .withColumnRenamed("primary_branch_key", "branch_key"))
    branches = t.branch_dim.select("branch_key", "region_name")
    return (branches.join(per_branch, "branch_key", "left").groupBy("region_name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_customers")))


CUSTOMERS_BY_REGION_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
pb AS (SELECT primary_branch_key AS branch_key, count(*) AS n FROM current_customers GROUP BY 1)
SELECT b.region_name, CAST(coalesce(sum(pb.n), 0) AS BIGINT) AS total_customers
FROM branch_dim b LEFT JOIN pb ON pb.branch_key = b.branch_key GROUP BY b.region_name"""


def branch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts and balances per branch with branch details, largest total balance first."""
    t = Tables(spark, root)
    per_branch = (current_accounts(t.acct_dim).groupBy("branch_key")
                  .agg(F.count("*").alias("total_accounts"),
                       F.coalesce(F.sum("account_balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"),
                       F.avg(F.col("account_balance").cast("double")).alias("avg_balance")))
    return (per_branch.join(small(t.branch_dim.select("branch_key", "branch_name", "city", "state_code", "region_name"),
                                  "branch_dim"), "branch_key", "left")
            .orderBy(F.desc("total_balance"), F.asc("branch_key")))


BRANCH_METRICS_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE},
pb AS (SELECT branch_key, count(*) AS total_accounts, coalesce(sum(account_balance), 0) AS total_balance,
              avg(CAST(account_balance AS DOUBLE)) AS avg_balance FROM current_accounts GROUP BY branch_key)
SELECT pb.branch_key, pb.total_accounts, pb.total_balance, pb.avg_balance, b.branch_name, b.city, b.state_code,
       b.region_name
FROM pb LEFT JOIN branch_dim b ON b.branch_key = pb.branch_key ORDER BY total_balance DESC, branch_key"""


def _filtered_analytics(spark: SparkSession, root: str, customer_type: str, risk_rating: str,
                        relationship_status: str) -> DataFrame:
    from ledgerlens.plans.features import customer_analytics
    df = customer_analytics(spark, root)
    for column, value in (("customer_type", customer_type), ("risk_rating", risk_rating),
                          ("relationship_status", relationship_status)):
        if value != "All":
            df = df.filter(F.col(column) == value)
    return df


def customer_summary_kpis(spark: SparkSession, root: str, customer_type: str = "All", risk_rating: str = "All",
                          relationship_status: str = "All") -> DataFrame:
    """Customer dashboard KPIs under optional type, rating and status filters."""
    df = _filtered_analytics(spark, root, customer_type, risk_rating, relationship_status)
    return df.agg(F.count("*").alias("customers"),
                  F.sum("total_balance").cast("decimal(38,2)").alias("total_deposits"),
                  F.count_if(F.col("relationship_status") == "AT_RISK").alias("at_risk_customers"),
                  F.avg("age").alias("avg_age"),
                  F.avg(F.col("total_balance").cast("double")).alias("avg_balance"))


def high_risk_customers(spark: SparkSession, root: str, customer_type: str = "All", risk_rating: str = "All",
                        relationship_status: str = "All") -> DataFrame:
    """Customers rated HIGH or AT_RISK, largest balances first."""
    df = _filtered_analytics(spark, root, customer_type, risk_rating, relationship_status)
    return (df.filter((F.col("risk_rating") == "HIGH") | (F.col("relationship_status") == "AT_RISK"))
            .select("cif_number", "customer_full_name", "customer_type", "risk_rating", "relationship_status",
                    "credit_score", "total_balance")
            .orderBy(F.desc_nulls_last("total_balance"), F.asc("cif_number")))


def balance_histogram(spark: SparkSession, root: str, n_bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of customers' total balance, zero-filled."""
    from ledgerlens.plans.features import customer_analytics
    return equal_width_histogram(customer_analytics(spark, root), "total_balance", n_bins, "customer_count")


def age_density(spark: SparkSession, root: str, n_bins: int = 30) -> DataFrame:
    """Age per customer type as a normalised 30-bin histogram (common bins for all types)."""
    from ledgerlens.plans.features import customer_analytics
    hist = equal_width_histogram(customer_analytics(spark, root), "age", n_bins, "customer_count", group="customer_type")
    type_total = F.sum("customer_count").over(_by_type())
    width = F.col("upper") - F.col("lower")
    return hist.withColumn("density", F.try_divide(F.col("customer_count").cast("double"), type_total * width))


def _by_type():
    from pyspark.sql import Window
    return Window.partitionBy("customer_type")


def risk_score_histogram(spark: SparkSession, root: str, n_bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of the upstream fraud risk score, zero-filled."""
    t = Tables(spark, root)
    return equal_width_histogram(t.txn_fact, "fraud_risk_score", n_bins, "transaction_count")


RISK_SCORE_HISTOGRAM_SQL = histogram_sql("SELECT fraud_risk_score AS v FROM txn_fact", 50, "transaction_count")


def amount_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles of transaction amount per channel.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), merged map-side, so a channel holding most rows costs no more
    than any other.
    """
    t = Tables(spark, root)
    ps = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = (t.txn_fact.groupBy("channel")
         .agg(F.percentile_approx("transaction_amount", ps, accuracy).alias("qs")))
    return q.select("channel", F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("qs").alias("a"))).alias("i", "pa")).select(
        "channel", F.col("pa.p").alias("p"), F.col("pa.a").cast("decimal(18,2)").alias("amount"))


def approx_active_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transacting customers and accounts per month (HyperLogLog++), exact row count."""
    t = Tables(spark, root)
    return (t.txn_fact.groupBy(F.trunc("transaction_timestamp", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).alias("customers"),
                 F.approx_count_distinct("account_key", rsd).alias("accounts"),
                 F.count("*").alias("transactions"))
            .orderBy("month"))


def current_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 customer history resolved to one current row per customer."""
    t = Tables(spark, root)
    return current_customers(t.cust_dim).select(
        "customer_key", "cif_number", "customer_full_name", "customer_segment", "risk_rating", "relationship_status",
        "credit_score", "customer_tenure_years", "effective_from")


CURRENT_CUSTOMERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT customer_key, cif_number, customer_full_name, customer_segment, risk_rating, relationship_status,
       credit_score, customer_tenure_years, effective_from FROM current_customers"""


CUSTOMER_SUMMARY_KPIS_SQL = f"""
WITH {CUSTOMER_ANALYTICS_CTE}
SELECT count(*) AS customers, sum(total_balance) AS total_deposits,
       count(*) FILTER (WHERE relationship_status = 'AT_RISK') AS at_risk_customers, avg(age) AS avg_age,
       avg(CAST(total_balance AS DOUBLE)) AS avg_balance
FROM customer_analytics"""

HIGH_RISK_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_ANALYTICS_CTE}
SELECT cif_number, customer_full_name, customer_type, risk_rating, relationship_status, credit_score, total_balance
FROM customer_analytics WHERE risk_rating = 'HIGH' OR relationship_status = 'AT_RISK'
ORDER BY total_balance DESC NULLS LAST, cif_number"""

BALANCE_HISTOGRAM_SQL = f"""
WITH {CUSTOMER_ANALYTICS_CTE}
SELECT * FROM ({histogram_sql("SELECT total_balance AS v FROM customer_analytics", 30, "customer_count")})"""

AGE_DENSITY_SQL = f"""
WITH {CUSTOMER_ANALYTICS_CTE},
vals AS (SELECT customer_type, age AS v FROM customer_analytics WHERE age IS NOT NULL),
st AS (SELECT min(v) AS lo, (max(v) - min(v)) / 30 AS w FROM vals),
b AS (SELECT customer_type, CASE WHEN st.w = 0 THEN 0
             ELSE least(greatest(CAST(floor((v - st.lo) / st.w) AS INTEGER), 0), 29) END AS bin FROM vals, st),
c AS (SELECT customer_type, bin, count(*) AS n FROM b GROUP BY ALL),
types AS (SELECT DISTINCT customer_type FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(30) t(i)),
g AS (SELECT types.customer_type, bins.bin, st.lo + bins.bin * st.w AS lower, st.lo + (bins.bin + 1) * st.w AS upper,
             CAST(coalesce(c.n, 0) AS BIGINT) AS customer_count
      FROM types CROSS JOIN bins CROSS JOIN st
      LEFT JOIN c ON c.bin = bins.bin AND c.customer_type IS NOT DISTINCT FROM types.customer_type)
SELECT *, customer_count / (sum(customer_count) OVER (PARTITION BY customer_type) * (upper - lower)) AS density FROM g"""

CUSTOMER_ANALYTICS_ROWS_SQL = f"WITH {CUSTOMER_ANALYTICS_CTE} SELECT * FROM customer_analytics"
