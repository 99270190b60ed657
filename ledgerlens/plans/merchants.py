"""Merchants where account data was probably stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.transactions import current_account_keys
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.feed import good_rows


def fraud_after_visits(visits: DataFrame, frauds: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant_name and account_key whether a fraud on the account came after a visit, by at most ``days`` days.

    Both inputs have account_key and transaction_timestamp.  They meet by account and day, so a busy account is
    spread over its days: each day of fraud marks the days before it on which a visit counts.  Between the first
    and the last of these any visit does; on these two the time of day decides.
    """
    time = F.col("transaction_timestamp")
    fraud_days = frauds.groupBy("account_key", F.to_date(time).alias("fraud_day")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    marked = fraud_days.select("*", F.explode(F.sequence(F.date_sub("fraud_day", days), "fraud_day")).alias("day"))
    distance = F.datediff("fraud_day", "day")
    marks = marked.groupBy("account_key", "day").agg(
        F.max(F.when(distance == 0, F.col("last"))).alias("visit_before"), F.bool_or((distance > 0) & (distance < days)).alias("any_visit"),
        F.min(F.when(distance == days, F.col("first") - F.expr(f"interval {int(days)} days"))).alias("visit_from"))
    visit_days = visits.groupBy("merchant_name", "account_key", F.to_date(time).alias("day")).agg(F.min(time).alias("first_visit"), F.max(time).alias("last_visit"))
    hit = F.col("any_visit") | (F.col("first_visit") < F.col("visit_before")) | (F.col("last_visit") >= F.col("visit_from"))
    found = visit_days.join(marks, ["account_key", "day"], "left").withColumn("hit", F.coalesce(hit, F.lit(False)))
    return found.groupBy("merchant_name", "account_key").agg(F.bool_or("hit").alias("hit"))


def compromise_points(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant how many accounts that paid there saw confirmed fraud within 30 days, against the average merchant."""
    accounts = current_account_keys(read_table(spark, root, "acct_dim")).select("account_number", "account_key")
    visits = good_rows(read_table(spark, root, "txn_staging")).where("merchant_name is not null").select("merchant_name", "account_number", "transaction_timestamp")
    frauds = read_table(spark, root, "txn_fact").where("is_fraud").select("account_key", "transaction_timestamp")
    hits = fraud_after_visits(visits.join(accounts, "account_number"), frauds)
    found = hits.groupBy("merchant_name").agg(F.count("*").alias("accounts"), F.count_if("hit").alias("hit_accounts"))
    average = found.agg(F.try_divide(F.sum("hit_accounts"), F.sum("accounts")).alias("average"))  # one row
    share = F.col("hit_accounts") / F.col("accounts")
    return found.crossJoin(F.broadcast(average)).select("merchant_name", "accounts", "hit_accounts", share.alias("hit_share"), F.try_divide(share, F.col("average")).alias("lift"))


COMPROMISE_POINTS_SQL = """
WITH accounts AS (
  SELECT account_number, account_key FROM (
    SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY effective_from DESC, account_key) AS rn
    FROM acct_dim WHERE is_current = 1) WHERE rn = 1),
visits AS (
  SELECT DISTINCT merchant_name, account_key, transaction_timestamp AS visited FROM txn_staging JOIN accounts USING (account_number)
  WHERE transaction_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
    AND regexp_full_match(account_number, 'AC[0-9]{10}') AND merchant_name IS NOT NULL),
hits AS (
  SELECT DISTINCT merchant_name, v.account_key FROM visits v JOIN txn_fact f ON f.account_key = v.account_key AND f.is_fraud
    AND f.transaction_timestamp > visited AND f.transaction_timestamp <= visited + INTERVAL 30 DAY),
merchants AS (
  SELECT v.merchant_name, count(DISTINCT v.account_key) AS accounts, count(DISTINCT h.account_key) AS hit_accounts
  FROM visits v LEFT JOIN hits h ON h.merchant_name = v.merchant_name AND h.account_key = v.account_key GROUP BY v.merchant_name)
SELECT merchant_name, accounts, hit_accounts, hit_accounts / accounts AS hit_share,
       (hit_accounts / accounts) / nullif((SELECT sum(hit_accounts) / sum(accounts) FROM merchants), 0) AS lift
FROM merchants
"""
