"""How the bank's portfolio develops: the daily balance book, and approved loans by month of application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.resolve import CURRENT_ACCOUNTS_CTE, current_accounts
from ledgerlens.sources.tables import read_table

GROUP = ["branch_key", "account_type"]


def balance_book(balances: DataFrame, acct_dim: DataFrame, start: str, end: str) -> DataFrame:
    """Accounts and their balance per day from ``start`` to before ``end``, branch and account type.

    Accounts count each day with their last known balance, though snapshots exist for active days only.  Rather
    than give every account a row for every day, a snapshot counts as a change against the one before it, and
    the changes of a group are added up over its days.  Accounts that ``acct_dim`` doesn't know have a group of their own.
    """
    known = balances.where(F.col("current_balance").isNotNull() & (F.col("snapshot_date") < F.lit(end).cast("date")))
    days = known.groupBy("account_key", F.col("snapshot_date").alias("balance_date")).agg(F.max("current_balance").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("account_key").orderBy("balance_date"))
    changes = days.withColumn("before", before).join(current_accounts(acct_dim).select("account_key", *GROUP), "account_key", "left")
    daily = changes.groupBy(*GROUP, "balance_date").agg(
        F.count_if(F.col("before").isNull()).alias("new"), F.count("*").alias("seen"), F.sum(F.col("balance") - F.coalesce("before", F.lit(0))).alias("change"))
    first = F.greatest(F.min("balance_date"), F.lit(start).cast("date"))
    every_day = daily.groupBy(*GROUP).agg(F.explode(F.sequence(first, F.date_sub(F.lit(end).cast("date"), 1))).alias("balance_date"))
    quiet = every_day.select("*", F.lit(0).cast("long").alias("new"), F.lit(0).cast("long").alias("seen"), F.lit(0).cast(daily.schema["change"].dataType).alias("change"))
    book = daily.union(quiet).groupBy(*GROUP, "balance_date").agg(*(F.sum(name).alias(name) for name in ("new", "seen", "change")))
    so_far = Window.partitionBy(*GROUP).orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    accounts = F.sum("new").over(so_far)
    return book.select(
        "balance_date", *GROUP, accounts.alias("accounts"), (accounts - F.col("seen")).alias("carried_accounts"),
        F.sum("change").over(so_far).cast("decimal(28,2)").alias("total_balance")).where(F.col("balance_date") >= F.lit(start).cast("date"))


def balance_book_by_day(spark: SparkSession, root: str, start: str = "2024-01-01", as_of: str = "2025-01-01") -> DataFrame:
    """Complete daily balance book per branch and account type."""
    return balance_book(read_table(spark, root, "balance_daily"), read_table(spark, root, "acct_dim"), start, as_of)


BALANCE_BOOK_BY_DAY_SQL = f"""
WITH {CURRENT_ACCOUNTS_CTE},
snapshots AS (
  SELECT account_key, snapshot_date, max(current_balance) AS balance FROM balance_daily
  WHERE current_balance IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS balance_date),
owners AS (SELECT DISTINCT account_key FROM snapshots),
each_day AS (SELECT * FROM owners CROSS JOIN days),
held AS (
  SELECT e.account_key, e.balance_date, s.snapshot_date, s.balance
  FROM each_day e ASOF JOIN snapshots s ON e.account_key = s.account_key AND e.balance_date >= s.snapshot_date)
SELECT balance_date, branch_key, account_type, count(*) AS accounts,
       count(*) FILTER (snapshot_date < balance_date) AS carried_accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM held LEFT JOIN current_accounts USING (account_key)
GROUP BY balance_date, branch_key, account_type
"""


def month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def vintages(loans: DataFrame, payments: DataFrame, as_of: str, late_days: int = 30) -> DataFrame:
    """Per month of application and months since then, how many approved loans have ever been paid over ``late_days`` late."""
    end = F.lit(as_of).cast("date")
    approved = loans.where((F.col("decision_status") == "APPROVED") & (F.col("application_date") < end)).select(
        "application_id", F.trunc("application_date", "month").alias("vintage_month"))
    first_late = payments.where(F.col("days_late") > late_days).groupBy("application_id").agg(F.min("payment_date").alias("late_on"))
    months = F.greatest(month_number("late_on") - month_number("vintage_month"), F.lit(0))
    # A loan counts in month 0, and again in the month in which it is first late.
    counts = approved.join(first_late, "application_id", "left").groupBy("vintage_month", F.when(F.col("late_on").isNotNull(), months).alias("late_month")).agg(F.count("*").alias("n"))
    sizes = counts.groupBy("vintage_month").agg(F.sum("n").alias("loans"))
    last = month_number(F.date_sub(end, 1)) - month_number("vintage_month")
    grid = sizes.select("vintage_month", "loans", F.explode(F.sequence(F.lit(0), last)).alias("months_on_book"))
    late = counts.where("late_month is not null").withColumnRenamed("late_month", "months_on_book")
    so_far = Window.partitionBy("vintage_month").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(late, ["vintage_month", "months_on_book"], "left").withColumn("late_loans", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    return rows.select("vintage_month", "months_on_book", "loans", "late_loans", (F.col("late_loans") / F.col("loans")).alias("late_share"))


def loan_vintages(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Share of each month's approved loans that has ever been seriously late, by months since application."""
    return vintages(read_table(spark, root, "loan_applications"), read_table(spark, root, "loan_payments"), as_of)


LOAN_VINTAGES_SQL = """
WITH loans AS (
  SELECT application_id, CAST(date_trunc('month', application_date) AS DATE) AS vintage_month FROM loan_applications
  WHERE decision_status = 'APPROVED' AND application_date < DATE '2025-01-01'),
grid AS (
  SELECT vintage_month, CAST(unnest(range(0, date_diff('month', vintage_month, DATE '2025-01-01'))) AS INTEGER) AS months_on_book
  FROM (SELECT DISTINCT vintage_month FROM loans))
SELECT g.vintage_month, g.months_on_book, count(DISTINCT l.application_id) AS loans, count(DISTINCT p.application_id) AS late_loans,
       count(DISTINCT p.application_id) / count(DISTINCT l.application_id) AS late_share
FROM grid g JOIN loans l USING (vintage_month)
LEFT JOIN loan_payments p ON p.application_id = l.application_id AND p.days_late > 30
  AND date_diff('month', g.vintage_month, p.payment_date) <= g.months_on_book
GROUP BY g.vintage_month, g.months_on_book
"""
