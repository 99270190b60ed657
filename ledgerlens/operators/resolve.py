"""Resolving dirty inputs to one canonical row per key.

The feeds carry verbatim repeats, re-sends and type-2 history.  Picking the
canonical row is written as ``groupBy(key).agg(max(struct(order..., rest...)))``
rather than ``row_number()`` over a window: the struct max is a partial
aggregate, so a hot key (one account holding a third of the feed) is reduced
map-side before the shuffle instead of landing whole in one task.  Struct
ordering compares fields left to right with nulls lowest, which is exactly the
tie-break rule the jobs need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (then by the remaining columns).

    Nulls compare lowest.  Column order of ``df`` is kept.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def current_customers(cust_dim: DataFrame) -> DataFrame:
    """One current row per customer_key of the type-2 customer dimension.

    Rows with ``is_current = 1``; verbatim repeats collapse; several current
    versions resolve to the latest ``effective_from``, then greatest ``cif_number``.
    """
    return latest_per_key(cust_dim.filter(F.col("is_current") == 1), ["customer_key"], ["effective_from", "cif_number"])


def current_accounts(acct_dim: DataFrame) -> DataFrame:
    """One current row per account_key of the type-2 account dimension."""
    return latest_per_key(acct_dim.filter(F.col("is_current") == 1), ["account_key"], ["effective_from", "account_number"])


STAGING_ORDER = ["record_created_ts", "transaction_amount", "account_number", "transaction_timestamp"]


def canonical_staging(txn_staging: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction_id of the raw feed; ``columns`` names those needed beside the id and the ordering ones, by default all.

    Naming them keeps the others, such as long descriptions, out of the scan and the shuffle.

    Replays and re-sends collapse to the row with the latest
    ``record_created_ts``; further ties go to the greatest
    (transaction_amount, account_number, transaction_timestamp), nulls lowest.
    """
    if columns:
        txn_staging = txn_staging.select(*dict.fromkeys(["transaction_id", *STAGING_ORDER, *columns]))
    return latest_per_key(txn_staging, ["transaction_id"], STAGING_ORDER)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop verbatim repeated rows (whole-row equality over ``columns``)."""
    if columns is not None:
        df = df.select(*columns)
    return df.dropDuplicates()


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows equal in ``key`` are known copies."""
    return df.dropDuplicates([key])


# Reference SQL (DuckDB) of the canonical rows, used by the query oracles.
CURRENT_CUSTOMERS_CTE = """
current_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key
                                 ORDER BY effective_from DESC NULLS LAST, cif_number DESC NULLS LAST,
                                          customer_full_name DESC NULLS LAST) AS rn
    FROM cust_dim WHERE is_current = 1) WHERE rn = 1)"""

CURRENT_ACCOUNTS_CTE = """
current_accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_key
                                 ORDER BY effective_from DESC NULLS LAST, account_number DESC NULLS LAST,
                                          account_balance DESC NULLS LAST) AS rn
    FROM acct_dim WHERE is_current = 1) WHERE rn = 1)"""

CANONICAL_STAGING_CTE = """
staging AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY record_created_ts DESC NULLS LAST, transaction_amount DESC NULLS LAST,
                                          account_number DESC NULLS LAST, transaction_timestamp DESC NULLS LAST,
                                          transaction_type DESC NULLS LAST, channel_name DESC NULLS LAST,
                                          merchant_name DESC NULLS LAST) AS rn
    FROM txn_staging) WHERE rn = 1)"""
