"""Reading the banking tables.

Each table is one parquet dataset ``<root>/<name>.parquet``.  Columns are
checked against the expected set at load (a missing column fails the job
before any work is planned); Spark's parquet reader then prunes columns and
pushes filters into the scan, so a report that reads two columns of the
transaction fact scans two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns every job may rely on, per table.
TABLE_COLUMNS: dict[str, list[str]] = {
    "txn_fact": [
        "transaction_key", "transaction_id", "customer_key", "account_key", "transaction_amount",
        "transaction_type", "channel", "is_international", "is_high_value", "fraud_alert_flag",
        "fraud_risk_score", "transaction_timestamp", "transaction_post_date", "is_fraud",
    ],
    "txn_staging": [
        "transaction_id", "account_number", "transaction_post_date", "transaction_timestamp",
        "transaction_type", "transaction_description", "transaction_amount", "channel_name",
        "merchant_name", "merchant_category_code", "is_international", "reversal_flag",
        "record_created_ts",
    ],
    "cust_dim": [
        "customer_key", "cif_number", "customer_full_name", "email", "phone_number", "date_of_birth",
        "customer_since_date", "gender", "marital_status", "customer_type", "customer_segment",
        "risk_rating", "relationship_status", "kyc_status", "age_band", "credit_score",
        "customer_tenure_years", "num_products", "primary_branch_key", "is_current",
        "effective_from", "effective_to",
    ],
    "acct_dim": [
        "account_key", "customer_key", "account_number", "account_type", "account_balance",
        "credit_limit", "branch_key", "open_date", "is_current", "effective_from", "effective_to",
    ],
    "cust_address": ["cif_number", "is_primary_address", "address_line", "city", "state", "postal_code"],
    "branch_dim": ["branch_key", "branch_number", "branch_name", "city", "state_code", "region_name"],
    "product_dim": ["product_key", "product_name", "product_category"],
    "loan_applications": [
        "application_id", "cif_number", "application_date", "loan_type", "loan_purpose",
        "requested_amount", "requested_term_months", "collateral_type", "collateral_value",
        "applicant_annual_income", "co_applicant_income", "debt_to_income_ratio",
        "credit_score_at_application", "employment_status", "years_at_employer",
        "application_channel", "decision_status", "approved_amount", "approved_interest_rate",
        "is_default",
    ],
    "loan_payments": ["payment_id", "application_id", "cif_number", "payment_date", "payment_amount", "days_late"],
    "revenue_monthly": [
        "customer_key", "product_key", "branch_key", "revenue_month", "total_revenue", "net_revenue",
        "fee_revenue", "net_interest_income", "interchange_revenue", "loan_origination_revenue",
    ],
    "digital_daily": [
        "customer_key", "activity_date", "mobile_login_count", "web_login_count", "tablet_login_count",
        "total_login_count", "digital_engagement_score", "session_duration_minutes",
        "bill_pay_event_count", "p2p_transfer_count", "internal_transfer_count",
        "external_transfer_count",
    ],
    "balance_daily": ["account_key", "customer_key", "snapshot_date", "current_balance", "utilization_rate", "is_dormant"],
}

# Small, fixed-size reference tables: safe to broadcast (checked again at use).
FIXED_SIZE_TABLES = {"branch_dim": 10_000, "product_dim": 10_000}


class MissingColumnsError(ValueError):
    """A table or feature frame lacks columns a job needs."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail before planning when ``df`` lacks any of ``required``; name the missing set."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what} is missing columns: {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one banking table and check its columns."""
    df = spark.read.parquet(table_path(root, name))
    if name in TABLE_COLUMNS:
        require_columns(df, TABLE_COLUMNS[name], name)
    return df


class Tables:
    """Lazy accessors for the banking tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
