"""Report and feature queries against their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from ledgerlens.plans import analysis as AN
from ledgerlens.plans import features as FE
from ledgerlens.plans import reports as R
from tests.oracle import assert_same

CASES = [
    ("monthly_kpis", R.monthly_kpis, R.MONTHLY_KPIS_SQL, False),
    ("revenue_by_product", R.revenue_by_product, R.REVENUE_BY_PRODUCT_SQL, True),
    ("top_branches", R.top_branches, R.TOP_BRANCHES_SQL, True),
    ("revenue_by_month", R.revenue_by_month, R.REVENUE_BY_MONTH_SQL, True),
    ("monthly_trend", R.monthly_trend, R.MONTHLY_TREND_SQL, True),
    ("revenue_mix", R.revenue_mix, R.REVENUE_MIX_SQL, False),
    ("revenue_mom", R.revenue_mom, R.REVENUE_MOM_SQL, False),
    ("portfolio_by_day", R.portfolio_by_day, R.PORTFOLIO_BY_DAY_SQL, True),
    ("engagement_by_day", R.engagement_by_day, R.ENGAGEMENT_BY_DAY_SQL, True),
    ("transactions_by_day", R.transactions_by_day, R.TRANSACTIONS_BY_DAY_SQL, True),
    ("high_value_week", R.high_value_week, R.HIGH_VALUE_WEEK_SQL, True),
    ("fraud_level_distribution", R.fraud_level_distribution, R.FRAUD_LEVEL_DISTRIBUTION_SQL, False),
    ("delinquency_buckets", R.delinquency_buckets, R.DELINQUENCY_BUCKETS_SQL, False),
    ("credit_bands", R.credit_bands, R.CREDIT_BANDS_SQL, True),
    ("txn_kpis", R.txn_kpis, R.TXN_KPIS_SQL, False),
    ("hourly_volume", R.hourly_volume, R.HOURLY_VOLUME_SQL, True),
    ("volume_by_type", R.volume_by_type, R.VOLUME_BY_TYPE_SQL, False),
    ("volume_by_channel", R.volume_by_channel, R.VOLUME_BY_CHANNEL_SQL, False),
    ("volume_by_international", R.volume_by_international, R.VOLUME_BY_INTERNATIONAL_SQL, False),
    ("international_recent", R.international_recent, R.INTERNATIONAL_RECENT_SQL, True),
    ("top_merchants", R.top_merchants, R.TOP_MERCHANTS_SQL, True),
    ("recent_transactions_with_names", R.recent_transactions_with_names, R.RECENT_TRANSACTIONS_WITH_NAMES_SQL, True),
    ("customers_by_rating", R.customers_by_rating, R.CUSTOMERS_BY_RATING_SQL, False),
    ("customers_by_region", R.customers_by_region, R.CUSTOMERS_BY_REGION_SQL, False),
    ("branch_metrics", R.branch_metrics, R.BRANCH_METRICS_SQL, True),
    ("customer_summary_kpis", R.customer_summary_kpis, R.CUSTOMER_SUMMARY_KPIS_SQL, False),
    ("high_risk_customers", R.high_risk_customers, R.HIGH_RISK_CUSTOMERS_SQL, False),
    ("balance_histogram", R.balance_histogram, R.BALANCE_HISTOGRAM_SQL, True),
    ("age_density", R.age_density, R.AGE_DENSITY_SQL, False),
    ("risk_score_histogram", R.risk_score_histogram, R.RISK_SCORE_HISTOGRAM_SQL, True),
    ("current_customers", R.current_customer_rows, R.CURRENT_CUSTOMERS_SQL, False),
    ("customer_analytics", FE.customer_analytics, FE.CUSTOMER_ANALYTICS_SQL, False),
    ("customer_features", FE.customer_features, FE.CUSTOMER_FEATURES_SQL, False),
    ("credit_features", FE.credit_features, FE.CREDIT_FEATURES_SQL, False),
    ("churn_features", FE.churn_features, FE.CHURN_FEATURES_SQL, False),
    ("customer_360", FE.customer_360, FE.CUSTOMER_360_SQL, False),
    ("segment_features", FE.segment_features, FE.SEGMENT_FEATURES_SQL, False),
    ("fraud_features", FE.fraud_features, FE.FRAUD_FEATURES_SQL, False),
    ("fraud_training_frame", FE.fraud_training_frame, FE.FRAUD_TRAINING_FRAME_SQL, False),
    ("fraud_features_staging", FE.fraud_features_staging, FE.FRAUD_FEATURES_STAGING_SQL, False),
    ("anomaly_features", FE.anomaly_features, FE.ANOMALY_FEATURES_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, root, name, query, sql, ordered):
    assert_same(query(spark, root), root, sql, ordered=ordered, rel=1e-7, abs_tol=1e-7)




ANALYSIS_CASES = [
    ("confusion_matrix", AN.confusion_matrix, AN.CONFUSION_MATRIX_SQL, False),
    ("score_evaluation", AN.score_evaluation, AN.SCORE_EVALUATION_SQL, False),
    ("roc_curve", AN.roc_curve, AN.ROC_CURVE_SQL, False),
    ("class_weights", AN.class_weights, AN.CLASS_WEIGHTS_SQL, False),
    ("table_row_audit", AN.table_row_audit, AN.TABLE_ROW_AUDIT_SQL, False),
    ("correlation_matrix", AN.correlation_matrix, AN.CORRELATION_MATRIX_SQL, False),
    ("zero_variance_features", AN.zero_variance_features, AN.ZERO_VARIANCE_FEATURES_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", ANALYSIS_CASES, ids=[c[0] for c in ANALYSIS_CASES])
def test_analysis_matches_reference_sql(spark, root, name, query, sql, ordered):
    assert_same(query(spark, root), root, sql, ordered=ordered, rel=1e-7, abs_tol=1e-7)


LARGE_MONTH_CASES = [
    ("revenue_mix", R.revenue_mix, R.REVENUE_MIX_SQL),
    ("revenue_mom", R.revenue_mom, R.REVENUE_MOM_SQL),
]


@pytest.mark.parametrize("name,query,sql", LARGE_MONTH_CASES, ids=[c[0] for c in LARGE_MONTH_CASES])
def test_large_month_reports_at_a_scale_with_large_months(spark, name, query, sql):
    from tests.conftest import sf_dir
    root = sf_dir("0.1")
    df = query(spark, root)
    assert df.count() > 0
    assert_same(df, root, sql, rel=1e-7, abs_tol=1e-6)
