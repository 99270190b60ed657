"""Balance book, loan vintages, compromised merchants and product recommendations equal their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlens.plans import merchants, portfolio, recommendations
from tests.conftest import DATA_DIR
from tests.oracle import assert_same

QUERIES = [
    (portfolio.balance_book_by_day, portfolio.BALANCE_BOOK_BY_DAY_SQL), (portfolio.loan_vintages, portfolio.LOAN_VINTAGES_SQL),
    (merchants.compromise_points, merchants.COMPROMISE_POINTS_SQL), (recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES)
def test_queries_match_reference_sql(spark, tables, query, sql):
    root = os.path.join(DATA_DIR, tables)
    assert_same(query(spark, root), root, sql)


def test_fraud_counts_from_just_after_a_visit_to_thirty_days_later(spark):
    visit = dt.datetime(2024, 3, 1, 12)
    moments = {1: dt.timedelta(0), 2: dt.timedelta(microseconds=1), 3: dt.timedelta(days=30), 4: dt.timedelta(days=30, microseconds=1), 5: dt.timedelta(days=9), 6: -dt.timedelta(days=1)}
    schema = "account_key long, transaction_timestamp timestamp_ntz"
    visits = spark.createDataFrame([("shop", key, visit) for key in (*moments, 7)], "merchant_name string, " + schema)
    frauds = spark.createDataFrame([(key, visit + after) for key, after in moments.items()], schema)
    assert {r.account_key for r in merchants.fraud_after_visits(visits, frauds).where("hit").collect()} == {2, 3, 5}


def test_recommendations_fill_up_with_products_that_never_follow(spark):
    holdings = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (3, 99)], "customer_key long, product_key long")
    products = spark.createDataFrame([(key, f"product {key}") for key in (10, 20, 30, 40)], "product_key long, product_name string")
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,)], "customer_key long")
    found: dict = {}
    for r in recommendations.recommend(holdings, customers, products).orderBy("customer_key", "rank").collect():
        found.setdefault(r.customer_key, []).append((r.product_key, r.score))
    third = round(1 / 3, 9)
    assert found == {1: [(30, 0.0), (40, 0.0)], 2: [(20, 0.5), (30, 0.0), (40, 0.0)], 3: [(10, 0.0), (20, 0.0), (30, 0.0)], 4: [(10, round(2 / 3, 9)), (20, third), (30, 0.0)]}
    assert recommendations.recommend(holdings.where("false"), customers, products).count() == 12
