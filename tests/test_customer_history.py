"""The customer dimension is the same however its changes are delivered."""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans.customer_history import ATTRIBUTES, customer_dimension, load_customer_changes

SCHEMA = "customer_key long, effective_from date, cif_number string, customer_full_name string, customer_segment string, risk_rating string, relationship_status string, credit_score int"


def test_late_and_repeated_changes(spark, tmp_path):
    change = lambda key, day, rating, score=700: (key, dt.date(2024, 1, day), f"C{key}", "Ann", "MASS", rating, "ACTIVE", score)
    # Day 5 repeats the state of day 1; day 3 comes late and splits that stretch.
    first, late = [change(1, 1, None), change(1, 5, None), change(2, 2, "LOW", None)], [change(1, 3, "HIGH"), change(1, 3, "HIGH"), change(1, 1, None)]
    load = lambda place, rows: load_customer_changes(spark, str(tmp_path / place), spark.createDataFrame(rows, SCHEMA))
    assert load("a", first) == 3
    assert [(r.effective_from.day, r.effective_to, r.is_current) for r in customer_dimension(spark, str(tmp_path / "a")).where("customer_key = 1").collect()] == [(1, None, 1)]
    assert load("a", late) == 1 and load("a", first) == load("a", late) == 0
    assert load("b", late) == 2 and load("b", first) == 2
    found = {place: sorted(((r.customer_key, r.effective_from.day, r.effective_to and r.effective_to.day, r.risk_rating, r.is_current) for r in customer_dimension(spark, str(tmp_path / place)).collect()), key=str) for place in "ab"}
    assert found["a"] == found["b"] == [(1, 1, 3, None, 0), (1, 3, 5, "HIGH", 0), (1, 5, None, None, 1), (2, 2, None, "LOW", 1)]
    assert set(ATTRIBUTES) < set(customer_dimension(spark, str(tmp_path / "a")).columns)
