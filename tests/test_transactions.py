"""Text import, load, running totals and as-of versions of transactions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from ledgerlens.sources.text_feed import read_text_feed


def test_text_feed_keeps_every_record_and_marks_what_it_cannot_read(spark, tmp_path):
    # Deliberately broken records, made up for the test.
    (tmp_path / "feed.csv").write_text(
        'id,day,at,amount,flag,note\n'
        '1,2024-02-29,2024-01-02 03:04:05.000006,1.50,true," a ""b"",\nc "\n'
        '2,2024-02-30,2024-13-02 03:04:05,1.555,maybe,\n'
        '3,,n/a,,,""\n'
        '4,2024-1-1,2024-01-02,12345678901234567890,false,é\\\n'
        '5,2024-01-01\n')
    schema = T.StructType.fromDDL("id int, day date, at timestamp_ntz, amount decimal(6,2), flag boolean, note string")
    found = {r.id: tuple(r)[1:] for r in read_text_feed(spark, str(tmp_path), schema).collect()}
    assert found == {
        1: (dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 6), Decimal("1.50"), True, ' a "b",\nc ', []),
        2: (None, None, None, None, None, ["day", "at", "amount", "flag"]),
        3: (None, None, None, None, "", ["at"]),
        4: (None, None, None, False, "é\\", ["day", "at", "amount"]),
        5: (dt.date(2024, 1, 1), None, None, None, None, ["record"])}
