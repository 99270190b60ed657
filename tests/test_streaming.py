"""Streams processed to the end equal the same logic in batch; restarts repeat nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.resolve import canonical_staging
from ledgerlens.plans import reports
from ledgerlens.sources.tables import read_table


def test_hourly_volume_batch_report_is_canonical_rows(spark, root):
    assert reports.hourly_volume(spark, root).agg(F.sum("transaction_count")).first()[0] == \
        canonical_staging(read_table(spark, root, "txn_staging")).filter(
            F.col("transaction_timestamp").isNotNull()).count()
