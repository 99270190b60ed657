"""Broadcast behind a size check.

A side is broadcast only when a bounded scan proves it has at most
``max_rows`` rows; otherwise the plain frame is returned and Spark (with AQE
measuring the real sizes at run time) picks a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def small(df: DataFrame, what: str = "", max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
