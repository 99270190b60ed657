"""Velocity windows that survive a hot key.

Per-key look-back features ("transactions in the last hour", "amount in the
last 24 hours", "mean of the previous 10 transactions") are window functions
partitioned by an account or customer.  Partitioning by the key alone puts a
hot key's whole history into one task.  Here the partition is (key, time
bucket) instead: every row is computed in the bucket of its own timestamp, and
the bucket also receives, as context rows,

* all rows of the preceding bucket(s) covering the range look-back, and
* the last ``preceding_rows`` rows before the bucket (found from a small
  per-bucket summary) that are older than those buckets, for row-count frames.

The context is a contiguous suffix of the key's history before the bucket, so
range frames and row frames see exactly the rows they would see over the full
history.  Context rows are dropped after the windows; each input row travels
through the windows as a struct, so the result (one row per input row) needs
no join back.  A key's work is split across its buckets and the extra data is
one copy of each row plus at most ``preceding_rows`` rows per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class RangeAgg:
    """``fn`` (count or sum) of ``value`` over rows with time in [t - hours, t] (equal times included)."""

    name: str
    fn: str
    hours: int
    value: str | None = None


def velocity_windows(df: DataFrame, key: str, ts: str, tie: str, ranges: list[RangeAgg],
                     prev_mean: tuple[str, str, int] | None = None, bucket_hours: int = 24) -> DataFrame:
    """Add range-frame aggregates and an optional mean of the previous N rows, per ``key``.

    ``tie`` is a unique row id, ordering rows with equal timestamps.
    ``prev_mean`` = (output name, value column, N): mean of ``value`` over the N
    rows before the current one by (ts, tie), current excluded, null if none.
    """
    lookback_h = max([r.hours for r in ranges] + [0])
    span = -(-lookback_h // bucket_hours)  # buckets of range look-back
    bucket_us = bucket_hours * MICROS_PER_HOUR
    n_prev = prev_mean[2] if prev_mean else 0
    value_cols = sorted({r.value for r in ranges if r.value} | ({prev_mean[1]} if prev_mean else set()))

    base = df.withColumn("_t", F.unix_micros(F.col(ts).cast("timestamp")))
    base = base.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_us)).cast("long"))
    row_type = df.schema
    slim = base.select(key, "_b", "_t", F.col(tie).alias("_tie"), *value_cols)

    # own rows carry the whole input row, so no join back is needed afterwards
    parts = [base.select(key, "_b", "_t", F.col(tie).alias("_tie"), *value_cols,
                         F.struct(*[F.col(c) for c in df.columns]).alias("_row"))]
    no_row = F.lit(None).cast(row_type).alias("_row")
    for shift in range(1, span + 1):
        parts.append(slim.withColumn("_b", F.col("_b") + shift).select(key, "_b", "_t", "_tie", *value_cols, no_row))
    if n_prev:
        # last n_prev rows of each (key, bucket) -> carried into the following buckets
        rk = Window.partitionBy(key, "_b").orderBy(F.desc("_t"), F.desc("_tie"))
        tails = (slim.withColumn("_rk", F.row_number().over(rk)).filter(F.col("_rk") <= n_prev)
                 .withColumn("_src", F.col("_b"))
                 .groupBy(key, "_b").agg(F.collect_list(F.struct("_t", "_tie", "_src", *value_cols)).alias("_tail")))
        # carry for bucket b = last n_prev rows among the n_prev non-empty buckets before b
        wb = Window.partitionBy(key).orderBy("_b").rowsBetween(-n_prev, -1)
        carried = tails.withColumn("_carry", F.flatten(F.collect_list("_tail").over(wb)))
        carried = carried.select(key, "_b", F.slice(F.sort_array("_carry", asc=False), 1, n_prev).alias("_carry"))
        # rows of the range-context buckets are already present: carry only older ones
        carry_rows = (carried.select(key, "_b", F.explode("_carry").alias("_r"))
                      .filter(F.col("_r._src") < F.col("_b") - span)
                      .select(key, "_b", "_r._t", "_r._tie", *[F.col(f"_r.{c}").alias(c) for c in value_cols], no_row))
        parts.append(carry_rows)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    w_range = Window.partitionBy(key, "_b").orderBy("_t")
    outs = []
    for r in ranges:
        frame = w_range.rangeBetween(-r.hours * MICROS_PER_HOUR, 0)
        if r.fn == "count":
            outs.append(F.count(F.lit(1)).over(frame).alias(r.name))
        else:
            outs.append(F.sum(F.col(r.value)).over(frame).alias(r.name))
    if prev_mean:
        name, value, n = prev_mean
        w_rows = Window.partitionBy(key, "_b").orderBy("_t", "_tie").rowsBetween(-n, -1)
        outs.append(F.avg(F.col(value)).over(w_rows).alias(name))
    computed = stacked.select("_row", *outs).filter(F.col("_row").isNotNull())
    return computed.select("_row.*", *[o_name for o_name in [r.name for r in ranges] + ([prev_mean[0]] if prev_mean else [])])
