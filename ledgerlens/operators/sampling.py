"""Reproducible splits and samples driven by a hash of the row key and a seed.

A row's draw ``u = hash(key, seed)`` depends only on its key and the seed, so
assignments do not change with partitioning or row order.  Stratified splits
cut each class at its own exact quantile of ``u``, found without gathering a class into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are worth a task of their own in every step of a tree learner, and the most that one task gets.
TRAINING_ROWS, MOST_TRAINING_ROWS = 100_000, 500_000


def uniform_draw(key: str | Column, seed: int) -> Column:
    """A value in [0, 1) from the key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(k.cast("string"), F.lit(int(seed)))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_split(df: DataFrame, key: str, label: str, train_fraction: float, seed: int, ranges: int = 4096) -> DataFrame:
    """Add ``split`` ('train'/'test'): per label value, the lowest ``train_fraction`` of draws train, rounded up.

    Counts per range of draws tell in which range the cut of a label lies; only its rows are then ranked.
    """
    drawn = df.withColumn("_u", uniform_draw(key, seed)).withColumn("_range", F.floor(F.col("_u") * ranges))
    counts = drawn.groupBy(F.col(label).alias("_label"), "_range").agg(F.count("*").alias("_n"))
    every = Window.partitionBy("_label")
    before = F.coalesce(F.sum("_n").over(every.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = counts.withColumn("_wanted", F.ceil(F.sum("_n").over(every) * train_fraction) - before).where("_wanted between 1 and _n")
    inside = drawn.select(F.col(label).alias("_own"), "_u", F.col("_range").alias("_own_range")).join(
        F.broadcast(wanted), F.col("_own").eqNullSafe(F.col("_label")) & (F.col("_own_range") == F.col("_range")))
    rank = F.row_number().over(Window.partitionBy("_label").orderBy("_u"))
    cuts = inside.withColumn("_rank", rank).where("_rank = _wanted").select("_label", F.col("_u").alias("_cut"))
    out = drawn.join(F.broadcast(cuts), drawn[label].eqNullSafe(F.col("_label")), "left")  # one cut for each label value
    return out.withColumn("split", F.when(F.col("_u") <= F.col("_cut"), "train").otherwise("test")).drop("_u", "_range", "_cut", "_label")


def dealt_for_training(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as run at once, fewer if they had under ``TRAINING_ROWS`` rows, more if over ``MOST_TRAINING_ROWS``.

    Boosted trees take a job for every level of every tree, over a thousand in all; with many small partitions these
    spend their time starting tasks, and each task reports to the Spark driver.
    """
    rows, at_once = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min(at_once, 1 + rows // TRAINING_ROWS), -(-rows // MOST_TRAINING_ROWS)))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows: the n smallest draws (key breaks ties); a bounded top-n."""
    return df.withColumn("_u", uniform_draw(key, seed)).orderBy("_u", key).limit(n).drop("_u")


def hash_fold(key: str, seed: int, folds: int) -> Column:
    """Fold id 0..folds-1 from the key and seed."""
    return F.floor(uniform_draw(key, seed) * folds).cast("int")
