"""Counting and matching hashes over a whole corpus in packed rows.

Documents are dealt into *chunks* by a hash of their content.  A chunk sends
each of its distinct hashes once, so a passage that a third of all documents
share costs each chunk one entry.  Hashes are dealt into *buckets* by their
value; one row carries all hashes that a chunk sends to a bucket, as bytes.
Each bucket answers every chunk about the hashes that this chunk sent.  Chunks
and buckets are as many as the shuffle has partitions (twice for chunks), so
each stays as small as one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_chunk(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns chunk, id (null ids come last), text and rest, a struct of all columns as they were but the text."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name != text_column]
    chunk: Column = F.pmod(F.xxhash64(id_column, text_column), F.lit(2 * partitions(docs))).cast("int")
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    return docs.select(chunk.alias("chunk"), order.alias("id"), F.col(text_column).alias("text"), F.struct(*rest).alias("rest"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of the hash, so sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low 32 bits: enough where a rare false match does no harm, and half the bytes to send."""
    return (bucket_of(hashes, buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def deal(chunk: int, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each bucket with the bytes of its part of every column; ``bucket`` is sorted."""
    found, start = np.unique(bucket, return_index=True)
    ends = np.append(start[1:], len(bucket))
    packed = {name: pa.array([values[a:b].tobytes() for a, b in zip(start, ends)], pa.binary()) for name, values in columns.items()}
    return pa.table({"chunk": pa.array(np.full(len(found), chunk), pa.int32()), "bucket": pa.array(found.astype(np.int32)), **packed})


def received(table: pa.Table, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and where each row's part begins and ends."""
    parts = [np.frombuffer(value, dtype) for value in table[column].to_pylist()]
    return np.concatenate([np.zeros(0, dtype), *parts]), np.cumsum([0, *map(len, parts)])


def answers(table: pa.Table, bounds: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each row's chunk, those of its values that are wanted."""
    for chunk, a, b in zip(table["chunk"].to_pylist(), bounds[:-1], bounds[1:]):
        yield chunk, values[a:b][wanted[a:b]]
