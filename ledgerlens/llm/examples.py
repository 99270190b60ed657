"""A bounded sample of labelled documents to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document belongs to the fifth that nothing is learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = 8192, text_bytes: int = 64 << 20) -> DataFrame:
    """Columns id, text and label of at most ``rows`` labelled documents that are not held out, with at most ``text_bytes`` of text.

    They are chosen by a hash of their ids among the labels alone, so the texts of other documents
    are read but never moved.  Each text is taken whole.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    sizes = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", F.octet_length("text").alias("size"), F.xxhash64("doc_id").alias("draw")).collect()
    sizes.sort(key=lambda row: (row.draw, row.doc_id, row.label))
    fits = np.cumsum([row.size or 0 for row in sizes]) <= text_bytes
    kept = sorted({(row.doc_id, row.label) for row, fit in zip(sizes, fits) if fit})
    kept = docs.sparkSession.createDataFrame(kept, known.schema)
    return docs.join(F.broadcast(kept), "doc_id").select(F.col("doc_id").alias("id"), "text", "label")
