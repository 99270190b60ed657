"""Finding benchmark items in documents by greedy string tiling, even where their parts are reordered.

Documents and items are compared as lower-case words without punctuation.
Runs of five words that both have (found by a rolling hash) are the seeds.
Seeds that follow each other make a match; again and again the longest match
that overlaps no earlier one is marked as a tile.  The share of an item's words
that lie in tiles is its coverage, whatever the order of the tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import hashed_words, sequence_hashes, slices, starts_within
from ledgerlens.sources.tables import table_path

#: Words of the shortest match that counts.
SEED = 5
#: Share of an item's words that has to be in a document.
COVERAGE = 0.6
#: Items are sent to the workers in blocks of so much text at most.
BLOCK_CHARS = 16 << 20
#: Bytes that belong to words: ASCII letters and digits, and all that isn't ASCII.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def tiled_words(in_doc: np.ndarray, in_item: np.ndarray, seed: int = SEED) -> int:
    """Words of an item in tiles, given the places of all seeds in the document and in the item."""
    diagonal = in_doc - in_item
    order = np.lexsort((in_item, diagonal))
    in_doc, in_item, diagonal = in_doc[order], in_item[order], diagonal[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(diagonal) != 0) | (np.diff(in_item) != 1)]))
    lengths = np.diff(np.append(starts, len(in_item))) + seed - 1
    matches = [(-int(n), int(i), int(d)) for n, i, d in zip(lengths, in_item[starts], in_doc[starts])]
    heapq.heapify(matches)
    item_marked: set[int] = set()
    doc_marked: set[int] = set()
    while matches:
        length, item, doc = heapq.heappop(matches)
        free = [k for k in range(-length) if item + k not in item_marked and doc + k not in doc_marked]
        if len(free) == -length:
            item_marked.update(range(item, item - length))
            doc_marked.update(range(doc, doc - length))
            continue
        run = 0  # what earlier tiles leave of the match competes anew
        for at, k in enumerate(free):
            if at + 1 == len(free) or free[at + 1] != k + 1:
                if at + 1 - run >= seed:
                    heapq.heappush(matches, (run - at - 1, item + free[run], doc + free[run]))
                run = at + 1
    return len(item_marked)


def blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[pa.Table]:
    """The items in parts of bounded size."""
    ids, texts, size = [], [], 0
    kind = pa.int64() if isinstance(benchmark.schema[id_column].dataType, T.IntegralType) else pa.string()
    rows = benchmark.select(F.col(id_column).cast("long" if kind == pa.int64() else "string").alias("id"), F.col(text_column).alias("text"))
    for row in rows.where("text is not null").toLocalIterator():
        if size and size + len(row.text) > BLOCK_CHARS:
            yield pa.table({"id": pa.array(ids, kind), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
    yield pa.table({"id": pa.array(ids, kind), "text": pa.array(texts, pa.string())})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Add to each document the benchmark items that it holds.

    New columns, which replace columns of these names: ``items``, the ids of
    items with at least ``coverage`` of their words in tiles (with two items of
    the same text, both); ``item_coverage``, the largest coverage; and
    ``contaminated``, whether there is such an item.  Items of fewer than five
    words have no seeds and match nothing, as do null texts.  An empty table stays empty.
    """
    found = [matcher(docs.sparkSession, block, coverage)(F.col(f"`{text_column}`")) for block in blocks(benchmark, item_id, item_text)]
    every = docs.select("*", F.array(*found).alias("__found"))
    items = F.flatten(F.transform("__found", lambda x: x["items"]))
    largest = F.array_max(F.transform("__found", lambda x: x["coverage"]))
    return every.withColumns({"items": items, "item_coverage": largest}).withColumn("contaminated", F.size("items") > 0).drop("__found")


def matcher(spark: SparkSession, block: pa.Table, coverage: float):
    """A column function that gives the items of one block that a text holds."""
    words = hashed_words(block["text"], lower=True, keep=LETTERS)
    at = np.flatnonzero(starts_within(words.offsets, SEED))
    seeds = sequence_hashes(words.hashes, SEED)[at]
    order = np.argsort(seeds, kind="stable")
    item = words.text_of_word()[at][order]
    sent = spark.sparkContext.broadcast((block["id"].combine_chunks(), np.diff(words.offsets), seeds[order], item, (at[order] - words.offsets[item])))
    kind = "long" if block["id"].type == pa.int64() else "string"

    @F.arrow_udf(f"items array<{kind}>, coverage double")
    def match(texts: pa.Array) -> pa.Array:
        ids, item_words, seeds, items, places = sent.value
        best, held = [], []
        for part in slices(pa.table({"text": texts}), "text"):
            found = [[] for _ in range(len(part))]
            largest = np.zeros(len(part))
            if len(seeds):
                for doc, item, in_doc, in_item, covered in shared_seeds(part["text"], seeds, items, places):
                    if covered < item_words[item] * min(coverage, largest[doc]):
                        continue  # neither enough nor more than another item's coverage
                    share = tiled_words(in_doc, in_item) / item_words[item]
                    largest[doc] = max(largest[doc], share)
                    if share >= coverage:
                        found[doc].append(item)
            best.append(largest)
            held += found
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, held)]), pa.int32()), ids.take(pa.array([i for x in held for i in x], pa.int64())))
        return pa.StructArray.from_arrays([lists, pa.array(np.concatenate([np.zeros(0), *best]))], ["items", "coverage"])

    return match


def shared_seeds(texts: pa.ChunkedArray, seeds: np.ndarray, items: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """Document, item, the places of their common seeds, and how many of the item's words these cover; tiles can't cover more."""
    words = hashed_words(texts, lower=True, keep=LETTERS)
    at = np.flatnonzero(starts_within(words.offsets, SEED))
    own = sequence_hashes(words.hashes, SEED)[at]
    left = np.searchsorted(seeds, own)
    hit = seeds[np.minimum(left, len(seeds) - 1)] == own
    at, left, counts = at[hit], left[hit], np.searchsorted(seeds, own[hit], "right") - left[hit]
    doc_of = np.searchsorted(words.offsets, at, "right") - 1
    for a, b in zip(*(np.searchsorted(doc_of, np.unique(doc_of), side) for side in ("left", "right"))):
        entry = np.repeat(left[a:b] - np.concatenate([[0], np.cumsum(counts[a:b])[:-1]]), counts[a:b]) + np.arange(counts[a:b].sum())
        item, in_item, in_doc = items[entry], places[entry], np.repeat(at[a:b], counts[a:b])
        order = np.lexsort((in_item, item))
        item, in_item, in_doc = item[order], in_item[order], in_doc[order]
        ends = np.append(np.flatnonzero(np.diff(item)) + 1, len(item))
        for first, last in zip(np.concatenate([[0], ends[:-1]]), ends):
            yield int(doc_of[a]), int(item[first]), in_doc[first:last], in_item[first:last], int(np.minimum(np.diff(in_item[first:last]), SEED).sum()) + SEED


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: whether it holds a benchmark item, which ones, and the largest coverage."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "contaminated", "items", "item_coverage")
