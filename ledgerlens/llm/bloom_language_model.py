"""Scoring texts by a word-pair language model in a log-frequency Bloom filter.

Word pairs are counted over all training texts.  A pair seen c times is entered
into the filter once for each power of two up to c, so asking for level after
level until one is missing gives c's order of magnitude.  The filter is as large as
its entries need, so it holds every pair of any corpus; it is sent to the workers in
blocks of bounded size, which they read one after another.  Counts of single words stay exact: each part of the corpus
asks for those of its own words.

The probability of a word after another is its pair's count, smoothed by the word's
own probability, which is discounted to leave room for unknown words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.exchange import bucket_of, deal, partitions, received, short_keys
from ledgerlens.llm.words import STEP, hashed_words, mix, slices
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import table_path

#: Size of the filter's blocks, and positions that each entry sets.
FILTER_BITS, POSITIONS = 1 << 28, 8
#: Weight of a word's own probability against the counts of its pairs.
SMOOTHING = 1000.0
#: Hash of the token at the end of a text, which also comes before its first word.
END = np.uint64(0x6A09E667F3BCC909)
#: Tokens that a task counts before it sends them on.
HELD_TOKENS = 4_000_000


def tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and ends, those of each token's predecessor, and where each text begins."""
    words = hashed_words(texts, lower=True)
    found = np.insert(words.hashes, words.offsets[1:], END)
    return found, np.append(END, found)[:-1], words.offsets + np.arange(len(words.offsets))


def pair_hashes(before: np.ndarray, found: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(STEP) + found)


def positions(keys: np.ndarray, level: int, number: int, bits: int | np.ndarray) -> np.ndarray:
    """Place, in its bucket's part of the filter, of one of an entry's bits."""
    spread = mix(keys + np.uint64((level * STEP) % 2**64))
    return ((spread & np.uint64(0xFFFFFFFF)) + np.uint64(number) * ((spread >> np.uint64(32)) | np.uint64(1))) % np.asarray(bits, np.uint64)


def filter_part(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of all pairs (level k: seen 2**k times), so large that half of its bits are set at most."""
    highest = np.frexp(counts.astype(float))[1] - 1
    bits = 8 * int(np.ceil((highest + 1).sum() * POSITIONS / np.log(2) / 8))
    part = np.zeros(bits, bool)
    for level in range(int(highest.max(initial=-1)) + 1):
        for number in range(POSITIONS):
            part[positions(keys[highest >= level], level, number, bits)] = True
    return np.packbits(part, bitorder="little").tobytes()


def held_counts(keys: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Counts by repeated probes, rounded down to a power of two; 0 for pairs that the block doesn't hold.

    ``sizes`` has the bytes of each bucket in the block's ``data``, 0 for those of other blocks.
    """
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    counts = np.zeros(len(keys))
    level, left = 0, np.flatnonzero(sizes[bucket])
    while len(left):
        for number in range(POSITIONS):
            place = positions(keys[left], level, number, 8 * sizes[bucket[left]]).astype(np.int64)
            left = left[(data[starts[bucket[left]] + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 == 1]
        counts[left] = 2.0**level
        level += 1
    return counts


def sent_filter(parts: DataFrame, sizes: np.ndarray) -> list[Broadcast]:
    """The filter's parts (columns bucket, part) in blocks of whole buckets; only one at a time is in the driver's memory."""
    block = np.cumsum(sizes) // (FILTER_BITS // 8)
    sent = []
    for number in np.unique(block[sizes > 0]):
        own = np.flatnonzero(block == number)
        rows = parts.where(F.col("bucket").between(int(own[0]), int(own[-1]))).select("bucket", "part").collect()
        data = np.frombuffer(b"".join(row.part for row in sorted(rows)), np.uint8)
        sent.append(parts.sparkSession.sparkContext.broadcast((np.where(block == number, sizes, 0), data)))
    return sent


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the texts for which ``learn`` holds.

    Returns a row for each document: id, ``learnt`` (null conditions count as false),
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with one added to each count) and
    ``score``.  Null texts are empty.  Without training texts every token is the one
    unknown word, with probability 1.
    """
    buckets = partitions(docs)
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, held = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found, before, _ = tokens(part["text"])
                words.append(found)
                pairs.append(short_keys(pair_hashes(before, found), buckets))
                held += len(found)
                if held >= HELD_TOKENS:
                    yield from sent(words, pairs)
                    words, pairs, held = [], [], 0
        yield from sent(words, pairs)

    def sent(words: list[np.ndarray], pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_counts=True)
        yield from deal(0, bucket_of(keys, buckets), {"keys": keys, "counts": counts.astype(np.uint32)}).to_batches()
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *pairs]), return_counts=True)
        yield from deal(1, keys >> np.uint64(32), {"keys": keys.astype(np.uint32), "counts": counts.astype(np.uint32)}).to_batches()

    def summed(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(received(table, "keys", kind)[0], return_inverse=True)
        return keys, np.bincount(at, received(table, "counts", np.uint32)[0], len(keys)).astype(np.int64)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        _, counts = summed(table.filter(pa.compute.equal(table["chunk"], 0)), np.uint64)
        keys, pair_counts = summed(table.filter(pa.compute.equal(table["chunk"], 1)), np.uint32)
        bucket = key[0].as_py()
        part = filter_part((np.uint64(bucket) << np.uint64(32)) | keys.astype(np.uint64), pair_counts)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "total": [int(counts.sum())], "distinct": [len(counts)], "once": [int((counts == 1).sum())], "twice": [int((counts == 2).sum())], "size": [len(part)], "part": pa.array([part], pa.binary())})

    counted = rows.where("learnt").select("text").mapInArrow(count, "chunk int, bucket int, keys binary, counts binary")
    parts = counted.groupBy("bucket").applyInArrow(build, "bucket int, total long, distinct long, once long, twice long, size long, part binary").checkpoint()
    sums, sizes = parts.drop("part").collect(), np.zeros(buckets, np.int64)
    for row in sums:
        sizes[row.bucket] = row.size
    total, distinct, once, twice = (sum(row[name] for row in sums) for name in ("total", "distinct", "once", "twice"))
    discount = max(0.05, once / max(1, once + 2 * twice))
    unknown = discount * distinct / total if total else 1.0
    blocks = sent_filter(parts, sizes)

    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(2 * buckets)).cast("int"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """All distinct tokens of a chunk, with their counts in its training texts."""
        words, learnt = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for part in slices(table, "text"):
            found, _, offsets = tokens(part["text"])
            words.append(found)
            learnt.append(np.repeat(part["learnt"].to_numpy(), np.diff(offsets)))
        keys, at = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(at, np.concatenate(learnt), len(keys)).astype(np.uint32)
        return deal(key[0].as_py(), bucket_of(keys, buckets), {"keys": keys, "counts": counts})

    def answer(table: pa.Table) -> pa.Table:
        keys, bounds = received(table, "keys", np.uint64)
        distinct, at = np.unique(keys, return_inverse=True)
        counts = np.bincount(at, received(table, "counts", np.uint32)[0], len(distinct)).astype(np.int64)[at]
        return table.drop(["bucket", "counts"]).append_column("counts", pa.array([counts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()))

    def score(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        words, _ = received(known, "keys", np.uint64)
        order = np.argsort(words)
        words, counts = words[order], received(known, "counts", np.int64)[0][order]
        read = [(part, *tokens(part["text"])) for part in slices(table, "text")]
        keys = np.concatenate([np.zeros(0, np.uint64), *(short_keys(pair_hashes(before, found), buckets) for _, found, before, _ in read)])
        held = np.zeros(len(keys))
        for block in blocks:
            held += held_counts(keys, *block.load_from_path(block._path))  # ``value`` would keep all blocks in memory
        out = []
        for part, found, before, offsets in read:
            own, held = held[: len(found)], held[len(found) :]
            seen, seen_before = counts[np.searchsorted(words, found)], counts[np.searchsorted(words, np.append(END, found))[:-1]]
            alone = np.where(seen > 0, (seen - discount) / max(1, total), unknown)
            pairs = np.where(seen_before > 0, own, 0)
            pairs = np.minimum(pairs, np.minimum(seen, seen_before))  # no pair is more frequent than its words
            after = np.log10((pairs + SMOOTHING * alone) / (seen_before + SMOOTHING))
            base = np.log10((seen + 1) / (total + distinct + 1))
            starts = offsets[:-1]
            out.append(pa.table({
                "id": part["id"], "learnt": part["learnt"], "n_tokens": np.diff(offsets), "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), total), "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(after, starts),
            }))
        return pa.concat_tables(out)

    answers = chunked.groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, keys binary, counts binary").groupBy("bucket").applyInArrow(answer, "chunk int, keys binary, counts binary")
    long, double = T.LongType(), T.DoubleType()
    kinds = {"id": rows.schema["id"].dataType, "learnt": T.BooleanType(), "n_tokens": long, "n_known": long, "train_tokens": long, "base_score": double, "score": double}
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, T.StructType([T.StructField(*field) for field in kinds.items()]))
    return scored.withColumnRenamed("id", id_column)


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, ~held_out).select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
