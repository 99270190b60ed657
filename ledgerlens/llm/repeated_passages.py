"""Removing passages that an earlier document already has, by difference-cover anchors.

Any two equal passages of 13 words share an *anchor*: seven words that begin,
in both documents, at a position which is 0, 1 or 3 modulo 7.  (For every pair
of positions one shift below 7 brings both onto such places.)  So three of seven
positions are hashed, and only around anchors that occur more than once are
whole windows compared.

1. Every chunk sends its anchors; the answer names those that occur again.
2. Windows around these anchors are sent with the smallest document id that has
   them; the answer names those that a smaller id elsewhere has.
3. Each document loses the words that such windows cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.exchange import answers, bucket_of, deal, partitions, received, short_keys, with_chunk
from ledgerlens.llm.words import Words, hashed_words, sequence_hashes, slices, starts_within
from ledgerlens.sources.tables import table_path

#: For any i and j some d < PERIOD has (i + d) and (j + d) modulo PERIOD in COVER.
PERIOD, COVER = 7, (0, 1, 3)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller id.

    Returns the columns of ``docs`` with the shortened text, and ``n_words`` and
    ``n_removed`` (which replace columns of these names).  White space between
    kept words stays as it was.  Windows are judged on the input.  A null text
    has no words and stays null; a null id counts as larger than all others; rows
    with the same id do not shorten each other; an empty table gives an empty one.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    buckets = partitions(docs)
    chunked = with_chunk(docs, id_column, text_column)
    rest = chunked.schema["rest"].dataType

    def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the anchors and their keys."""
        length = window - PERIOD + 1
        hashes, within = sequence_hashes(words.hashes, length), starts_within(words.offsets, length)
        place = (np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets)))[: len(hashes)] % PERIOD
        at = np.flatnonzero(within & np.isin(place, COVER))
        return at, short_keys(hashes[at], buckets)

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64), *(anchors(hashed_words(part["text"]))[1] for part in slices(table, "text"))])
        keys, counts = np.unique(keys, return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))  # twice: it occurs again in this chunk
        return deal(key[0].as_py(), keys >> np.uint64(32), {"keys": keys.astype(np.uint32)})

    def find_shared_anchors(key: tuple, table: pa.Table) -> pa.Table:
        keys, bounds = received(table, "keys", np.uint32)
        distinct, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        found = [(chunk, np.unique(own).tobytes()) for chunk, own in answers(table, bounds, (counts > 1)[at], keys) if len(own)]
        return pa.table({"chunk": pa.array([c for c, _ in found], pa.int32()), "bucket": pa.array([key[0].as_py()] * len(found), pa.int32()), "keys": pa.array([k for _, k in found], pa.binary())})

    def windows(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words, the start and the hash of every window, and the id of its document."""
        words = hashed_words(table["text"])
        at = np.flatnonzero(starts_within(words.offsets, window))
        ids = table["id"].to_numpy()[words.text_of_word()[at]]
        return words, at, sequence_hashes(words.hashes, window)[at], ids

    def first_owner(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, the smallest id that has each, and the place of each input among them."""
        distinct, at = np.unique(hashes, return_inverse=True)
        owner = np.full(len(distinct), 2**63 - 1)
        np.minimum.at(owner, at, ids)
        return distinct, owner, at

    def send_windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *((np.uint64(b) << np.uint64(32)) | np.frombuffer(k, np.uint32) for b, k in zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist()))]))
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(table, "text") if len(known) else ():
            words, at, own_hashes, own_ids = windows(part)
            places, keys = anchors(words)
            total = np.zeros(len(words.hashes) + PERIOD + 1, np.int64)
            total[places[known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys] + 1] = 1
            np.cumsum(total, out=total)
            near = total[at + PERIOD] > total[at]
            hashes.append(own_hashes[near])
            ids.append(own_ids[near])
        distinct, owner, _ = first_owner(np.concatenate(hashes), np.concatenate(ids))
        return deal(key[0].as_py(), bucket_of(distinct, buckets), {"hashes": distinct, "ids": owner})

    def find_earlier_windows(key: tuple, table: pa.Table) -> pa.Table:
        hashes, bounds = received(table, "hashes", np.uint64)
        ids, _ = received(table, "ids", np.int64)
        _, owner, at = first_owner(hashes, ids)
        found = [(chunk, own.tobytes()) for chunk, own in answers(table, bounds, owner[at] < ids, hashes) if len(own)]
        return pa.table({"chunk": pa.array([c for c, _ in found], pa.int32()), "hashes": pa.array([h for _, h in found], pa.binary())})

    def shorten(key: tuple, table: pa.Table, earlier: pa.Table) -> pa.Table:
        elsewhere = np.sort(received(earlier, "hashes", np.uint64)[0])
        parts = list(slices(table, "text"))
        found = [windows(part)[1:] for part in parts]
        _, owner, place = first_owner(np.concatenate([h for _, h, _ in found]), np.concatenate([i for _, _, i in found]))
        out, done = [], 0
        for part, (at, hashes, ids) in zip(parts, found):
            repeated = owner[place[done : done + len(at)]] < ids
            done += len(at)
            if len(elsewhere):
                repeated |= elsewhere[np.minimum(np.searchsorted(elsewhere, hashes), len(elsewhere) - 1)] == hashes
            out.append(cut(part, at[repeated]))
        return pa.concat_tables(out)

    def cut(table: pa.Table, at: np.ndarray) -> pa.Table:
        """Cut the windows that begin at these words out of the texts."""
        words = hashed_words(table["text"])
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        removed = np.cumsum(change)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(removed)])
        lengths = np.array([len(x) if x else 0 for x in table["text"].cast(pa.large_binary()).to_pylist()], np.int64)
        text_end = np.cumsum(lengths)
        following = np.append(words.begin[1:], len(words.data))  # up to the next word, or the end of the text
        following = np.minimum(following, text_end[words.text_of_word()])
        change = np.zeros(len(words.data) + 1, np.int8)
        np.add.at(change, words.begin[removed], 1)
        np.add.at(change, following[removed], -1)
        kept = np.cumsum(change[:-1], dtype=np.int8) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], text_end])]
        nulls = table["text"].combine_chunks().is_valid() if table["text"].null_count else None
        text = pa.LargeStringArray.from_buffers(table.num_rows, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data[kept].tobytes()))
        if nulls is not None:
            text = pa.compute.if_else(nulls, text, None)
        return pa.table({"rest": table["rest"], "text": text.cast(pa.string()), "n_words": np.diff(words.offsets), "n_removed": np.diff(before[words.offsets])})

    shared = (
        chunked.groupBy("chunk").applyInArrow(send_anchors, "chunk int, bucket int, keys binary")
        .groupBy("bucket").applyInArrow(find_shared_anchors, "chunk int, bucket int, keys binary")
    )
    earlier = (
        chunked.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(send_windows, "chunk int, bucket int, hashes binary, ids binary")
        .groupBy("bucket").applyInArrow(find_earlier_windows, "chunk int, hashes binary")
    )
    schema = T.StructType([T.StructField("rest", rest), T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    shortened = chunked.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(shorten, schema)
    names = {name: F.col("text") if name == text_column else F.col(f"rest.`{name}`") for name in docs.columns if name not in ("n_words", "n_removed")}
    return shortened.select(*(column.alias(name) for name, column in names.items()), "n_words", "n_removed")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 13 words that a smaller doc_id has: word counts and a digest of the kept words."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
