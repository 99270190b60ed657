"""Merkle trees over the sections, paragraphs and phrases of documents.

A section begins at each blank line, a paragraph is a line, and a phrase begins at
words with certain hashes, every eighth on average, so an edit moves no phrase but its own.

A fingerprint is the tree as text: its root, then the hashes of all phrases, eight characters each.  A point ends a
paragraph and a slash a section.  Equal roots mean equal texts, branches that differ lead to an
edit, and phrases in common tell how alike two texts are, all without the texts themselves.
"""

from __future__ import annotations

from base64 import urlsafe_b64encode
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exchange import partitions
from ledgerlens.llm.words import hashed_words, slices, span_hashes, text_bytes
from ledgerlens.sources.tables import table_path

#: One word in so many begins a phrase.
PHRASE_WORDS = 8
#: A phrase without such a word ends after so many.
MOST_WORDS = 64
#: Characters of a phrase's hash: 48 bits.
WIDTH = 8
NEW_LINE = 10


def phrase_starts(texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Where phrases begin in the bytes of all texts; phrases join to the texts without a gap."""
    words = hashed_words(texts)
    lines = np.flatnonzero(words.data == NEW_LINE) + 1
    heads = np.unique(np.concatenate([offsets[:-1], lines]))
    line = np.searchsorted(heads, words.begin, "right")
    first = np.diff(line, prepend=0) != 0
    chosen = words.hashes % np.uint64(PHRASE_WORDS) == 0
    at = np.arange(len(line))
    since = at - np.maximum.accumulate(np.where(first | chosen, at, 0))
    starts = np.concatenate([heads, words.begin[chosen | ((since > 0) & (since % MOST_WORDS == 0))]])
    return np.unique(starts[starts < len(words.data)])


def fingerprints(texts: pa.Array) -> list[str]:
    """The tree of each text; null texts are empty."""
    data, offsets = text_bytes(texts)
    starts = phrase_starts(texts, offsets)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    hashes = np.frombuffer(urlsafe_b64encode(span_hashes(data, starts, ends).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()), np.uint8)
    line_ends = data[ends - 1] == NEW_LINE
    blank_next = np.append(data, 0)[ends] == NEW_LINE
    blank_next &= ~np.isin(ends, offsets)
    marks = np.where(blank_next, ord("/"), ord("."))
    written = np.column_stack([hashes.reshape(-1, WIDTH), marks]).astype(np.uint8)
    kept = np.ones(written.shape, bool)
    kept[:, WIDTH] = line_ends
    branches = written[kept].tobytes().decode()
    places = np.append(0, np.cumsum(WIDTH + line_ends))[np.searchsorted(starts, offsets)].tolist()
    return [f"{root(branches[a:b])}:{branches[a:b]}" for a, b in zip(places, places[1:])]


def root(branches: str) -> str:
    """Hash of a text's sections, each the hash of its paragraphs, each the hash of its phrases."""
    digest = lambda part: blake2b(part, digest_size=16).digest()
    return digest(b"".join(digest(b"".join(digest(paragraph.encode()) for paragraph in section.split("."))) for section in branches.split("/"))).hex()


def merkle_tree(text: str) -> str:
    """The fingerprint of one text."""
    return fingerprints(pa.array([text], pa.string()))[0]


def phrases(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of a text and how often it has each."""
    plain = fingerprint.partition(":")[2].encode().translate(None, b"./")
    return np.unique(np.frombuffer(plain, np.uint64), return_counts=True)


def likeness(a: str, b: str) -> float:
    """Share of both texts' phrases that both have, from their fingerprints; 1 for equal texts."""
    if a == b:
        return 1.0
    (first, n), (second, m) = phrases(a), phrases(b)
    _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(n[i], m[j]).sum() / (n.sum() + m.sum()))


def first_difference(a: str, b: str) -> list[int]:
    """Which section, paragraph and phrase is the first to differ, from fingerprints; empty for equal texts."""
    place: list[int] = []
    a, b = a.partition(":")[2], b.partition(":")[2]
    for mark in "/.":
        if a == b:
            return place
        at, a, b = next((at, x, y) for at, (x, y) in enumerate(zip_longest(a.split(mark), b.split(mark))) if x != y)
        place.append(at)
        if a is None or b is None:
            return place
    return [*place, next(at for at in range(max(len(a), len(b)) // WIDTH + 1) if a[at * WIDTH : (at + 1) * WIDTH] != b[at * WIDTH : (at + 1) * WIDTH])]


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the following one's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document, an edited text of it, and compare it with that and with the next document.

    The next document has the next larger id, and after the last comes the first;
    null ids come last, and equal ids go by a hash of the text.  Null texts are
    empty; two empty texts are equal.  Very long texts are taken one at a time.  An empty table stays empty.  Returns a row for each document: id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, and
    ``first_edit``, the section, paragraph and phrase where the edit begins.
    """
    stretches = partitions(docs)
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), text.alias("text"))
    rows = rows.select("id", F.coalesce("id", F.lit(2**63 - 1)).alias("order"), F.xxhash64("text").alias("tie"), "text")
    bounds = np.array(rows.select(F.percentile_approx("order", [k / stretches for k in range(1, stretches)], 20 * stretches)).first()[0] or [], np.int64)
    bounds = np.unique(bounds)

    @F.arrow_udf("int")
    def stretch_of(order: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, order.to_numpy()).astype(np.int32))

    rows = rows.withColumn("stretch", stretch_of("order"))
    # The first document of each stretch is also the end of the stretch before it.
    heads = sorted(rows.groupBy("stretch").agg(F.min(F.struct("order", "tie")).alias("head")).collect())
    ends = [(head.order, head.tie, heads[at - 1].stretch) for at, (_, head) in enumerate(heads)]
    ends = docs.sparkSession.createDataFrame(ends, "order long, tie long, stretch int")
    copies = rows.drop("stretch").join(F.broadcast(ends), ["order", "tie"]).select("id", "order", "tie", "text", "stretch", F.lit(True).alias("copy"))
    dealt = rows.withColumn("copy", F.lit(False)).union(copies)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document that waits for its next one
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                rows = list(zip(*(part[name].to_pylist() for name in ("id", "text", "copy")), fingerprints(part["text"])))
                pairs = [(one, following) for one, following in zip([last, *rows], rows) if one and not one[2]]
                edited = [edited_text(one[1], following[1]) for one, following in pairs]
                for ((doc_id, text, _, tree), following), new_text, new_tree in zip(pairs, edited, fingerprints(pa.array(edited, pa.string()))):
                    values = (doc_id, len(text), sha256(new_text.encode()).hexdigest(), tree, new_tree, likeness(tree, new_tree), likeness(tree, following[3]), first_difference(tree, new_tree))
                    out.append(dict(zip(arrow.names, values)))
                last = rows[-1]
                yield pa.RecordBatch.from_pylist(out, schema=arrow)

    texts, numbers = ("edited_sha256", "fingerprint", "edited_fingerprint"), ("near_edited", "near_next")
    arrow = pa.schema([(id_column, pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in texts), *((n, pa.float64()) for n in numbers), ("first_edit", pa.list_(pa.int32()))])
    schema = f"`{id_column}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, first_edit array<int>"
    return dealt.repartitionById(stretches, F.col("stretch")).sortWithinPartitions("copy", "order", "tie").mapInArrow(compare, schema)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited texts, and how alike they are."""
    return compare_edits(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
