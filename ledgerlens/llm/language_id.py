"""Language of texts by a convolutional network over their bytes.

A text is cut into windows of 128 bytes.  Filters that see two, three and four
bytes at a time slide over each window, the highest response of each filter is
kept, and a softmax turns these into a probability for each language.  The
windows of a text vote by their letters, so a text of any length is read whole.
The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import slices, text_bytes
from ledgerlens.sources.tables import table_path

WINDOW = 128
#: Bytes that a filter sees, and filters of each such width.
WIDTHS, FILTERS = (2, 3, 4), 16
REACH = max(WIDTHS) - 1
#: Texts to learn from: of each language, of all together, and their bytes, at most.  They are taken whole, in the order of their hashes.
PER_LANGUAGE, EXAMPLES, EXAMPLE_BYTES = 800, 8000, 24 << 20
BATCH, STEPS, RATE = 128, 1500, 0.003
#: Windows that are scored at once, few enough for a processor's cache.
BLOCK = 64
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
UNKNOWN = "und"


def windows(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each padded with at least REACH zeros to whole windows, and each text's first window."""
    data, offsets = text_bytes(texts)
    first = np.concatenate([[0], np.cumsum(-(-(np.diff(offsets) + REACH) // WINDOW))])
    padded = np.zeros(first[-1] * WINDOW + REACH, np.uint8)
    for at, begin, end in zip((first * WINDOW).tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        padded[at : at + end - begin] = data[begin:end]
    return padded, first


def softmax(values: np.ndarray) -> np.ndarray:
    power = np.exp(values - values.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


@dataclass
class Network:
    """``filters[w][k, b]`` is what byte b at place k of a window of width w adds to each filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @cached_property
    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses by pairs of bytes: of every filter to its first two bytes, and to the next two."""
        tables = np.zeros((2, 256, 256, FILTERS * len(WIDTHS)), np.float32)
        for n, filters in enumerate(self.filters.values()):
            for k, values in enumerate(filters):
                tables[k // 2, :, :, n * FILTERS : (n + 1) * FILTERS] += values if k % 2 else values[:, None]
        return tuple(tables.reshape(2, 65536, -1))

    def probabilities(self, padded: np.ndarray) -> np.ndarray:
        """Of each language, for each window."""
        start, rest = self.pair_tables
        pairs = padded[:-1].astype(np.intp) << 8 | padded[1:]
        count = len(padded) // WINDOW
        highest = np.empty((count, start.shape[1]), np.float32)
        for at in range(0, count, BLOCK):
            a, b = at * WINDOW, min(at + BLOCK, count) * WINDOW
            response = start.take(pairs[a:b].reshape(-1, WINDOW).T, axis=0)
            response += rest.take(pairs[a + 2 : b + 2].reshape(-1, WINDOW).T, axis=0)
            response.max(axis=0, out=highest[at : at + BLOCK])
        return softmax(np.maximum(highest + self.bias, 0) @ self.dense + self.dense_bias)

    def predict(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's likeliest language, and its probability."""
        padded, first = windows(texts)
        weight = LETTERS[padded[: first[-1] * WINDOW]].reshape(-1, WINDOW).sum(axis=1) + 1e-6
        votes = np.add.reduceat(self.probabilities(padded) * weight[:, None], first[:-1]) / np.add.reduceat(weight, first[:-1])[:, None]
        return votes.argmax(axis=1), votes.max(axis=1)


def train(texts: list[str], labels: list[str]) -> Network:
    """Fit by Adam over batches of windows that have letters, from a fixed start."""
    random = np.random.default_rng(5)
    languages = sorted(set(labels))
    network = Network(
        languages, {w: random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}, np.zeros(FILTERS * len(WIDTHS), np.float32),
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    padded, first = windows(pa.array(texts, pa.large_string()))
    cut = np.lib.stride_tricks.sliding_window_view(padded, WINDOW + REACH)[::WINDOW]
    target = np.repeat(np.searchsorted(languages, labels), np.diff(first))
    lettered = np.flatnonzero(LETTERS[cut[:, :WINDOW]].any(axis=1))
    weights = [*network.filters.values(), network.bias, network.dense, network.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    column = np.arange(FILTERS)
    for step in range(1, STEPS + 1 if len(lettered) else 1):
        rows = random.choice(lettered, BATCH)
        own = cut[rows].astype(np.intp)
        places, highest = [], []
        for filters in network.filters.values():
            response = filters[0][own[:, :WINDOW]]
            for k in range(1, len(filters)):
                response += filters[k][own[:, k : WINDOW + k]]
            places.append(response.argmax(axis=1))
            highest.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        pooled = np.hstack(highest) + network.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ network.dense + network.dense_bias)
        error[np.arange(BATCH), target[rows]] -= 1
        error /= BATCH
        to_pooled = (error @ network.dense.T) * (pooled > 0)
        gradients = []
        for n, filters in enumerate(network.filters.values()):  # only the place of the highest response learns
            share = to_pooled[:, n * FILTERS : (n + 1) * FILTERS]
            seen = [np.take_along_axis(own, places[n] + k, axis=1) * FILTERS + column for k in range(len(filters))]
            gradients.append(np.array([np.bincount(s.ravel(), share.ravel(), 256 * FILTERS).reshape(256, FILTERS) for s in seen]))
        gradients += [to_pooled.sum(0), active.T @ error, error.sum(0)]
        for weight, gradient, (mean, square) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weight -= RATE * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def learning_sample(labelled: DataFrame) -> list:
    """Texts and labels (columns text, label) to learn from: distinct ones, as many of each label as the bounds allow."""
    hashed = labelled.where("text is not null and label is not null").select("label", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = hashed.groupBy("label", "hash").agg(F.max("bytes").alias("bytes")).withColumn("rank", rank).where(F.col("rank") <= PER_LANGUAGE)
    chosen = chosen.orderBy("rank", "label").limit(EXAMPLES).collect()
    fits = np.cumsum([row.bytes for row in chosen]) <= EXAMPLE_BYTES
    wanted = [(row.label, row.hash) for row, fit in zip(chosen, fits) if fit]
    wanted = labelled.sparkSession.createDataFrame(wanted, "label string, hash long")
    texts = labelled.withColumn("hash", F.xxhash64("text")).join(F.broadcast(wanted), ["label", "hash"]).groupBy("label", "hash").agg(F.first("text").alias("text"))
    return sorted(texts.collect(), key=lambda row: (row.hash, row.label))


def identify_language(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``language`` and ``language_score`` (0 to 1) to every document.

    ``labelled`` has the columns text and label; rows where one is null teach nothing.
    Null texts and texts without a letter are ``und`` with a score of 0, and so is every
    text if there is nothing to learn from.  Very long texts are read whole, in parts.
    The new columns replace columns of their names.
    """
    examples = learning_sample(labelled)
    sent = docs.sparkSession.sparkContext.broadcast(train([row.text for row in examples], [row.label for row in examples]) if examples else None)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        network = sent.value
        if not network:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["language", "score"])
        found = [network.predict(part["text"]) for part in slices(pa.table({"text": texts}), "text")]
        best = np.concatenate([np.zeros(0, int), *(f[0] for f in found)])
        score = np.concatenate([np.zeros(0), *(f[1] for f in found)])
        return pa.StructArray.from_arrays([pa.array(network.languages).take(pa.array(best)), pa.array(score.clip(0, 1).astype(float))], ["language", "score"])

    text = F.col(f"`{text_column}`")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.struct("*").alias("document"), predict(text).alias("found"), lettered.alias("lettered"))
    kept = [F.col(f"document.`{name}`") for name in docs.columns if name.lower() not in ("language", "language_score")]
    return found.select(
        *kept, F.when(F.col("lettered"), F.col("found.language")).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("language_score"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out).select("text", F.col("lang").alias("label")))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
