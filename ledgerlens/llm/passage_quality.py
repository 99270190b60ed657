"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Each passage is encoded by what its
characters and words look like: shares of kinds of characters, word lengths and
repetition.  Gated attention decides how much each passage counts, and the
weighted passage representation gives the document's score.  Only documents are
labelled; which passages matter is learnt from that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.examples import held_out, labelled_texts
from ledgerlens.llm.words import hashed_words, slices
from ledgerlens.sources.tables import table_path

PASSAGE = 64
#: Labelled documents to learn from, at most.
EXAMPLES = 4096
HIDDEN, EPOCHS, RATE, BATCH = 16, 60, 0.01, 128
#: Kinds of bytes whose shares are counted.
KINDS = np.array([
    [chr(b).islower() and b < 128 for b in range(256)],
    [chr(b).isupper() and b < 128 for b in range(256)],
    [chr(b).isdigit() and b < 128 for b in range(256)],
    [b > 127 for b in range(256)],
    [b in b".,;:" for b in range(256)],
    [b in b"!?" for b in range(256)],
    [b in b"'\"()-" for b in range(256)],
    [b in b"#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)],
    [b == 10 for b in range(256)],
])
FEATURES = len(KINDS) + 5


def passage_features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and where each text's passages begin.  A text without words is one passage of zeros."""
    words = hashed_words(texts)
    counts = np.diff(words.offsets)
    n_passages = np.maximum(1, -(-counts // PASSAGE))
    bounds = np.concatenate([[0], np.cumsum(n_passages)])
    text = np.repeat(np.arange(len(counts)), n_passages)
    number = np.arange(len(text)) - bounds[text]
    first = np.minimum(words.offsets[text] + number * PASSAGE, words.offsets[text + 1])
    last = np.minimum(first + PASSAGE, words.offsets[text + 1])
    full = last > first
    features = np.zeros((len(text), FEATURES), np.float32)
    if full.any():
        first, last = first[full], last[full]
        begin, end = words.begin[first], words.end[last - 1]
        rows = np.zeros((len(first), FEATURES))
        for k, kind in enumerate(KINDS):
            total = np.concatenate([[0], np.cumsum(kind[words.data])])
            rows[:, k] = (total[end] - total[begin]) / (end - begin)
        n = last - first
        passage = np.repeat(np.arange(len(first)), n)
        lengths = (words.end - words.begin).astype(float)
        mean = np.add.reduceat(lengths, first) / n
        rows[:, -5] = np.log(mean)
        rows[:, -4] = np.log1p(np.sqrt(np.maximum(np.add.reduceat(lengths**2, first) / n - mean**2, 0)))
        order = np.lexsort((words.hashes, passage))
        new = np.append(True, (np.diff(words.hashes[order]) != 0) | (np.diff(passage[order]) != 0))
        rows[:, -3] = np.bincount(passage[order], new, len(first)) / n
        same = np.append(False, words.hashes[1:] == words.hashes[:-1])
        same[first] = False
        rows[:, -2] = np.add.reduceat(same.astype(float), first) / n
        rows[:, -1] = np.log(n) / np.log(PASSAGE)
        features[full] = rows
    return features, bounds


@dataclass
class Model:
    """Encoder, gated attention and classifier; every weight is a matrix or vector."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for standardised passages; bag i is ``x[bounds[i]:bounds[i + 1]]``."""
        w, starts, counts = self.weights, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (content * gate) @ w["attention"]
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        attention = power / np.repeat(np.add.reduceat(power, starts), counts)
        bag = np.add.reduceat(h * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["classify"] + w["classify_bias"], -30, 30)))
        return {"h": h, "content": content, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the bags."""
        w, f, counts, starts = self.weights, self.forward(x, bounds), np.diff(bounds), bounds[:-1]
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["classify"], counts, axis=0)
        value = (to_bag * f["h"]).sum(1)
        to_raw = f["attention"] * (value - np.repeat(np.add.reduceat(value * f["attention"], starts), counts))
        to_content = to_raw[:, None] * w["attention"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_raw[:, None] * w["attention"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_h = (to_bag * f["attention"][:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ to_h, "encode_bias": to_h.sum(0), "content": f["h"].T @ to_content, "gate": f["h"].T @ to_gate,
            "attention": (f["content"] * f["gate"]).T @ to_raw, "classify": f["bag"].T @ error, "classify_bias": error.sum(keepdims=True),
        }

    def score(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and which passage has most attention."""
        f = self.forward((features - self.mean) / self.scale, bounds)
        top = [int(f["attention"][a:b].argmax()) for a, b in zip(bounds[:-1], bounds[1:])]
        return f["score"], np.array(top, np.int32)


def train(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Model:
    """Fit by Adam over batches of bags, from a fixed start."""
    random = np.random.default_rng(3)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN), "content": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
        "attention": draw(HIDDEN), "classify": draw(HIDDEN), "classify_bias": np.zeros(1),
    }
    model = Model(features.mean(0), features.std(0) + 1e-3, weights)
    x = (features - model.mean) / model.scale
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    step = 0
    for _ in range(max(EPOCHS, -(-2000 * BATCH // len(labels)))):
        order = random.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            bags, step = order[at : at + BATCH], step + 1
            own = np.concatenate([[0], np.cumsum(np.diff(bounds)[bags])])
            rows = np.concatenate([np.arange(bounds[b], bounds[b + 1]) for b in bags])
            for name, gradient in model.gradients(x[rows], own, labels[bags]).items():
                gradient = gradient + 1e-4 * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient**2
                weights[name] -= RATE * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1) and ``telling_passage``, the number of the passage with most attention, to every document.

    ``labelled`` has the columns id, text and label (1: good), no more than fit on the driver.  The model is fitted to all
    their passages and scores whole texts, very long ones in parts.
    Null and empty texts are one passage without words and get a score like others.
    Without labelled rows every score is 0.5.  The new columns replace columns of their names.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.table({"text": texts}), "text"):
            features, bounds = passage_features(part["text"])
            out += [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())

    rows = labelled.where("label is not null").select("id", "label", encode("text").alias("x")).collect()
    rows.sort(key=lambda row: (str(row.id), row.x))
    sent = None
    if rows:
        passages = [np.frombuffer(row.x, np.float32).reshape(-1, FEATURES) for row in rows]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in passages])])
        sent = docs.sparkSession.sparkContext.broadcast(train(np.concatenate(passages), bounds, np.array([float(row.label) for row in rows])))

    @F.arrow_udf("score double, passage int")
    def score(texts: pa.Array) -> pa.Array:
        scores, passages = [np.zeros(0)], [np.zeros(0, np.int32)]
        for part in slices(pa.table({"text": texts}), "text"):
            own = sent.value.score(*passage_features(part["text"])) if sent else (np.full(len(part), 0.5), np.zeros(len(part), np.int32))
            scores.append(own[0])
            passages.append(own[1])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(np.concatenate(passages))], ["score", "passage"])

    found = docs.select(F.struct("*").alias("document"), score(F.col(f"`{text_column}`")).alias("found"))
    kept = [F.col(f"document.`{name}`") for name in docs.columns if name.lower() not in ("quality", "telling_passage")]
    return found.select(*kept, F.col("found.score").alias("quality"), F.col("found.passage").alias("telling_passage"))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones; a score of 0.3 and more counts as good."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    scored = score_quality(docs, labelled_texts(docs, spark.read.parquet(table_path(root, "labels")), "quality", EXAMPLES))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"), "telling_passage")
