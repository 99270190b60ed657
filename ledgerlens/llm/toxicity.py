"""Toxicity of texts from their nearest labelled examples by TF-IDF cosine.

Terms are all lower-case words that are tied to toxic examples; the ordinary words of a text say what it is about, not
whether it is toxic.  An inverted index holds the examples' weights by term, and the highest weight of each term in
every block of examples.  A text looks at the block with the highest possible cosine first and stops when no other
block can hold a nearer example, so the neighbours are exact.  They vote with their cosines, and a
logistic curve fitted to the examples' own votes turns the vote into a score.  A text that
equals examples word for word goes by their labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.examples import held_out, labelled_texts
from ledgerlens.llm.words import STEP, hashed_words, mix, slices
from ledgerlens.sources.tables import table_path

BLOCK, NEIGHBOURS = 64, 25
#: Chi-squared value from which a term counts as tied to toxic examples, if most of its examples are toxic.
TIED = 14.0
#: Bytes that belong to words: ASCII letters and digits, and all that isn't ASCII.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def text_terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each text's begin, and a hash of each text's sequence of words (0 without words)."""
    words = hashed_words(texts, lower=True, keep=LETTERS)
    place = (np.arange(len(words.hashes)) - words.offsets[words.text_of_word()]).astype(np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + place * np.uint64(STEP)))])
    return words.hashes, words.offsets, total[words.offsets[1:]] - total[words.offsets[:-1]]


def term_counts(hashes: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of each term (sorted hashes) that a text has."""
    if not len(terms):
        return (np.zeros(0, np.int64),) * 3
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[place] == hashes)
    text = np.searchsorted(offsets, hit, "right") - 1
    pairs, counts = np.unique(text * len(terms) + place[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), counts


@dataclass
class Postings:
    """Places and weights of each term; those of term t are ``starts[t]`` to ``starts[t + 1]``."""

    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, size: int) -> Postings:
        order = np.lexsort((places, terms))
        return cls(np.searchsorted(terms[order], np.arange(size + 1)), places[order], weights[order])

    def products(self, terms: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Sum over the terms of value times weight, for every place."""
        found = np.zeros(size)
        for term, value in zip(terms, values):
            part = slice(self.starts[term], self.starts[term + 1])
            found[self.places[part]] += value * self.weights[part]
        return found


@dataclass
class Index:
    """Labelled examples by term.  ``blocks[b]`` holds the weights of block b, ``highest`` the highest one of each term and block."""

    terms: np.ndarray
    rarity: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    rest: float  # share of toxic examples among those without any term
    equal: dict[int, tuple[int, int, list[str]]]  # by hash of the words: equal examples, toxic ones, and ids of these
    blocks: list[Postings] = field(default_factory=list)
    highest: Postings | None = None
    curve: tuple[float, float] = (0.0, 1.0)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.rarity[terms]
        return values / np.linalg.norm(values)

    def nearest(self, terms: np.ndarray, values: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the highest cosines, and these; of equal ones the first.  ``leave``: an example to pass over."""
        bounds = self.highest.products(terms, values, len(self.blocks))
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < cosines[-1] - 1e-9:
                break
            own = self.blocks[block].products(terms, values, BLOCK)
            at = np.flatnonzero(own > 0)
            found, cosines = np.concatenate([found, at + block * BLOCK]), np.concatenate([cosines, own[at]])
            if leave >= 0:
                found, cosines = found[found != leave], cosines[found != leave]
            order = np.lexsort((found, -cosines))[:NEIGHBOURS]
            found, cosines = found[order], cosines[order]
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, weighted by cosine; one vote of full weight goes to the rest's share."""
        return float((cosines @ self.labels[found] + self.rest) / (cosines.sum() + 1))

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * np.log(vote / (1 - vote))))))

    def judge(self, terms: np.ndarray, counts: np.ndarray, words: int) -> tuple[float, list[str]]:
        """Score of a text with these terms and this hash of its words, and the toxic examples that speak for it."""
        if words in self.equal:
            examples, toxic, ids = self.equal[words]
            return (toxic + 0.1 * self.rest) / (examples + 0.1), ids[:5]
        if not len(terms):
            return self.rest, []
        found, cosines = self.nearest(terms, self.vector(terms, counts))
        return self.score(self.vote(found, cosines)), self.ids[found[self.labels[found] == 1][:5]].tolist()


@F.arrow_udf(T.StructType([T.StructField("hashes", T.BinaryType()), T.StructField("words", T.LongType())]))
def packed_terms(texts: pa.Array) -> pa.Array:
    """The hashes of each text's words, packed, and the hash of their sequence."""
    packed, sequence = [], [np.zeros(0, np.int64)]
    for part in slices(pa.table({"text": texts}), "text"):
        hashes, offsets, words = text_terms(part["text"])
        packed += [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        sequence.append(words.view(np.int64))
    return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(np.concatenate(sequence))], ["hashes", "words"])


def tied_terms(hashes: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words that most often occur in toxic examples, and do so by more than chance; sorted."""
    terms, example = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, hashes)]), return_inverse=True)
    owner = np.repeat(np.arange(len(hashes)), [len(np.unique(h)) for h in hashes])
    a = np.bincount(example, labels[owner], len(terms))
    b = np.bincount(example, minlength=len(terms)) - a
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    c, d = toxic - a, clean - b
    tie = len(labels) * (a * d - b * c) ** 2 / ((a + b) * np.maximum(c + d, 1e-9) * max(toxic, 1) * max(clean, 1))
    return terms[(c + d > 0) & (a >= b) & (tie >= TIED)]


def fit_index(docs: DataFrame, labelled: DataFrame, text_column: str) -> Index:
    """Index of all labelled texts (columns id, text, label), which fit on the driver; term rarity is counted over all ``docs``."""
    examples = labelled.select("id", "label", packed_terms("text").alias("x")).select("id", "label", "x.*").collect()
    examples.sort(key=lambda row: (row.words, str(row.id)))
    hashes = [np.frombuffer(row.hashes, np.uint64) for row in examples]
    terms = tied_terms(hashes, np.array([row.label for row in examples], float))

    @F.arrow_udf("array<int>")
    def held_terms(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.table({"text": texts}), "text"):
            text, term, _ = term_counts(*text_terms(part["text"])[:2], terms)
            out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)), pa.array(term.astype(np.int32))))
        return pa.chunked_array(out, pa.list_(pa.int32())).combine_chunks()

    frequency = np.zeros(len(terms))
    for row in docs.select(F.explode(held_terms(F.col(f"`{text_column}`"))).alias("term")).groupBy("term").count().collect() if len(terms) else ():
        frequency[row.term] = row["count"]
    rarity = np.log1p(max(docs.count(), 1) / np.maximum(frequency, 1))

    equal: dict[int, tuple[int, int, list[str]]] = {}
    for row in examples:
        if row.hashes:
            known = equal.get(row.words, (0, 0, []))
            equal[row.words] = (known[0] + 1, known[1] + row.label, known[2] + [str(row.id)] * row.label)
    vectors, without = [], []
    index = Index(terms, rarity, np.zeros(0), np.zeros(0), 0.5, equal)
    for row, own in zip(examples, hashes):
        _, term, count = term_counts(own, np.array([0, len(own)]), terms)
        if len(term):
            vectors.append((term, index.vector(term, count), row))
        else:
            without.append(row.label)
    index.rest = (sum(without) + 0.5) / (len(without) + 1) if without else 0.5
    vectors.sort(key=lambda v: (int(v[0][v[1].argmax()]), -v[1].max()))  # examples of one main term share blocks
    highest: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(vectors), BLOCK):
        part = vectors[at : at + BLOCK]
        term, weight = np.concatenate([v[0] for v in part]), np.concatenate([v[1] for v in part])
        index.blocks.append(Postings.of(term, np.repeat(np.arange(len(part)), [len(v[0]) for v in part]), weight, len(terms)))
        own, place = np.unique(term, return_inverse=True)
        most = np.zeros(len(own))
        np.maximum.at(most, place, weight)
        highest.append((own, np.full(len(own), at // BLOCK), most))
    index.highest = Postings.of(*map(np.concatenate, zip(*highest)), len(terms))
    index.labels = np.array([row.label for *_, row in vectors], float)
    index.ids = np.array([str(row.id) for *_, row in vectors], object)
    votes = [index.vote(*index.nearest(own, values, leave=e)) for e, (own, values, _) in enumerate(vectors)]
    index.curve = logistic_curve(np.array(votes), index.labels)
    return index


def logistic_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope over the votes' log odds, by Newton steps with a weak pull towards the vote itself."""
    if not len(votes):
        return 0.0, 1.0
    x = np.column_stack([np.ones(len(votes)), np.log(votes / (1 - votes))])
    start = beta = np.array([0.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (labels - p) - (beta - start))
    return float(beta[0]), float(max(beta[1], 0.0))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_evidence``, the ids of the nearest toxic examples, nearest first, to every document.

    ``labelled`` has the columns id, text and label (1: toxic), no more than fit on the driver.  Texts without any
    of the index's terms, empty and null ones among them, get the share of toxic
    examples among such, unless they equal an example.  Rows whose label is null are no examples; without
    examples every score is 0.5.  Very long texts are read whole, in parts.  The new columns replace columns of their names.
    """
    index = fit_index(docs, labelled.where("label is not null and text is not null"), text_column)
    sent = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<string>")
    def score(texts: pa.Array) -> pa.Array:
        judged = []
        for part in slices(pa.table({"text": texts}), "text"):
            hashes, offsets, words = text_terms(part["text"])
            text, term, count = term_counts(hashes, offsets, sent.value.terms)
            bounds = np.searchsorted(text, np.arange(len(part) + 1))
            judged += [sent.value.judge(term[a:b], count[a:b], own) for a, b, own in zip(bounds[:-1], bounds[1:], words.view(np.int64).tolist())]
        return pa.StructArray.from_arrays([pa.array([j[0] for j in judged], pa.float64()), pa.array([j[1] for j in judged], pa.list_(pa.string()))], ["score", "evidence"])

    found = docs.select(F.struct("*").alias("document"), score(F.col(f"`{text_column}`")).alias("found"))
    kept = [F.col(f"document.`{name}`") for name in docs.columns if name.lower() not in ("toxicity", "toxic_evidence")]
    return found.select(*kept, F.col("found.score").alias("toxicity"), F.col("found.evidence").alias("toxic_evidence"))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; a score of 0.5 and more counts as toxic."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    scored = score_toxicity(docs, labelled_texts(docs, labels, "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_evidence")
