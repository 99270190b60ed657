"""Neighbours from the block-max index against all cosines; the insults are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import toxicity, words
from ledgerlens.llm.toxicity import fit_index, score_toxicity

INSULTS = [f"zz{c}" for c in "abcdefgh"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(1)
    prose = lambda n: [f"w{draw.randrange(300)}" for _ in range(n)]
    rows = []
    for i in range(400):
        words = prose(40) + (draw.choices(INSULTS, k=draw.randint(1, 5)) if i % 2 else [])
        draw.shuffle(words)
        rows.append((i, " ".join(words), i % 2))
    rows += [(1000, "plain words that carry a toxic label", 1), (1001, None, 1), (1002, "no label", None), (1003, "", 0)]
    return spark.createDataFrame(rows, "id long, text string, label int").cache()


def test_neighbours_equal_all_cosines(labelled):
    index = fit_index(labelled, labelled.where("text is not null and label is not null"), "text")
    assert len(index.terms) >= len(INSULTS) and len(index.blocks) > 2
    every = np.zeros((len(index.terms), len(index.blocks) * toxicity.BLOCK))
    for b, block in enumerate(index.blocks):
        for term in range(len(index.terms)):
            part = slice(block.starts[term], block.starts[term + 1])
            every[term, b * toxicity.BLOCK + block.places[part]] = block.weights[part]
    assert np.allclose(np.linalg.norm(every, axis=0)[: len(index.labels)], 1)
    random_terms = np.random.default_rng(2)
    for _ in range(50):
        terms = np.sort(random_terms.choice(len(index.terms), random_terms.integers(1, 5), replace=False))
        values = index.vector(terms, random_terms.integers(1, 4, len(terms)))
        cosines = values @ every[terms]
        want = np.lexsort((np.arange(len(cosines)), -np.round(cosines, 12)))[: min(toxicity.NEIGHBOURS, (cosines > 0).sum())]
        found, got = index.nearest(terms, values)
        assert np.allclose(np.sort(cosines[want]), np.sort(got)) and np.allclose(cosines[found], got)


def test_equal_texts_go_by_their_label_and_clashing_columns_survive(spark, labelled):
    rows = [(1, "Plain words; that carry a toxic label!", 5), (2, "plain words", 5), (3, None, 5), (4, "w1 zza zzb " + "w2 " * 200000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int").selectExpr("*", "1 as document", "'x' as toxicity")
    found = {r.doc_id: r for r in score_toxicity(docs, labelled).collect()}
    assert found[1].toxicity > 0.5 and found[1].toxic_evidence == ["1000"] and found[4].toxicity > 0.5
    assert found[2].toxicity < 0.5 and found[3].toxicity < 0.5 and found[1].found == 5 and found[1].document == 1


def test_a_batch_of_texts_takes_little_memory():
    import tracemalloc
    texts = pa.table({"text": ["some words that are made up for the test " * 50] * 4000})  # 8 MB
    tracemalloc.start()
    for part in words.slices(texts, "text"):
        toxicity.text_terms(part["text"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
