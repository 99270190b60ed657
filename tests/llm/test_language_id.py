"""Language of texts, learnt from small texts of two languages that are made up for the test."""

import random

import pytest

from ledgerlens.llm import language_id
from ledgerlens.llm.language_id import identify_language

SYLLABLES = {"aa": ["ka", "to", "ri", "mun", "sel"], "bb": ["ße", "gö", "schu", "tä", "ver"]}


def text(language: str, seed: int, words: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def learn(spark):
    rows = [(text(language, n, 30), language) for n in range(30) for language in SYLLABLES]
    return spark.createDataFrame(rows * 2 + [(None, "aa"), ("ka to", None), ("", "bb"), ("1 2 3", "bb")], "text string, label string")


def test_unseen_texts_of_all_lengths_are_told_apart(spark, learn, monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 200)
    rows = [(100 * n + i, text(language, 1000 + n, n), language, 1.5) for n in (3, 20, 200, 60000) for i, language in enumerate(SYLLABLES)]
    odd = [(1, None, "und", None), (2, "", "und", None), (3, "12 !? \n", "und", 0.0), (None, text("bb", 1, 50), "bb", 0.0)]
    docs = spark.createDataFrame(rows + odd + odd[-1:], "doc_id long, text string, want string, language_score double")
    found = identify_language(docs, learn).collect()
    assert len(found) == len(rows) + 5 and all(r.language == r.want for r in found)
    assert all(r.language_score == 0 if r.language == "und" else 0.5 < r.language_score <= 1 for r in found)
    assert identify_language(docs.where("false"), learn).count() == 0


def test_without_examples_every_language_is_unknown(spark, learn):
    found = identify_language(learn, learn.where("text is null"))
    assert {(r.language, r.language_score) for r in found.collect()} == {("und", 0.0)}


def test_sample_takes_each_text_once_and_keeps_its_bounds(learn, monkeypatch):
    assert len(language_id.learning_sample(learn)) == 62
    monkeypatch.setattr(language_id, "PER_LANGUAGE", 5)
    sample = language_id.learning_sample(learn)
    assert sorted(r.label for r in sample) == ["aa"] * 5 + ["bb"] * 5
    monkeypatch.setattr(language_id, "EXAMPLE_BYTES", sum(len(r.text.encode()) for r in sample) // 2)
    assert 0 < len(language_id.learning_sample(learn)) < 10
