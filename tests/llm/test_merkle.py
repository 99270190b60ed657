"""Fingerprints tell equality, likeness and the place of an edit without the texts."""

from __future__ import annotations

import hashlib
import random

from ledgerlens.llm.merkle import compare_edits, edited_text, first_difference, likeness, merkle_tree


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def test_one_new_word_leaves_texts_alike():
    text = prose(1, 400)
    words = text.split()
    for at in (0, 200, 400):
        assert likeness(merkle_tree(text), merkle_tree(" ".join([*words[:at], "new", *words[at:]]))) > 0.9
    assert likeness(merkle_tree(text), merkle_tree(prose(2, 400))) < 0.1
    assert likeness(merkle_tree("la " * 5000), merkle_tree("la " * 4000 + "new " + "la " * 1000)) > 0.9


def test_every_change_changes_the_fingerprint():
    text = "One  two\nthree\n\nfour é\n"
    variants = {text, "", " ", "\n", "\n\n", *(text[:at] + text[at + 1 :] for at in range(len(text))), *(text[:at] + "\n" + text[at:] for at in range(len(text)))}
    assert len({merkle_tree(v) for v in variants}) == len(variants)
    assert first_difference(merkle_tree("a\nb\n\nc\nd"), merkle_tree("a\nb\n\nc\ne")) == [1, 2, 0]
    assert first_difference(merkle_tree("a"), merkle_tree("a\n\nb"))[0] == 0 and first_difference(merkle_tree(""), merkle_tree("")) == []


def test_rows_equal_fingerprints_of_single_texts(spark):
    texts = [prose(i, 30 * (i % 7)).replace("a ", "\n") for i in range(200)] + [None, "", "\n\n"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in compare_edits(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = edited_text(text, following)
        tree, new = merkle_tree(text), merkle_tree(edited)
        assert (found[i].fingerprint, found[i].edited_fingerprint, found[i].n_chars) == (tree, new, len(text))
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[i].near_edited, found[i].near_next, found[i].first_edit) == (likeness(tree, new), likeness(tree, merkle_tree(following)), first_difference(tree, new))
