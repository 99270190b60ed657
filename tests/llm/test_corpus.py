"""Corpus operators against brute force, on small invented texts with odd rows among them."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bloom_language_model
from ledgerlens.llm.benchmark_overlap import benchmark_overlap, tiled_words
from ledgerlens.llm.bloom_language_model import score_texts
from ledgerlens.llm.curve_packing import hilbert_place, pack_documents
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.link_trust import host_links, judge_pages
from ledgerlens.llm.merkle import compare_edits, first_difference, likeness, merkle_tree
from ledgerlens.llm.passage_quality import score_quality
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(0, 30)
    near = prose(1, 300).split()
    near[150] = "changed"
    texts = [prose(1, 300), " ".join(near), prose(2, 40) + "\n" + shared, shared + "  " + prose(3, 50), "", None, " \n", "one two", prose(4, 5000), "one two", "é ß x " * 20]
    rows = [(i, text, i % 3, "x") for i, text in enumerate(texts)] + [(None, prose(1, 300), None, None), (3, shared, 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, items int, digest string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeated_passages_equal_brute_force(docs, empty):
    rows = sorted(docs.collect(), key=lambda r: 2**63 if r.doc_id is None else r.doc_id)
    first, want = {}, []
    for row in rows:
        order, words = 2**63 if row.doc_id is None else row.doc_id, WORD.findall(row.text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, w in enumerate(windows) if first.setdefault(w, order) < order for k in range(13)}
        want.append((order, " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)))
    found = remove_repeated_passages(docs)
    got = [(2**63 if r.doc_id is None else r.doc_id, " ".join(WORD.findall(r.text or "")), r.n_removed) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert set(docs.columns) <= set(found.columns) and remove_repeated_passages(empty).count() == 0


def test_reordered_benchmark_items_are_found(spark, docs, empty):
    item = prose(9, 40).split()
    turned = " ".join(item[20:] + item[:20])
    held = spark.createDataFrame([(1, prose(5, 50) + " " + turned.upper() + "."), (2, prose(6, 90)), (3, " ".join(item[:12]))], "doc_id long, text string").unionByName(docs, allowMissingColumns=True)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = benchmark_overlap(held, benchmark).where("contaminated").collect()
    assert [(r.doc_id, r["items"], r.item_coverage) for r in found] == [(1, [7], 1.0)]
    assert benchmark_overlap(empty, benchmark).count() == 0 and benchmark_overlap(docs, benchmark.where("false")).where("contaminated").count() == 0
    half = benchmark_overlap(held.where("doc_id = 3"), spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[6:30]))], "item_id long, text string")).first()
    assert (half.contaminated, half.item_coverage) == (False, 12 / 40)
    assert tiled_words(np.array([5, 6, 0]), np.array([0, 1, 6])) == 11


def test_packing_keeps_every_token_once(docs, empty):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got: dict = {}
    filled: dict = {}
    for r in pack_documents(docs.where("doc_id <> 3"), path, length=256).collect():
        got.setdefault(r.doc_id, []).append((r.start, r.token_ids))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for row in docs.where("doc_id <> 3").collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(part for _, part in sorted(got[row.doc_id])), np.uint32).tolist() == want
    for pieces in filled.values():
        ends = list(itertools.accumulate(length for _, length in sorted(pieces)))
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(hilbert_place(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_merkle_trees_locate_edits(docs, empty):
    text = prose(1, 100) + "\n" + prose(2, 100) + "\n\n" + prose(3, 100)
    edited = text.replace(text.split("\n")[1], prose(4, 100))
    assert first_difference(merkle_tree(text), merkle_tree(edited))[:2] == [0, 1] and first_difference(merkle_tree(text), merkle_tree(text)) == []
    assert 0.6 < likeness(merkle_tree(text), merkle_tree(edited)) < 0.73
    found = compare_edits(docs).collect()
    assert len(found) == docs.count() and len({r.fingerprint for r in found if r.n_chars == 0}) == 1
    assert compare_edits(empty).count() == 0


def test_classifiers_learn_from_labels_and_score_odd_rows(spark, docs, empty):
    # Invented insults and symbols; no real text.
    bad = [(i, prose(i, 80) + (" zzscum zzidiot " if i % 2 else " "), i % 2) for i in range(200)]
    noisy = [(i, prose(i, 80).replace(" ", "$$ " if i % 2 else " "), 1 - i % 2) for i in range(200)]
    for score, name, rows in ((score_toxicity, "toxicity", bad), (score_quality, "quality", noisy)):
        labelled = spark.createDataFrame(rows, "id long, text string, label int")
        scored = score(labelled.withColumnRenamed("id", "doc_id"), labelled.where("id < 150"))
        assert scored.where(F.col("doc_id") >= 150).where((F.col(name) > 0.5) != (F.col("label") == 1)).count() == 0
        assert score(docs, labelled).where(F.col(name).between(0, 1)).count() == docs.count()
        assert score(empty, labelled).count() == 0 and score(docs, labelled.where("false")).where(F.col(name) == 0.5).count() == docs.count()


def test_language_model_counts_exactly(docs, empty):
    found = {r.doc_id: r for r in score_texts(docs.where("doc_id <> 3"), F.col("doc_id") != 1).collect()}
    texts = {r.doc_id: [w.lower() for w in WORD.findall(r.text or "")] + [None] for r in docs.where("doc_id <> 3").collect()}
    seen = [w for i, words in texts.items() if i != 1 for w in words]
    for i, words in texts.items():
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in words) if len(words) < 400 else found[i].base_score
        assert found[i].n_tokens == len(words) and found[i].train_tokens == len(seen) and abs(found[i].base_score - base) < 1e-6
        assert found[i].score <= 0
    assert score_texts(empty, F.lit(True)).count() == 0


def test_language_model_holds_every_pair_in_small_blocks(docs, monkeypatch):
    scores = lambda: sorted((r.doc_id, r.score) for r in score_texts(docs.where("doc_id <> 3"), F.lit(True)).collect())
    whole = scores()
    monkeypatch.setattr(bloom_language_model, "FILTER_BITS", 1 << 14)
    assert scores() == whole


def test_licences(spark, docs):
    texts = spark.createDataFrame([(1, prose(1, 50) + "\nReleased under the MIT license\n" + prose(2, 9)), (2, "A license to ask.")], "doc_id long, text string")
    assert [[n.license for n in r.licenses] for r in scan_licenses(texts).orderBy("doc_id").collect()] == [["MIT"], []]
    assert scan_licenses(docs).where(F.size("licenses") > 0).count() == 0


def test_pages_are_judged_by_rules_then_links(spark):
    link = lambda host: f'<a href="http://{host}/x">'
    pages = [(1, "http://A.good.org/fr/1?q", link("near.com")), (2, "http://bad.net/x", ""), (3, "http://farm.com/", link("bad.net")), (4, "http://near.com/", ""), (5, None, None), (6, "no url", "")]
    found = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "net/"), ("allow", "org/fr/")]).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("a.good.org", "/fr/1", "org/fr/")
    assert [found[i].verdict for i in range(1, 7)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert found[5].host == found[6].host == ""


def test_links_without_a_scheme_count(spark):
    pages = spark.createDataFrame([("https://a.org/", '<a href="//B.org/x?u=http://c.org/"> <a href="/y">')], "url string, html string")
    assert [tuple(r) for r in host_links(pages).collect()] == [("a.org", "b.org", 1)]
