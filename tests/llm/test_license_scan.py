"""Licence notices are found wherever they stand, as by comparing every passage."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerlens.llm.license_scan import TEMPLATES, scan_licenses


def every_passage(text: str, threshold: float) -> list[tuple]:
    """The best passage from each start on, for every template, then those that overlap no better one."""
    split = lambda t: re.sub(r"[^a-z0-9\s]", "", t.lower()).split()
    pairs = lambda words: list(zip(words, words[1:]))
    own, found = pairs(split(text)), []
    for name, template in TEMPLATES:
        wanted = pairs(split(template))
        longest = int(len(wanted) * (2 - threshold) / threshold + 1e-9)
        for start in range(len(own)):
            if own[start] in wanted:
                dice = lambda n: 2 * len(set(own[start : start + n]) & set(wanted)) / (len(set(own[start : start + n])) + len(set(wanted)))
                value, n = max((dice(n), n) for n in range(1, min(longest, len(own) - start) + 1))
                if value >= threshold:
                    found.append((-value, -n - 1, start, name))
    kept: list[tuple] = []
    for value, n, start, name in sorted(found, key=lambda f: f[:3]):
        if all(start - n <= s or start >= s + m for s, m, *_ in kept):
            kept.append((start, -n, name, -value))
    return sorted(kept)


def test_notices_within_lines_and_wrapped_ones_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [
        "Copyright 2020 Example Inc. Released under the MIT License. All rights reserved.", "Released\nunder the MIT\nLicense.", "We ask for a license to sell.", "", None,
        f"{TEMPLATES[4][1]}\n{TEMPLATES[3][1]} {TEMPLATES[0][1]}", "MIT " * 50, "under the MIT License " * 9]
    for _ in range(60):  # made-up texts of altered notices
        words = " ".join(draw.choice(TEMPLATES)[1] for _ in range(3)).split()
        texts.append(" ".join(draw.choice(["the", "License", word]) if draw.random() < 0.12 else word for word in words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(rows).collect():
        assert [(n.first_word, n.n_words, n.license, round(n.dice, 9)) for n in r.licenses] == [(*n[:3], round(n[3], 9)) for n in every_passage(r.text or "", 0.8)], r.text
    assert scan_licenses(rows.where("doc_id < 3")).where(F.size("licenses") == 1).count() == 2
    assert scan_licenses(rows.where("false")).count() == 0
