"""Near words against a comparison of all pairs; the words are made up for the test."""

import random
import re
from collections import Counter

from ledgerlens.llm.spelling_variants import spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    forms, numbers = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        numbers[word] = len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, numbers[word], counts.get(forms[word])))
    return rows


def test_near_words_equal_brute_force(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abÀà", k=draw.randint(7, 9))) for _ in range(300)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "aabbaabb", "aabaabb", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500]
    texts = [f"{w.upper() if w.isascii() else w}, {w} " * draw.choice([1, 2, 15]) for w in words]
    texts += ["spelling " * 2000 + "speling " * 150 + "spelng1" * 2, "speeling-" * 20 + " spelin" * 9, None, "", "too short"]
    texts += ["speleng " * 12, "speleng " * 3, "spelengs " * 1, "spelengs"]
    found = spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    got = {tuple(r) for r in found}
    assert len(got) == len(found) and not sorted(got ^ brute_force(texts), key=str)[:5]
    assert any(r.form and r.root != r.form for r in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("a b",), (None,)], "text string")).count() == 0
