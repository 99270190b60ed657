"""Finding licence notices in documents by the Dice coefficient over word bigrams.

Texts and templates are compared as lower-case words without punctuation.  A
notice may stand anywhere: alone on a line, wrapped over several, or within a
sentence.  So a passage begins and ends at any bigram that a template has.  The size
of the template bounds how long the passage can be and how many of the template's
bigrams have to lie that close together; where they don't, nothing is compared.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.benchmark_overlap import LETTERS
from ledgerlens.llm.words import hashed_words, sequence_hashes, slices, starts_within
from ledgerlens.sources.tables import table_path

THRESHOLD = 0.8
#: Starts of passages that are compared at a time.
BLOCK = 1024
#: Usual notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


@dataclass
class Template:
    """A notice as distinct bigrams, with the fewest of them that a passage has to share and the most bigrams that it can have."""

    license: str
    bigrams: np.ndarray
    fewest: int
    longest: int


def as_template(name: str, text: str, threshold: float) -> Template:
    bigrams = sequence_hashes(hashed_words(pa.array([text]), lower=True, keep=LETTERS).hashes, 2)
    distinct = np.unique(bigrams)
    # 2 * shared / (size + own) reaches the threshold at best if all of the smaller side is shared.
    return Template(name, distinct, max(1, math.ceil(threshold * len(distinct) / (2 - threshold) - 1e-9)), int(len(bigrams) * (2 - threshold) / threshold + 1e-9))


def passages(bigrams: np.ndarray, hits: np.ndarray, ends: np.ndarray, template: Template) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First bigram, number of bigrams and Dice coefficient of the best passage from each likely start on; of equally good ones the longest.

    ``hits`` are the places of the template's bigrams, and ``ends`` says for each where its text ends.
    """
    last = hits[template.fewest - 1 :]
    starts, ends = hits[: len(last)], ends[: len(last)]
    likely = (last < ends) & (last - starts < template.longest)
    starts, ends = starts[likely], ends[likely]
    for at in range(0, len(starts), BLOCK):
        start = starts[at : at + BLOCK, None]
        place = start + np.arange(template.longest)
        within = place < ends[at : at + BLOCK, None]
        own = bigrams[np.minimum(place, len(bigrams) - 1)]
        order = np.argsort(own, axis=1, kind="stable")
        ranked = np.take_along_axis(own, order, 1)
        new = np.ones(own.shape, bool)  # whether a bigram is the passage's first of its kind
        np.put_along_axis(new, order[:, 1:], ranked[:, 1:] != ranked[:, :-1], 1)
        shared = np.cumsum(new & np.isin(own, template.bigrams), axis=1)
        dice = np.where(within, 2 * shared / (np.cumsum(new, axis=1) + len(template.bigrams)), 0)
        length = template.longest - np.argmax(dice[:, ::-1], axis=1)
        yield start[:, 0], length, np.take_along_axis(dice, length[:, None] - 1, 1)[:, 0]


def scan_licenses(docs: DataFrame, text_column: str = "text", templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``licenses``: each notice with its name, Dice coefficient, first word and number of words.

    Of passages that overlap, the one with the highest coefficient counts, then the longest, then the
    first.  Null and empty texts have none, an empty table stays empty, and the work grows with the length of a text, however
    often it repeats a notice.  The column replaces one of its name.
    """
    known = [as_template(name, text, threshold) for name, text in templates]
    every = np.unique(np.concatenate([template.bigrams for template in known]))

    @F.arrow_udf("array<struct<license: string, dice: double, first_word: int, n_words: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.table({"text": texts}), "text"):
            words = hashed_words(part["text"], lower=True, keep=LETTERS)
            found: list[list[dict]] = [[] for _ in range(len(part))]
            bigrams = sequence_hashes(words.hashes, 2)
            hits = np.flatnonzero((every[np.minimum(np.searchsorted(every, bigrams), len(every) - 1)] == bigrams) & starts_within(words.offsets, 2))
            text = np.searchsorted(words.offsets, hits, "right") - 1
            for template in known:
                own = np.isin(bigrams[hits], template.bigrams)
                for starts, lengths, dice in passages(bigrams, hits[own], words.offsets[text[own] + 1] - 1, template):
                    good = dice >= threshold
                    for start, length, value in zip(starts[good].tolist(), lengths[good].tolist(), dice[good].tolist()):
                        doc = int(np.searchsorted(words.offsets, start, "right")) - 1
                        found[doc].append({"license": template.license, "dice": value, "first_word": start - int(words.offsets[doc]), "n_words": length + 1})
            out += [best(notices) for notices in found]
        return pa.array(out, pa.list_(pa.struct({"license": pa.string(), "dice": pa.float64(), "first_word": pa.int32(), "n_words": pa.int32()})))

    return docs.withColumn("licenses", scan(F.col(f"`{text_column}`")))


def best(notices: list[dict]) -> list[dict]:
    """Those notices that overlap no better one, in the order of the text."""
    kept: list[dict] = []
    for notice in sorted(notices, key=lambda n: (-n["dice"], -n["n_words"], n["first_word"])):
        at = bisect(kept, notice["first_word"], key=lambda n: n["first_word"])
        after_last = at == 0 or kept[at - 1]["first_word"] + kept[at - 1]["n_words"] <= notice["first_word"]
        if after_last and (at == len(kept) or notice["first_word"] + notice["n_words"] <= kept[at]["first_word"]):
            kept.insert(at, notice)
    return kept


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses")
