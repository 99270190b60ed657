"""Hashed words of many texts at once, for vectorised work inside Spark tasks.

A word is a maximal run of bytes other than the six ASCII white-space
characters, in UTF-8.  A batch of texts becomes one array of 64-bit word
hashes with the place of each word, so shingles, windows and counts are array
operations.  A null text has no words.  Different words, or sequences of words,
share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multiplier of the rolling hashes.
STEP = 0x9E3779B97F4A7C15
#: Bytes of text that are taken at a time; a longer text is taken alone.
SLICE_BYTES = 512 << 10
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random number for each byte value.
BYTES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
#: The same where A to Z count as a to z.
LOWER_BYTES = BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


@dataclass
class Words:
    """Text i has the words ``offsets[i]`` to ``offsets[i + 1]``; each has a hash and lies in ``data[begin:end]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@cache
def powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2^64, 2**log_size of each."""
    steps = np.full((2, 1 << log_size), [[STEP], [pow(STEP, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text begins; the last offset is the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; equal to the hash of a word of these bytes."""
    up, down = powers(max(4, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


def hashed_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, keep: np.ndarray | None = None) -> Words:
    """Split each text into words and hash them.

    ``lower``: A to Z count as a to z.  ``keep``: for each byte value, whether
    it counts; words of which nothing counts are left out.
    """
    data, text_offsets = text_bytes(texts)
    white = WHITE[data]
    white_before = np.ones(len(data) + 1, bool)
    white_before[1:] = white
    white_before[text_offsets] = True  # the next text begins a new word
    begin = np.flatnonzero(white_before[:-1] & ~white)
    white_after = np.ones(len(data) + 1, bool)
    white_after[:-1] = white
    white_after[text_offsets] = True
    end = np.flatnonzero(white_after[1:] & ~white) + 1

    values = (LOWER_BYTES if lower else BYTES)[data]
    first, last = begin, end
    if keep is not None:
        counts = keep[data]
        place = np.concatenate([[0], np.cumsum(counts)])
        values, first, last = values[counts], place[begin], place[end]
    up, down = powers(max(4, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    hashes = mix((total[last] - total[first]) * down[first])
    if keep is not None:
        full = last > first
        begin, end, hashes = begin[full], end[full], hashes[full]
    return Words(np.searchsorted(begin, text_offsets), hashes, begin, end, data)


def slices(table: pa.Table | pa.RecordBatch, column: str) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a table into parts with a bounded amount of text in ``column``; a longer text stands alone."""
    if not table.num_rows:
        return
    total = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < table.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
        yield table.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, whatever text they lie in."""
    size = max(0, len(hashes) - length + 1)
    rolled = np.zeros(size, np.uint64)
    for k in range(length):
        rolled *= np.uint64(STEP)
        rolled += hashes[k : k + size]
    return mix(rolled)


def starts_within(offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` words from each position on lie within one text, for every position of ``sequence_hashes``."""
    within = np.ones(offsets[-1], bool)
    for k in range(1, length):
        last = offsets[1:] - k
        within[last[last >= offsets[:-1]]] = False
    return within[: max(0, offsets[-1] - length + 1)]
