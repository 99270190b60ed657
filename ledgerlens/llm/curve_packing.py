"""Packing documents into token sequences in the order of a space-filling curve.

Every word stands for a fixed random vector of few dimensions; the mean over a
document's words is its hashed word vector, projected.  Documents are sorted by
their place on a Hilbert curve through that space, so neighbours in a sequence
are alike (in language first), and are then cut into sequences end to end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from ledgerlens.llm.exchange import partitions
from ledgerlens.llm.words import Words, hashed_words, slices, span_hashes
from ledgerlens.sources.tables import table_path

DIMENSIONS, BITS = 3, 10
#: Share of the documents by which the curve is cut into stretches of like size; it has no bearing on what is packed.
BALANCE = 0.1
#: Distinct words whose tokens a task remembers before it starts anew.
KNOWN_WORDS = 1_000_000
#: Marks that a tokenizer always parts from an ASCII letter before them.
MARKS = np.isin(np.arange(256), list(b".,;:!?*$%&#"))
LATIN = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def hilbert_place(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of points (one row each) with whole coordinates below 2**bits."""
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):  # undo the turns and mirrorings of each level
        side = 1 << level
        for i, axis in enumerate(axes):
            far = (axis & side) != 0
            swap = np.where(far, 0, (axes[0] ^ axis) & (side - 1))
            axes[0] = np.where(far, axes[0] ^ (side - 1), axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):  # Gray code
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | (((axis ^ turn) >> level) & 1)
    return place


def curve_places(words: Words) -> np.ndarray:
    """Place on the curve of each text; a text without words lies at the middle of the space."""
    counts = np.diff(words.offsets)
    points = np.empty((len(counts), DIMENSIONS), np.int64)
    for k in range(DIMENSIONS):
        part = ((words.hashes >> np.uint64(20 * k)) & np.uint64(0xFFFFF)).astype(np.float64) / 2**19 - 1
        sums = np.diff(np.concatenate([[0], np.cumsum(part)])[words.offsets])
        points[:, k] = np.clip((sums / np.maximum(counts, 1) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_place(points)


def order_keys(words: Words, tie: np.ndarray) -> np.ndarray:
    """Sort keys: the place on the curve, then a hash, so that many equal texts can be dealt out."""
    return (curve_places(words) << 32) | (tie & 0xFFFFFFFF)


def without_marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with the marks after their last letter taken off as a piece of its own: hashes, begin, end, and each text's first piece."""
    tail = words.end.copy()
    for _ in range(8):
        tail -= MARKS[words.data[tail - 1]] & (tail - 1 > words.begin)
    split = np.flatnonzero((tail < words.end) & LATIN[words.data[np.maximum(tail - 1, 0)]])
    begin, end = np.insert(words.begin, split + 1, tail[split]), np.insert(words.end, split, tail[split])
    before = np.concatenate([[0], np.cumsum(np.bincount(split, minlength=len(words.begin)))])
    return span_hashes(words.data, begin, end), begin, end, words.offsets + before[words.offsets]


class WordTokens:
    """Tokens of words, each distinct word encoded once, without the marks that follow it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.index: dict[int, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.tokens = np.zeros(0, self.kind)

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, each followed by ``end_id``, and where each text begins."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        hashes, begin, end, offsets = without_marks(words)
        distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.index]
        self.index.update(zip((keys[i] for i in new), range(len(self.index), len(self.index) + len(new))))
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())]
        lengths, tokens = [], [self.tokens]
        for at in range(0, len(texts), 1000):
            encoding = self.tokenizer.encode(texts[at : at + 1000], is_pretokenized=True, add_special_tokens=False)
            lengths.append(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts[at : at + 1000])))
            tokens.append(np.array(encoding.ids, self.kind))
        if texts:
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])
            self.tokens = np.concatenate(tokens)
        known = np.fromiter((self.index[key] for key in keys), np.int64, len(keys))[code]
        start, length = self.starts[known], self.starts[known + 1] - self.starts[known]
        before = np.concatenate([[0], np.cumsum(length)])
        taken = self.tokens[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        ends = before[offsets[1:]]
        return np.insert(taken, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``tokenizer``: a file of the tokenizers library whose words don't depend on
    each other across white space, nor on the marks that follow them.  Returns a row for each piece of a document
    that lies in one sequence: the id, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and ``token_ids`` as little-endian unsigned 32-bit numbers.

    Each stretch of the curve fills its own sequences; its last tokens go to
    sequences whose lengths are powers of two, so nothing is padded.  A null or
    empty text is its end token alone.  Rows with the same id are packed one by one.
    """
    stretches = partitions(docs)
    tie = F.xxhash64(id_column, text_column)
    text = F.col(f"`{text_column}`")

    @F.arrow_udf("long")
    def place(texts: pa.Array, ties: pa.Array) -> pa.Array:
        parts = slices(pa.table({"text": texts, "tie": ties}), "text")
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(order_keys(hashed_words(p["text"]), p["tie"].to_numpy()) for p in parts)]))

    cuts = [k / stretches for k in range(1, stretches)]
    bounds = np.array(docs.sample(BALANCE, seed=5).select(F.percentile_approx(place(text, tie), cuts, 20 * stretches)).first()[0] or [], np.int64)

    @F.arrow_udf("stretch int, place long, tokens binary")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words_known = WordTokens(tokenizer)
        for texts, ties in columns:
            places, tokens = [np.zeros(0, np.int64)], []
            for part in slices(pa.table({"text": texts, "tie": ties}), "text"):
                words = hashed_words(part["text"])
                places.append(order_keys(words, part["tie"].to_numpy()))
                ids, starts = words_known.encode(words, end_id)
                starts = starts * ids.itemsize
                tokens.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(starts), pa.py_buffer(ids.tobytes())]).cast(pa.binary()))
            places = np.concatenate(places)
            stretch = np.searchsorted(bounds, places).astype(np.int32)
            yield pa.StructArray.from_arrays([pa.array(stretch), pa.array(places), pa.chunked_array(tokens, pa.binary()).combine_chunks()], ["stretch", "place", "tokens"])

    wide = Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_pieces, filled, number = [], 0, 0
        for batch in batches:
            done = []
            stretch = batch["stretch"][0].as_py() if batch.num_rows else 0
            for doc_id, tokens in zip(batch["id"], batch["tokens"]):
                ids = np.frombuffer(tokens.as_buffer(), np.uint32 if wide else np.uint16).astype(np.uint32)
                start = 0
                while start < len(ids):
                    piece = ids[start : start + length - filled]
                    open_pieces.append((doc_id.as_py(), start, piece, len(ids)))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        done += placed(open_pieces, stretch, number)
                        open_pieces, filled, number = [], 0, number + 1
            yield rows(done)
        done = []
        while filled:  # the rest, in powers of two
            size, head = 1 << (filled.bit_length() - 1), []
            room = size
            while room:
                doc_id, start, piece, total = open_pieces.pop(0)
                head.append((doc_id, start, piece[:room], total))
                if len(piece) > room:
                    open_pieces.insert(0, (doc_id, start + room, piece[room:], total))
                room -= len(head[-1][2])
            done += placed(head, stretch, number)
            filled, number = filled - size, number + 1
        yield rows(done)

    def placed(pieces: list, stretch: int, number: int) -> list[tuple]:
        offsets = np.cumsum([0, *(len(piece) for _, _, piece, _ in pieces)]).tolist()
        return [(doc_id, start, len(piece), total, (stretch << 40) | number, at, piece.tobytes()) for (doc_id, start, piece, total), at in zip(pieces, offsets)]

    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, id_type), *(T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("token_ids", T.BinaryType())])

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        kinds = [id_arrow, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pieces], kind) for i, kind in enumerate(kinds)], names=schema.names)

    id_arrow = to_arrow_type(id_type)
    encoded = docs.select(F.col(f"`{id_column}`").alias("id"), encode(text, tie).alias("doc")).select("id", "doc.*")
    return encoded.repartitionById(stretches, F.col("stretch")).sortWithinPartitions("place", "id").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; each piece with a checksum of its tokens."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
