"""Words that differ by one letter, and the common form of each rare one.

Every beginning of a word is a node of a trie, and every ending one of the trie of reversed words.
Two words differ by one replaced letter where skipping it leaves both with the same pair of nodes,
and by one inserted letter where the longer one skips it at a pair of nodes between which the
shorter one has nothing.  So near words meet under equal pairs of numbers; no word is compared with another.
At most one word for each letter of the alphabet shares a pair, and each learns there how many
others there are and which is the most frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.exchange import bucket_of, deal, partitions, received
from ledgerlens.llm.words import STEP, mix, powers, slices
from ledgerlens.session import shared_dir

#: Letters of words; A to Z count as a to z.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters and occurrences that a word has at least, and how many times as frequent as a word its form is.
LETTERS_LEAST, COUNT_LEAST, TIMES = 7, 2, 10
#: How a word came to a pair of nodes: with nothing between them, by skipping a letter that repeats the one before, or another letter.
WHOLE, REPEATED, SKIPPED = 0, 1, 2


def node_pairs(words: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix node, suffix node, word and kind (WHOLE, REPEATED or SKIPPED) of every place and every letter of all words.

    A node's number is a 64-bit hash of the letters on its way from the root, so that all tasks number alike.
    """
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    up, down = powers(max(4, int(len(letters) + 1).bit_length()))
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(mix(letters.astype(np.uint64) + np.uint64(STEP)) * up[: len(letters)], out=total[1:])
    begin = np.concatenate([[0], np.cumsum(lengths)])
    word = np.repeat(np.arange(len(lengths)), lengths + 1)
    place = np.arange(len(word)) - word  # of the letter that follows; the last place of a word has none
    prefix = mix((total[place] - total[begin[word]]) * down[begin[word]])
    suffix = mix((total[begin[word + 1]] - total[place]) * down[place])
    inner = np.flatnonzero(place < begin[word + 1])
    repeated = np.zeros(len(word), bool)
    repeated[1:] = (letters[np.minimum(place[1:], len(letters) - 1)] == letters[place[1:] - 1]) & (word[1:] == word[:-1])
    kind = np.where(repeated[inner], REPEATED, SKIPPED)
    return np.concatenate([prefix, prefix[inner]]), np.concatenate([suffix, suffix[inner + 1]]), np.concatenate([word, word[inner]]), np.concatenate([np.full(len(word), WHOLE), kind])


def near_in_bucket(prefix: np.ndarray, suffix: np.ndarray, word: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with company at their pairs of nodes: word, number of near words, and the smallest of them; a word can come several times."""
    order = np.lexsort((word, suffix, prefix))
    prefix, suffix, word, kind = prefix[order], suffix[order], word[order], kind[order]
    new = np.append(True, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1]))[: len(word)]
    group = np.cumsum(new) - 1
    company = np.bincount(group)[group] > 1
    word, kind = word[company], kind[company]
    group = np.unique(group[company], return_inverse=True)[1]
    groups, none = int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max

    def smallest_two(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count, smallest and second smallest of the chosen words of each group; words ascend within a group."""
        place = np.flatnonzero(chosen)
        count = np.bincount(group[place], minlength=groups)
        at = np.cumsum(count) - count
        values = np.append(word[place], [none, none])
        return count, np.where(count > 0, values[at], none), np.where(count > 1, values[np.minimum(at + 1, len(place))], none)

    skipping, inserted = smallest_two(kind != WHOLE), smallest_two(kind == SKIPPED)
    whole = smallest_two(kind == WHOLE)[1]
    is_whole, is_inserted = kind == WHOLE, kind == SKIPPED
    near = np.where(is_whole, inserted[0][group], skipping[0][group] - 1 + (is_inserted & (whole[group] < none)))
    replaced = np.where(skipping[1][group] == word, skipping[2][group], skipping[1][group])
    best = np.where(is_whole, inserted[1][group], np.minimum(replaced, np.where(is_inserted, whole[group], none)))
    found = near > 0
    return word[found], near[found], best[found]


def frequent_words(docs: DataFrame, text_column: str) -> DataFrame:
    """Word and count ``n`` of all words that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text_column}`"), F.lit(f"[{LETTERS}]{{{LETTERS_LEAST},}}"), F.lit(0))).alias("run"))
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= COUNT_LEAST)


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every word of at least seven letters that occurs twice or more, with its near words.

    Near words differ by exactly one inserted, deleted or replaced letter.  Returns ``word``, ``form`` (its most frequent near
    word, of equal ones the first in code-point order, if that is at least ten times as frequent, else null),
    ``root`` (the word that following the forms ends at), ``n``, ``n_near`` and ``form_n`` (occurrences of the form).

    Null and empty texts have no words, and a table without words gives no rows.  Very long words
    cost in proportion to their length.  Repeated rows count as often as they come.
    """
    shared_dir(docs.sparkSession)
    buckets = partitions(docs)
    # The more frequent word has the smaller number, and of equally frequent ones the first.
    words = frequent_words(docs, text_column).orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()).checkpoint()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in enumerate(batches):
            for part in slices(batch, "word"):
                prefix, suffix, word, kind = node_pairs(part["word"])
                bucket = bucket_of(mix(prefix + suffix), buckets)
                order = np.argsort(bucket, kind="stable")
                ids = part["id"].to_numpy()[word] << 2 | kind
                yield from deal(chunk, bucket[order], {"prefix": prefix[order], "suffix": suffix[order], "ids": ids[order]}).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        prefix, suffix, ids = received(table, "prefix", np.uint64)[0], received(table, "suffix", np.uint64)[0], received(table, "ids", np.int64)[0]
        word, near, best = near_in_bucket(prefix, suffix, ids >> 2, ids & 3)
        return pa.table({"id": word, "near": near.astype(np.int64), "best": best})

    pairs = words.select("id", "word").mapInArrow(send, "chunk int, bucket int, prefix binary, suffix binary, ids binary")
    near = pairs.groupBy("bucket").applyInArrow(meet, "id long, near long, best long").groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    forms = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    common = F.col("form_n") >= TIMES * F.col("n")
    named = words.join(near, "id", "left").join(forms, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), *(F.when(common, F.col(name)).alias(name) for name in ("best", "form", "form_n"))).checkpoint()

    # Each step follows twice as many forms at once; as every form is ten times as frequent as the one before, there are few.
    roots = named.where("best is not null").select("id", F.col("best").alias("root_id"), F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("root").alias("next"))
        followed = roots.join(further, "root_id", "left").checkpoint()
        roots = followed.select("id", F.coalesce("next_id", "root_id").alias("root_id"), F.coalesce("next", "root").alias("root"))
        if followed.where("next_id is not null").isEmpty():
            break
    return named.join(roots, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
