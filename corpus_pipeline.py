"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it::

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/path/to/tables")

The folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
Columns that the stages don't use pass through them unchanged, whatever their names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.benchmark_overlap import benchmark_overlap
from ledgerlens.llm.curve_packing import pack_documents
from ledgerlens.llm.examples import labelled_texts
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.session import shared_dir
from ledgerlens.sources.tables import table_path


def whole(docs: DataFrame) -> DataFrame:
    """Id, text and, as ``document``, the whole row, which no operator's own columns can replace."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by their nearest labelled examples."""
    labelled = labelled_texts(docs, spark.read.parquet(table_path(sf_dir, "labels")), "toxic")
    return score_toxicity(whole(docs), labelled).where("toxicity < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; ``n_chars``, where it exists, follows the text."""
    fields = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    changed = remove_repeated_passages(whole(docs))
    return changed.select(*(fields.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item, in whatever order."""
    found = benchmark_overlap(whole(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where("not contaminated").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the cluster's shared folder."""
    folder = os.path.join(shared_dir(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
