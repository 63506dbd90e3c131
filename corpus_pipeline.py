"""Prepares a corpus for training: filters, deduplicates, decontaminates and packs documents.

Each stage is a function (spark, docs, folder) -> DataFrame over what the stage before it
kept. ``run`` writes every stage as Parquet and reads it again, so a lost executor costs
at most one stage's work. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.decontamination import drop_leaked
from botsieve.llm.line_dedup import drop_shared_lines
from botsieve.llm.near_dedup import near_duplicate_groups
from botsieve.llm.packing import pack_examples
from botsieve.llm.quality import quality_score, train_quality_model
from botsieve.session import cut_lineage
from botsieve.sources.tables import read_table

MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    Null and empty texts are judged like others, and repeated rows stay or go together.
    An empty table stays empty.
    """
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model)(docs["text"]) >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id also has.

    ``n_chars`` follows the shortened text. A null text becomes empty. Rows that repeat an
    id lose the same lines, and rows without an id keep all. An empty table stays empty.
    """
    cut = drop_shared_lines(docs)
    n_chars = F.when(F.col("lines.n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents are near when they share four fifths of their pairs of neighbouring words, so a
    copy stays near after an edit in every fifteenth word. Those without words and rows
    without an id stay. Rows that repeat an id are one document. An empty table stays empty.
    """
    copies = near_duplicate_groups(docs, shingle_words=2).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none, and repeated rows stay or go together."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences. Null texts are empty; repeated rows are packed as often as they occur."""
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("shared_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed sequences' pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), f"corpus-{name}")
    return docs
