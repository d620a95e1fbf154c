"""Corpus preparation in stages, each on what the one before has kept.

Every stage takes (spark, docs, tables folder) and returns a DataFrame.
``run`` writes each result to the shared folder of the session and reads it
back, so that no stage depends on executors that have gone meanwhile, and
deletes what a stage has stored on its way.  Rows without a ``doc_id`` cannot
be matched to any decision and are left out.  A row that occurs twice is one
document and leaves once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import bpe, contamination, language, lines, similar
from comptoir.llm.queries import held_out, ranks_path
from comptoir.operators.materialize import intermediates_removed, write_once
from comptoir.session import fresh_path
from comptoir.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised, with a probability of 0.5 or more."""
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    accepted = language.predict(docs, model).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return docs.join(accepted.select("doc_id"), "doc_id", "left_semi")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines and long lines that occur earlier, and documents left empty."""
    cut = lines.remove_repeated_lines(docs).where(
        (F.col("n_removed") == 0) | (F.trim("text", F.lit(" \t\n\r")) != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                             .otherwise(F.char_length("text").cast("long")))
    return cut.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = similar.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contamination.contaminated_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return bpe.encode(docs, bpe.read_ranks(ranks_path()))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        with intermediates_removed(spark):
            write_once(stage(spark, docs, folder), path)
        docs = spark.read.parquet(path)
    return docs
