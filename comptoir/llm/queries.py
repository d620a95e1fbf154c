"""The operators over whole tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import (bpe, contamination, language, lines, passage_quality, passages, quality,
                          relevance, shards, similar, whitening)
from comptoir.operators.materialize import store
from comptoir.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def ranks_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return f"{folder}/{RANKS_FILE}"


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by hash, that no model is trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return contamination.contaminated_passages(read_table(spark, folder, "documents"),
                                               read_table(spark, folder, "benchmark"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in passages that occur earlier, digest of what is kept."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents")).drop("text")


def line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines, and long single lines, that occur earlier."""
    return lines.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def tokenization(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    tokens = bpe.read_ranks(ranks_path())
    return bpe.digests(bpe.encode(read_table(spark, folder, "documents"), tokens), tokens)


def target_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to those labelled good than to all documents."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return relevance.cross_entropy_difference(read_table(spark, folder, "documents"), good)


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-equal documents that each document belongs to."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, fixed limits, and the verdict of rules learned from the labels."""
    counts = store(quality.text_statistics(read_table(spark, folder, "documents")), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    rules = quality.learn_rules(counts.join(labels, "doc_id"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"),
                         (~failed & quality.verdict(rules)).alias("kept"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards whose row counts differ by one at most; linked documents stay together."""
    docs = read_table(spark, folder, "documents")
    placed = shards.balanced_shards(docs, 8, shards.shared_line_links(docs))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    aside = held_out(F.col("doc_id"))
    model = language.train(docs.where(~aside))
    return language.predict(docs, model).select("doc_id", aside.alias("held_out"), "lang_pred",
                                                "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their 16 axes of most variance, each scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), 16)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by a model that has not seen the held-out fifth."""
    docs, aside = read_table(spark, folder, "documents"), held_out(F.col("doc_id"))
    model = passage_quality.train(docs, read_table(spark, folder, "labels").where(~aside))
    return passage_quality.score(docs, model).select(
        "doc_id", aside.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
