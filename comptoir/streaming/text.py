"""Streaming word count over a folder where text files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comptoir.operators import text
from comptoir.streaming.common import read_update_log, start_update_log


def text_line_stream(spark: SparkSession, landing: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land; only ``\\n`` ends a line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing)


def start_word_count(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Running occurrences per token, kept as an update log."""
    counts = text.word_counts(text.pairs_table(text_line_stream(spark, landing)))
    return start_update_log(counts, output, checkpoint, **trigger)


def word_count(spark: SparkSession, output: str) -> DataFrame:
    """Current count of every token from the update log."""
    return read_update_log(spark, output, ["word"], ["count"]).select(
        "word", F.col("count").cast("bigint").alias("count"))
