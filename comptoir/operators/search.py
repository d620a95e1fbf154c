"""A stored word index of text files, and searches ranked by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.text import letter_words
from comptoir.sources import files


def add_files(lines: DataFrame, index: str) -> None:
    """Add text files, given as ``path`` and line ``value``, to the index in folder ``index``.

    The index keeps how often each word occurs in each file, sorted by word so
    that a search reads only its own words, and the length of each file.  A
    file that is added again replaces its earlier version.
    """
    spark = lines.sparkSession
    done = files.numbered_folders(spark, f"{index}/files", "load=", finished=True)
    load = f"load={done[-1] + 1 if done else 0}"
    words = lines.select("path", letter_words(F.col("value")).alias("words"))
    (words.select("path", F.explode("words").alias("word")).groupBy("word", "path")
     .agg(F.count(F.lit(1)).alias("count"))
     .repartitionByRange("word").sortWithinPartitions("word")
     .write.mode("overwrite").parquet(f"{index}/words/{load}"))
    (words.groupBy("path").agg(F.sum(F.size("words").cast("bigint")).alias("length"))
     .write.mode("overwrite").parquet(f"{index}/files/{load}"))


def search(spark: SparkSession, index: str, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` files that match each search best: ``search``, ``rank``, ``path``, ``score``.

    Only the index is read.  Case, word order and repeated words of a search
    don't matter; a search without a match has no row.
    """
    wanted = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(letter_words(F.col("search"))))
                           .alias("word"))
    words = sorted({row.word for row in wanted.collect()})
    known = (spark.read.parquet(f"{index}/files").groupBy("path")
             .agg(F.max("load").alias("load"), F.max_by("length", "load").alias("length")))
    total, mean = known.agg(F.count(F.lit(1)), F.avg("length")).first()
    found = (spark.read.parquet(f"{index}/words").where(F.col("word").isin(words))
             .join(known, ["path", "load"]))
    files_with = found.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    rarity = F.log(1 + (F.lit(total) - F.col("files") + 0.5) / (F.col("files") + 0.5))
    share = 2.2 * F.col("count") / (F.col("count") + 0.3 + 0.9 * F.col("length") / F.lit(mean))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "path")
    return (found.join(files_with, "word").join(wanted, "word").groupBy("search", "path")
            .agg(F.round(F.sum(rarity * share), 6).alias("score")).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("search", "rank", "path", "score"))
