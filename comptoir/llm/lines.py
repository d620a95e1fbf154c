"""Removal of runs of lines that occur earlier in the corpus.

A run of ``min_lines`` or more consecutive lines (blank ones aside) is deleted
where it also begins earlier: in a document with a smaller id, or earlier in
the same document.  So is a single line of ``min_words`` words or more.  Shorter
single lines stay, as they often are real text.

Runs are found by winnowing.  Of every ``min_lines`` consecutive lines, the one
with the smallest hash is a fingerprint, so each repeated run has at least one
fingerprint that is repeated too.  Every long line is a fingerprint as well.
Only around those are the neighbouring lines compared, both ways.  Everything
but the last join works on line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.materialize import store

_SPACE = r" \t\r\x0b\x0c"
#: Scripts written without spaces; each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{name}}}" for name in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def _has_words(line: Column, count: int) -> Column:
    """Whether a line has at least ``count`` words; reads no further than those."""
    word = f"(?:[{_UNSPACED}]|[^{_SPACE}{_UNSPACED}]++)"
    return line.rlike(f"^(?:[{_SPACE}]*+{word}){{{count}}}")


def _spans(lines: Column, size: int) -> Column:
    """All runs of ``size`` elements of an array; none if it is shorter."""
    return F.when(F.size(lines) >= size, F.transform(
        F.sequence(F.lit(1), F.size(lines) - size + 1), lambda k: F.slice(lines, k, size)))


def repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 20,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to remove: ``doc_id`` and ``removed``, places in the text split at line feeds.

    Only documents that lose a line have a row.  Nulls and empty texts have no
    lines; rows without an id are left out.  Rows that repeat an id are copies
    of one document and not repeats of each other.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).where("doc_id IS NOT NULL")
    lines = F.split("text", "\n")
    hashed = F.filter(F.transform(lines, lambda line, k: F.struct(
        k.alias("at"), F.when(F.trim(line, F.lit(" \t\r\x0b\x0c")) != "", F.md5(line)).alias("id"),
        _has_words(line, min_words).alias("long"))), lambda line: line["id"].isNotNull())
    sequences = docs.select("doc_id", hashed.alias("lines"))
    # Each fingerprint is kept with the lines around it that a run of min_lines can reach.
    long = F.array_compact(F.transform("lines", lambda line, k: F.when(line["long"], k)))
    picked = F.array_union(long, F.transform(
        _spans(F.transform("lines", lambda line, k: F.struct(
            F.xxhash64(line["id"]).alias("hash"), k.alias("place"))), min_lines),
        lambda span: F.array_min(span)["place"]))
    fingerprints = store(sequences.withColumn("place", F.explode(F.coalesce(picked, long))).select(
        "doc_id", F.get("lines", F.col("place"))["id"].alias("fingerprint"),
        F.slice("lines", F.greatest(F.lit(1), F.col("place") + 2 - min_lines),
                F.least(F.col("place") + 1, F.lit(min_lines)) + min_lines - 1).alias("around")),
        "fingerprints")
    shared = store(fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1")
                   .select("fingerprint"), "shared")
    alone = F.transform(F.filter("around", lambda line: line["long"] & (
        line["id"] == F.col("fingerprint"))), lambda line: F.array(line))
    runs = F.coalesce(F.concat(_spans(F.col("around"), min_lines), alone), alone)
    spans = store(fingerprints.join(shared, "fingerprint", "left_semi")
                  .select("doc_id", F.explode(runs).alias("span"))
                  .select("doc_id", F.col("span.at").alias("at"),
                          F.md5(F.concat_ws("", "span.id")).alias("content")), "spans")
    place = F.struct("doc_id", F.element_at("at", 1).alias("line"))
    first = store(spans.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                  .where("first <> last").select("content", "first"), "first")
    return store(spans.join(first, "content").where(place != F.col("first"))
                 .select("doc_id", F.explode("at").alias("line"))
                 .groupBy("doc_id").agg(F.collect_set("line").alias("removed")), "removed")


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 20,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the text cut and the number of lines removed.

    ``n_removed`` is added as the last column, replacing one of that name.  A
    null text stays null.  Rows without an id stay as they are; rows that
    repeat an id lose the same lines.
    """
    # Names that no column of the input has.
    key, gone = (name + "_" * max(map(len, docs.columns)) for name in ("doc_id", "removed"))
    removed = repeated_lines(docs, min_lines, min_words, id_column, text_column).withColumnsRenamed(
        {"doc_id": key, "removed": gone})
    lines = F.split(F.col(text_column), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    cut = F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    # What is removed grows with the corpus, so it is never broadcast, at no size.
    return (docs.drop("n_removed")
            .join(removed.hint("merge"), docs[id_column].cast("long") == removed[key], "left")
            .withColumns({text_column: F.when(F.col(gone).isNull(), F.col(text_column))
                          .otherwise(cut),
                          "n_removed": F.coalesce(F.size(gone), F.lit(0)).cast("long")})
            .drop(key, gone))
