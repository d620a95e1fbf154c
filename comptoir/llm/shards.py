"""Shards of equal size that keep linked documents together: balanced label propagation.

A node is a text, with all its copies, so equal texts move as one.

1. Texts start in the order of their digests, cut into equal shards.
2. In each round, a text wishes for the shard that holds most of its neighbours.
   Between two shards, as many rows may go one way as want to come back, so
   the sizes stay even.  Which texts go is drawn by a hash.  Rounds end when no
   text may move any more.
3. The texts are put in the order of their shards, those without links at both
   ends, and cut once more.  That makes sizes exact and separates at most one
   group of equal texts a cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.materialize import store


def numbered(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Rows with their place ``number`` (0, 1, ...) in the given order, and the number of rows.

    Tasks sort ranges of rows; only the number of rows in each range is summed up.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_row", 33)
    before, starts = 0, {}
    for key, count in sorted(ranged.groupBy(part.alias("part")).count().collect()):
        starts[key], before = before - (key << 33), before + count
    if not starts:
        return ranged.withColumn("number", F.col("_row")).drop("_row"), 0
    offset = F.element_at(F.create_map(*(F.lit(x) for item in starts.items() for x in item)), part)
    return ranged.withColumn("number", F.col("_row") + offset).drop("_row"), before


def shared_line_links(docs: DataFrame, min_chars: int = 100, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Links (``a``, ``b``) of documents whose longest line is the same.

    Each document is linked to the first one with that line, so there are no
    more links than documents.  Lines under ``min_chars`` characters link nothing.
    """
    longest = F.array_max(F.transform(F.split(text_column, "\n"), lambda line: F.struct(
        F.char_length(line).alias("chars"), F.md5(line).alias("line"))))
    lines = store(docs.select(F.col(id_column).cast("long").alias("b"), longest.alias("longest"))
                  .where(F.col("longest.chars") >= min_chars).where("b IS NOT NULL")
                  .select("b", "longest.line"), "longest-lines")
    first = lines.groupBy("line").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return lines.join(first, "line").where("a <> b").select("a", "b")


def _hash(salt: int) -> Column:
    """A number from 0 to 1 for each text, another one for each salt."""
    return F.pmod(F.xxhash64("digest", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)


def propagate(texts: DataFrame, links: DataFrame, largest: int, rounds: int = 12) -> DataFrame:
    """Move texts (``digest``, ``rows``, ``shard``) to their neighbours' shards, sizes kept.

    ``links`` holds pairs of digests ``a`` and ``b``, each pair both ways.  Texts
    of more than ``largest`` rows stay, as none could make room for them.
    """
    near = F.col("a") == F.col("digest")
    for turn in range(rounds):
        votes = (links.join(texts.select(F.col("digest").alias("b"), F.col("shard").alias("to")), "b")
                 .groupBy("a", "to").agg(F.count(F.lit(1)).alias("votes")))
        at_home = F.when(F.col("to") == F.col("shard"), F.col("votes")).otherwise(0)
        wishes = store(texts.where(F.col("rows") <= largest).join(votes, near)
                       .groupBy("digest", "rows", "shard")
                       .agg(F.max(F.struct("votes", "to")).alias("best"), F.max(at_home).alias("home"))
                       .where("best.votes > home").select("digest", "rows", "shard", "best.to"), "wishes")
        flows = wishes.groupBy("shard", "to").agg(F.sum("rows").alias("go"))
        back = flows.select(F.col("shard").alias("to"), F.col("to").alias("shard"), F.col("go").alias("come"))
        # Only half of those that could go do so, or neighbours would keep swapping places.
        moves = store(wishes.join(flows.join(back, ["shard", "to"]), ["shard", "to"])
                      .where(_hash(turn) < F.least("go", "come") / F.col("go") / 2)
                      .select("digest", "to"), "moves")
        if moves.isEmpty():
            break
        texts = store(texts.join(moves, "digest", "left").select(
            "digest", "rows", F.coalesce("to", "shard").alias("shard")), "texts")
    return texts


def balanced_shards(docs: DataFrame, shards: int = 8, links: DataFrame | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put documents into shards whose row counts differ by one at most.

    Equal texts go to the same shard, except for at most ``shards - 1`` groups
    that a cut separates into neighbouring shards.  Documents that ``links``
    joins (ids ``a`` and ``b``) are brought together where sizes allow.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... within the shard).

    A null text counts as empty.  Every row gets a place, also those with a null
    or repeated id.  Links with unknown or null ids are ignored, and so are other
    columns.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest"))
    order = ["digest", "doc_id"]
    if links is not None:
        rows = store(rows, "rows")
        rows = _near_neighbours(rows, links, shards)
        order = ["label", "zone", "family", *order]
    ordered, total = numbered(rows, *order)
    return (_cut(ordered, total, shards)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("number") - F.col("start")).cast("long").alias("slot")))


def _cut(ordered: DataFrame, total: int, shards: int) -> DataFrame:
    """``shard`` and its first ``number``, by cutting numbered rows into equal parts."""
    small, larger = divmod(total, shards)
    edge = larger * (small + 1)
    shard = F.when(F.col("number") < edge, F.floor(F.col("number") / (small + 1))).otherwise(
        larger + F.floor((F.col("number") - edge) / max(small, 1)))
    return ordered.withColumn("shard", shard.cast("int")).withColumn(
        "start", F.col("shard") * small + F.least("shard", F.lit(larger)))


def _near_neighbours(rows: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``rows`` with the ``label`` that propagation gives their text, and their place within it."""
    known = rows.where("doc_id IS NOT NULL").select("doc_id", "digest").distinct()
    end = lambda name: known.select(F.col("doc_id").alias(name), F.col("digest").alias(f"{name}_text"))
    pairs = links.join(end("a"), "a").join(end("b"), "b").where("a_text <> b_text")
    both = store(pairs.select(F.inline(F.array(
        F.struct(F.col("a_text").alias("a"), F.col("b_text").alias("b")),
        F.struct(F.col("b_text").alias("a"), F.col("a_text").alias("b"))))).distinct(), "links")
    ordered, total = numbered(rows.select("digest", "doc_id"), "digest", "doc_id")
    texts = store(_cut(ordered, total, shards).groupBy("digest").agg(
        F.count(F.lit(1)).alias("rows"), F.min("shard").alias("shard")), "texts")
    labels = propagate(texts, both, largest=total // shards // 10)
    family = both.groupBy(F.col("a").alias("digest")).agg(F.min(F.least("a", "b")).alias("family"))
    zone = F.when(F.col("family").isNotNull(), 1).when(F.col("digest") < "8", 0).otherwise(2)
    return rows.join(labels.select("digest", F.col("shard").alias("label")).join(family, "digest", "left"),
                     "digest").withColumn("zone", zone)
