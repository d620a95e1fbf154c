"""Benchmark items that occur inside documents, with built-in functions only.

1. A window of a document that resembles an item shares one of the item's
   shingles that are rarest in the benchmark.  That gives the documents to
   search for each item.  They are cut into windows as long as the item, laid
   wherever they share a shingle with it, aligned as in the item.
2. Windows and items get 64-bit SimHash fingerprints of their weighted
   shingles.  Fingerprints are cut into ``radius + 1`` blocks: two that differ
   in at most ``radius`` bits agree in a whole block, so a join on item and
   block finds every pair within the radius.
3. The pairs found are verified with the exact weighted similarity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.materialize import store

#: Documents of one id and different texts are told apart by ``version``.
_DOCUMENT = ("doc_id", "version")
_WINDOW = (*_DOCUMENT, "start", "n_words")
_ITEM = ("item_id", "item_version")


def _words(text: Column) -> Column:
    """Lower-cased words of a text; none if it is null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"),
                    lambda word: word != "")


def _shingles(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, by its first word; none for fewer words."""
    return F.slice(F.transform(words, lambda word, k: F.xxhash64(
        word, *(F.get(words, k + step) for step in range(1, size)))),
        1, F.greatest(F.size(words) - size + 1, F.lit(0)))


def simhash(shingles: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``fingerprint`` and total ``weight`` of each group of ``shingle`` rows with ``weight``."""
    def vote(bit: int) -> Column:
        return F.sum(F.when(F.getbit("shingle", F.lit(bit)) == 1, F.col("weight"))
                     .otherwise(-F.col("weight"))).alias(f"bit{bit}")

    votes = shingles.groupBy(*keys).agg(F.sum("weight").alias("total"), *map(vote, range(64)))
    bits = [F.when(F.col(f"bit{bit}") > 0, F.shiftleft(F.lit(1).cast("long"), bit))
            .otherwise(F.lit(0).cast("long")) for bit in range(64)]
    return votes.select(*keys, "total",
                        reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _blocks(radius: int) -> Column:
    """The fingerprint's ``radius + 1`` blocks, each with its place."""
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.explode(F.array(*(
        F.struct(F.lit(k).alias("place"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            F.lit((1 << (high - low)) - 1).cast("long")).alias("value"))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])))))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5,
                          percent: int = 80, radius: int = 16, id_column: str = "doc_id",
                          text_column: str = "text", item_column: str = "item_id",
                          item_text_column: str = "text") -> DataFrame:
    """Passages of documents that repeat a benchmark item.

    One row per document and item: ``doc_id``, ``item_id``, the best window's
    first word ``start`` and length ``n_words``, and its ``similarity``: shared
    over total shingle occurrences, at least ``percent`` %.

    A pair exactly at 80 % lies within 16 bits about 99 times in 100, copies
    always.  Items and documents of fewer than ``shingle`` words, nulls and
    empty texts match nothing; rows without an id are left out.  Rows that
    repeat an id count as one item, or as one document: each of its different
    texts is searched for, or searched, once.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.xxhash64(text_column).alias("version"),
                       _words(F.col(text_column)).alias("words")).where("doc_id IS NOT NULL")
    items = store(benchmark.select(F.col(item_column).alias("item_id"),
                                   F.xxhash64(item_text_column).alias("item_version"),
                                   _words(F.col(item_text_column)).alias("words"))
                  .where("item_id IS NOT NULL").dropDuplicates([*_ITEM])
                  .select(*_ITEM, F.size("words").alias("length"),
                          F.posexplode(_shingles(F.col("words"), shingle)).alias("place", "shingle")),
                  "items")
    # Of an item's shingles, (100 - percent) % can be missing, so one more is certain to be shared.
    common = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rare = F.slice(F.sort_array(F.collect_list(F.struct("n", "shingle"))), 1,
                   F.floor(F.count(F.lit(1)) * (100 - percent) / 100).cast("int") + 1)
    anchors = store(items.join(common, "shingle").groupBy(*_ITEM).agg(rare.alias("rare"))
                    .select(*_ITEM, F.explode("rare.shingle").alias("shingle")).distinct(), "anchors")
    pairs = store(docs.select(*_DOCUMENT, F.explode(_shingles(F.col("words"), shingle)).alias("shingle"))
                  .join(anchors, "shingle").select(*_DOCUMENT, *_ITEM).distinct(), "pairs")
    searched = store(docs.join(pairs.select(*_DOCUMENT).distinct(), [*_DOCUMENT])
                     .dropDuplicates([*_DOCUMENT]), "searched")
    found = (searched.select(*_DOCUMENT, F.size("words").alias("size"),
                             F.posexplode(_shingles(F.col("words"), shingle)).alias("at", "shingle"))
             .join(pairs.join(items, [*_ITEM]), [*_DOCUMENT, "shingle"]))
    begin = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    end = F.least(F.col("at") - F.col("place") + F.col("length"), F.col("size"))
    spans = store(found.select(*_DOCUMENT, begin.alias("start"), (end - begin).alias("n_words"), *_ITEM)
                  .distinct(), "spans")
    windows = store(
        searched.join(spans.groupBy(*_DOCUMENT).agg(
            F.collect_set(F.struct("start", "n_words")).alias("spans")), [*_DOCUMENT])
        .select(*_DOCUMENT, "words", F.explode("spans").alias("span"))
        .select(*_DOCUMENT, "span.*", F.explode(_shingles(
            F.slice("words", F.col("span.start") + 1, F.col("span.n_words")), shingle))
            .alias("shingle"))
        .groupBy(*_WINDOW, "shingle").agg(F.count("*").alias("weight")), "windows")
    parts = items.groupBy(*_ITEM, "shingle").agg(F.count("*").alias("weight"))
    prints = store(simhash(windows, _WINDOW), "fingerprints")
    item_prints = store(simhash(parts, _ITEM), "fingerprints").select(
        *_ITEM, F.col("total").alias("item_total"), F.col("fingerprint").alias("item_print"),
        _blocks(radius).alias("block"))
    near = (spans.join(prints, [*_WINDOW])
            .select(*_WINDOW, *_ITEM, "total", "fingerprint", _blocks(radius).alias("block"))
            .join(item_prints, [*_ITEM, "block"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(*_WINDOW, *_ITEM, "total", "item_total").distinct())
    shared = F.sum(F.least("weight", "item_weight"))
    union = F.first("total") + F.first("item_total") - shared
    alike = (near.join(windows, [*_WINDOW])
             .join(parts.withColumnRenamed("weight", "item_weight"), [*_ITEM, "shingle"])
             .groupBy(*_WINDOW, *_ITEM).agg(shared.alias("shared"), union.alias("union"))
             .where(F.col("shared") * 100 >= F.col("union") * percent))
    best = F.max(F.struct((F.col("shared") / F.col("union")).alias("similarity"),
                          (-F.col("start")).alias("start"), "n_words")).alias("best")
    return alike.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.n_words",
        "best.similarity")
