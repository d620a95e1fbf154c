"""Sequences of things that many customers buy one after another."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.materialize import store


def frequent_sequences(purchases: DataFrame, support: float = 0.05) -> DataFrame:
    """Sequences of two or more items that at least ``support`` of all customers follow.

    ``purchases`` has ``customer``, ``day`` and ``item``, none of them null.  A
    customer follows a sequence by buying its items in that order, each on a
    later day than the one before.  Returns ``items``, ``customers`` and
    ``share``.

    Frequent sequences grow by one item at a time.  For each customer only the
    earliest day on which a sequence can be complete is kept, as whatever
    follows a later day follows that one too.  So a customer has one row per
    sequence, however often it was followed.
    """
    bought = store(purchases.select("customer", "day", "item").distinct(), "purchase-days")
    total = bought.select("customer").distinct().count()
    enough = F.col("customers") >= F.lit(Decimal(str(support)) * total)

    def frequent(found: DataFrame) -> DataFrame:
        return store(found.groupBy("items").agg(F.count(F.lit(1)).alias("customers")).where(enough),
                     "frequent")

    ends = store(bought.groupBy("customer", F.array("item").alias("items"))
                 .agg(F.min("day").alias("day")), "ends")
    counts = frequent(ends)
    # The next day on which a customer buys each frequent item, seen from each purchase day.
    later = Window.partitionBy("customer", "item").orderBy("day").rowsBetween(
        1, Window.unboundedFollowing)
    items = bought.join(counts.select(F.col("items")[0].alias("item")), "item", "left_semi")
    steps = store(bought.select("customer", "day").distinct()
                  .join(items.select("customer", "item").distinct(), "customer")
                  .join(items.withColumn("bought", F.col("day")), ["customer", "day", "item"], "left")
                  .withColumn("next_day", F.first("bought", ignorenulls=True).over(later))
                  .where("next_day IS NOT NULL").select("customer", "day", "item", "next_day"), "steps")
    found = counts.limit(0)
    while not counts.isEmpty():
        ends = store(ends.join(counts, "items", "left_semi").join(steps, ["customer", "day"])
                     .select("customer", F.concat("items", F.array("item")).alias("items"),
                             F.col("next_day").alias("day")), "ends")
        counts = frequent(ends)
        found = found.union(counts)
    return found.withColumn("share", F.col("customers") / F.lit(total))
