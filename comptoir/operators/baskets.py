"""Items bought together, and suggestions drawn from them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.archive import account_id


def _purchases(raw: DataFrame) -> DataFrame:
    """Invoice lines that are not cancellations."""
    return raw.where(~F.col("InvoiceNo").startswith("C"))


def bought_together(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Ordered pairs of items on at least ``support`` of all invoices.

    A pair cannot be more frequent than either of its items, so only items
    that reach the support themselves are paired.  There are at most
    (mean basket size / support) of them, however large the table.
    """
    baskets = _purchases(raw).select("InvoiceNo", "StockCode").distinct()
    total = baskets.agg(F.count_distinct("InvoiceNo").alias("n"))
    enough = F.col("baskets") >= F.lit(Decimal(str(support))) * total.scalar()
    frequent = (baskets.where("StockCode IS NOT NULL").groupBy("StockCode")
                .agg(F.count(F.lit(1)).alias("baskets")).where(enough))
    items = baskets.join(frequent, "StockCode", "left_semi")
    pairs = (items.withColumnRenamed("StockCode", "a")
             .join(items.withColumnRenamed("StockCode", "b"), "InvoiceNo").where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(enough))
    both_ways = pairs.select("baskets", F.inline(F.array(
        F.struct(F.col("a").alias("if_code"), F.col("b").alias("then_code")),
        F.struct(F.col("b").alias("if_code"), F.col("a").alias("then_code")))))
    with_if = frequent.select(F.col("StockCode").alias("if_code"), F.col("baskets").alias("n_if"))
    with_then = frequent.select(F.col("StockCode").alias("then_code"),
                                F.col("baskets").alias("n_then"))
    return (both_ways.join(with_if, "if_code").join(with_then, "then_code")
            .select("if_code", "then_code", "baskets",
                    (F.col("baskets") / F.col("n_if")).alias("confidence"),
                    (F.col("baskets") * total.scalar() / (F.col("n_if") * F.col("n_then")))
                    .alias("lift")))


def suggestions(raw: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items that best follow from what an account bought, without those it has."""
    bought = (_purchases(raw).select(account_id(F.col("CustomerID")).alias("CustomerID"),
                                     "StockCode")
              .where("CustomerID IS NOT NULL").distinct())
    offers = (bought.join(rules, F.col("StockCode") == F.col("if_code"))
              .groupBy("CustomerID", F.col("then_code").alias("StockCode"))
              .agg(F.max("confidence").alias("score"))
              .join(bought, ["CustomerID", "StockCode"], "left_anti"))
    best = Window.partitionBy("CustomerID").orderBy(F.desc("score"), "StockCode")
    return (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("CustomerID", "rank", "StockCode", "score"))
