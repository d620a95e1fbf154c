"""How many different customers are active in a span of days, from one summary a day.

A day's summary is a HyperLogLog sketch of its customers.  Sketches merge
without counting anyone twice, so the summaries answer any span of days, and
adding the same orders again changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.customers import dated_orders

#: Sketches of 2**14 counters: a standard error of 0.8 %, 16 KB a day at most.
PRECISION = 14


def daily_summaries(orders: DataFrame) -> DataFrame:
    """One row per order day: ``day`` and the sketch ``customers``."""
    return (dated_orders(orders).groupBy(F.to_date("orderdate").alias("day"))
            .agg(F.hll_sketch_agg("customerid", PRECISION).alias("customers")))


def add_orders(orders: DataFrame, path: str) -> DataFrame:
    """Append the summaries of new orders to those stored at ``path``; return all of them.

    A day may have several summaries; readers merge them.
    """
    daily_summaries(orders).write.mode("append").parquet(path)
    return orders.sparkSession.read.parquet(path)


def active_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """About how many customers ordered from one day to another, both included."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (summaries.where(F.col("day").between(first, last))
            .agg(F.coalesce(merged, F.lit(0)).cast("bigint").alias("customers")))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_within(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For each day, about how many customers ordered in the days that end with it.

    Summaries are merged over 1, 2, 4, ... days, each from two of half the
    length.  Two of them, which may overlap, cover a span of any length.  The
    windows put one row a day in order, however many orders there are.
    """
    by_day = summaries.groupBy("day").agg(F.hll_union_agg("customers").alias("merged"))
    days = by_day.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("day"))
    spans, in_order, width = days.join(by_day, "day", "left"), Window.orderBy("day"), 1
    earlier = lambda days: F.lag("merged", days).over(in_order) if days else F.col("merged")
    while width <= max(lengths):
        for length in lengths:
            if width <= length < 2 * width:
                found = F.hll_sketch_estimate(_merged(F.col("merged"), earlier(length - width)))
                spans = spans.withColumn(f"last_{length}",
                                         F.coalesce(found, F.lit(0)).cast("bigint"))
        spans = spans.withColumn("merged", _merged(F.col("merged"), earlier(width)))
        width *= 2
    return spans.select("day", *(f"last_{length}" for length in lengths))
