"""Joins of spans of time with the moments that fall into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cell(day: Column, level: Column) -> Column:
    """Number of the period of ``2 ** level`` days that a day lies in."""
    return F.floor(F.unix_date(day) / F.pow(F.lit(2.0), level)).cast("long")


def moments_in_spans(moments: DataFrame, spans: DataFrame, keys: list[str], moment: str,
                     start: str, end: str) -> DataFrame:
    """Inner join on ``keys`` where ``moment`` lies from ``start`` to ``end``, both included.

    Time is cut into periods, and only rows of the same period meet.  A span
    uses periods at least as long as itself, so it lies in two of them at most,
    whether it lasts an hour or a century.  A moment is looked up once for each
    length of period in use; lengths double, which leaves about 20 of them.
    Spans that end before they start, and nulls, match nothing.
    """
    days = F.datediff(end, start)
    spans = spans.where(F.col(end) >= F.col(start)).withColumn(
        "_level", F.ceil(F.log2(days + F.lit(1))).cast("int"))
    levels = sorted(row[0] for row in spans.select("_level").distinct().collect())
    cells = F.array_distinct(F.array(_cell(F.to_date(start), F.col("_level")),
                                     _cell(F.to_date(end), F.col("_level"))))
    placed = F.transform(F.array(*map(F.lit, levels)).cast("array<int>"), lambda level: F.struct(
        level.alias("_level"), _cell(F.to_date(moment), level).alias("_cell")))
    return (spans.withColumn("_cell", F.explode(cells))
            .join(moments.select("*", F.inline(placed)), [*keys, "_level", "_cell"])
            .where(F.col(moment).between(F.col(start), F.col(end))).drop("_level", "_cell"))
