"""Forecasts of daily sales per country from the same weekdays before.

A forecast is a weighted mean of the country's sales on the same weekday.
How fast older weeks lose weight is chosen by how well each pace would have
forecast the latest known weeks.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.materialize import store

#: Weeks after which a day counts half; None: all weeks count alike.
HALF_LIVES = (None, 52, 26, 13, 8)


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """One row per country and day with the other columns of all tables; no country is one too."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.groupBy("Country", "day").agg(
        *(F.max(c).alias(c) for c in rows.columns if c not in ("Country", "day")))


def _days(countries: DataFrame, first: date, last: date) -> DataFrame:
    """Every country with every day from ``first`` to ``last``."""
    return countries.select("Country").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last))))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Sales of each country on each day of the invoice archive, 0 on days without any."""
    amount = F.col("Quantity").cast("decimal(18,0)") * F.col("UnitPrice").cast("decimal(18,6)")
    sold = store(lines.groupBy("Country", F.col("invoice_day").alias("day"))
                 .agg(F.sum(amount).cast("double").alias("sales")), "sales-days")
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return sold
    return _side_by_side(_days(sold, first, last), sold).fillna(0.0, "sales")


def _candidates(sales: DataFrame, after: date, days: int) -> DataFrame:
    """Forecasts for the ``days`` after a day, one for each half-life, from that day and earlier."""
    weeks = F.floor(F.datediff(F.lit(after), "day") / 7)
    weights = [F.lit(1.0) if half is None else F.pow(F.lit(0.5), weeks / half) for half in HALF_LIVES]
    means = [F.sum(weight * F.col("sales")) / F.sum(weight) for weight in weights]
    by_weekday = (sales.where(F.col("day") <= F.lit(after))
                  .groupBy("Country", F.dayofweek("day").alias("weekday"))
                  .agg(F.array(*means).alias("forecasts")))
    coming = F.sequence(F.lit(after + timedelta(1)), F.lit(after + timedelta(days)))
    return by_weekday.withColumn("day", F.explode(coming)).where(
        F.dayofweek("day") == F.col("weekday")).select("Country", "day", "forecasts")


def _forecast(sales: DataFrame, after: date, days: int) -> DataFrame:
    """Forecasts for the ``days`` after a day, which use nothing later than that day."""
    known = sales.where(F.col("day") <= F.lit(after))
    errors = _side_by_side(known, _candidates(known, after - timedelta(days), days)).agg(*(
        F.sum(F.pow(F.get("forecasts", F.lit(k)) - F.col("sales"), F.lit(2.0)))
        for k in range(len(HALF_LIVES)))).first()
    best = 0 if errors[0] is None else min(range(len(HALF_LIVES)), key=errors.__getitem__)
    return _candidates(known, after, days).select(
        "Country", "day", F.get("forecasts", F.lit(best)).alias("forecast"))


def forecasts(lines: DataFrame, days: int = 28) -> DataFrame:
    """Forecast sales per country for the next ``days`` days and, from earlier sales, the last.

    ``lines`` come from the invoice archive.  ``actual`` is null for days to
    come.  Weekdays without earlier sales are forecast at 0.
    """
    sales = store(daily_sales(lines), "daily-sales")
    last = sales.agg(F.max("day")).first()[0]
    if last is None:
        return sales.select("Country", "day", F.col("sales").alias("forecast"),
                            F.col("sales").alias("actual"))
    before = last - timedelta(days)
    recent = sales.where(F.col("day") > F.lit(before)).withColumnRenamed("sales", "actual")
    return (_side_by_side(_days(sales, before + timedelta(1), last + timedelta(days)), recent,
                          _forecast(sales, before, days), _forecast(sales, last, days))
            .select("Country", "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), "actual"))
