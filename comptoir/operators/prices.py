"""The price history of every item: which price was valid from which day to which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators import archive
from comptoir.operators.materialize import store
from comptoir.sources import files


def day_prices(lines: DataFrame) -> DataFrame:
    """Price of each item on each day it was sold: the most frequent one, of several the lowest.

    ``lines`` come from the invoice archive; cancellations set no price.
    """
    sold = lines.where(~F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)))
    counts = sold.groupBy("StockCode", "invoice_day", "UnitPrice").agg(
        (-F.count(F.lit(1))).alias("order"))
    return (counts.groupBy("StockCode", "invoice_day")
            .agg(F.min(F.struct("order", "UnitPrice")).alias("first"))
            .select("StockCode", "invoice_day", F.col("first.UnitPrice").alias("price")))


def price_periods(prices: DataFrame) -> DataFrame:
    """Periods of unchanged price per item; the latest one has no end."""
    in_order = Window.partitionBy("StockCode").orderBy("invoice_day")
    changes = (prices.withColumn("before", F.lag("price").over(in_order))
               .where("before IS NULL OR before <> price"))
    return changes.select("StockCode", F.col("invoice_day").alias("valid_from"),
                          F.date_sub(F.lead("invoice_day").over(in_order), 1).alias("valid_to"),
                          "price")


def load_price_history(raw: DataFrame, folder: str) -> DataFrame:
    """Add raw invoice lines to the price history stored in ``folder``; return the history.

    ``folder`` holds the invoice archive, the price of every item and day, and
    the history itself.  Of the archive only the days of the new lines are
    read, and only for their items, so a late line corrects the periods
    around its day.  Loading lines again, or after a failure, gives the same
    history: prices always come from everything archived for that day, and of
    several stored prices of a day the one loaded last counts.
    """
    spark = raw.sparkSession
    lines = archive.load_archive(raw, f"{folder}/archive", f"{folder}/quarantine")
    touched = store(archive.archive_lines(raw).select("StockCode", "invoice_day").distinct(),
                    "touched-prices")
    first, last = touched.agg(F.min("invoice_day"), F.max("invoice_day")).first()
    same = (lines["StockCode"].eqNullSafe(touched["StockCode"])
            & (lines["invoice_day"] == touched["invoice_day"]))
    changed = lines.where(F.col("invoice_day").between(first, last)).join(touched, same, "left_semi")
    loads = files.numbered_folders(spark, f"{folder}/prices", "load=", finished=True)
    day_prices(changed).write.mode("overwrite").parquet(
        f"{folder}/prices/load={loads[-1] + 1 if loads else 0}")
    prices = (spark.read.parquet(f"{folder}/prices").groupBy("StockCode", "invoice_day")
              .agg(F.max_by("price", "load").alias("price")))
    price_periods(prices).write.mode("overwrite").parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")
