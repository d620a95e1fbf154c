"""Prices and sales over time, from the invoice archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import archive, forecast, prices
from comptoir.plans.archive import ARCHIVE_CTE
from comptoir.session import fresh_path
from comptoir.tables import read_table


def item_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load all daily invoice files into a fresh price history and return it."""
    return prices.load_price_history(read_table(spark, folder, "invoice_lines"),
                                     fresh_path(spark, "price-history"))


ITEM_PRICE_HISTORY_SQL = f"""WITH {ARCHIVE_CTE},
counts AS (
  SELECT StockCode, invoice_day, UnitPrice, count(*) AS n FROM archive
  WHERE InvoiceNo IS NULL OR InvoiceNo NOT LIKE 'C%' GROUP BY ALL),
daily AS (
  SELECT StockCode, invoice_day, UnitPrice AS price FROM counts
  QUALIFY row_number() OVER (PARTITION BY StockCode, invoice_day ORDER BY n DESC, UnitPrice) = 1),
changes AS (
  SELECT * FROM daily QUALIFY price IS DISTINCT FROM
    lag(price) OVER (PARTITION BY StockCode ORDER BY invoice_day))
SELECT StockCode, invoice_day AS valid_from,
       lead(invoice_day) OVER (PARTITION BY StockCode ORDER BY invoice_day) - 1 AS valid_to, price
FROM changes"""


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of each country for the next four weeks, and such forecasts of the last four."""
    return forecast.forecasts(archive.archive_lines(read_table(spark, folder, "invoice_lines")))
