"""Price history and forecasts over invoice lines that arrive file by file."""

from pyspark.sql import functions as F

from comptoir.operators import prices


def test_price_of_a_day_and_its_periods(spark):
    rows = [("1", "a", 1, 2.0), ("2", "a", 1, 2.0), ("3", "a", 1, 1.0), ("4", "a", 2, 2.0),
            ("5", "a", 5, 3.0), ("6", "a", 5, 2.5), ("C7", "a", 6, 9.0), ("8", "a", 8, 2.0), (None, "b", 1, 1.0)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, day int, UnitPrice double")
    lines = lines.withColumn("invoice_day", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")))
    found = prices.price_periods(prices.day_prices(lines)).orderBy("StockCode", "valid_from").collect()
    assert [(r.StockCode, r.valid_from.day, r.valid_to and r.valid_to.day, r.price) for r in found] == [
        ("a", 2, 5, 2.0), ("a", 6, 8, 2.5), ("a", 9, None, 2.0), ("b", 2, None, 1.0)]
