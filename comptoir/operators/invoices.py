"""Invoice lines: pricing, discounts, validation and the reports built on them.

Raw invoice lines arrive as daily CSV files with every field as text.
Pricing parses quantity and price, computes the line amount in decimals
(2 places, half up), a flat and a tiered discount, and the net income.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import day_of, leading_day
from comptoir.functions.money import (flat_discount, invoice_amount, net_income, parse_integer,
                                      tiered_discount, to_double)
from comptoir.functions.text import composite_key
from comptoir.operators.tables import distinct_estimate

#: Countries whose undiscounted lines are reported, compared exactly as stored.
HOME_COUNTRIES = ("United Kingdom", "France", "USA")

#: Value of the constant column ``valeur_constante`` on every priced line.
CONSTANT_VALUE = 50

#: The raw columns of an invoice file, in file order.
INVOICE_TEXT_COLUMNS = ["_c0", "InvoiceNo", "StockCode", "Description", "Quantity",
                        "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

PRICED_COLUMNS = ["source_file", "ID_client", "InvoiceNo", "StockCode", "Description",
                  "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
                  "valeur_constante", "ID_commande", "total_amount", "Created_dt",
                  "reduction_test", "reduction", "net_income"]


def with_amounts(raw: DataFrame) -> DataFrame:
    """Add decimal ``amount``, tiered ``reduction`` and decimal ``net``.

    Lines that already carry these columns (priced once and stored) are
    returned as they are.
    """
    if {"amount", "reduction", "net"} <= set(raw.columns):
        return raw
    amount = invoice_amount(F.col("Quantity"), F.col("UnitPrice"))
    return (raw.withColumn("amount", amount)
            .withColumn("reduction", tiered_discount(F.col("amount")))
            .withColumn("net", net_income(F.col("amount"), F.col("reduction"))))


def price_lines(raw: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Priced invoice lines, one per raw line, repeated lines kept.

    ``as_of`` is the load time written to ``Created_dt``; it defaults to the
    query's start time.
    """
    created = as_of if as_of is not None else F.current_timestamp()
    priced = with_amounts(raw)
    return priced.select(
        "source_file",
        F.col("_c0").alias("ID_client"),
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        parse_integer(F.col("StockCode"), "int").alias("StockCode"),
        "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
        F.lit(CONSTANT_VALUE).alias("valeur_constante"),
        composite_key(F.col("InvoiceNo"), F.col("_c0")).alias("ID_commande"),
        to_double(F.col("amount")).alias("total_amount"),
        created.cast("timestamp").alias("Created_dt"),
        flat_discount(F.col("amount")).alias("reduction_test"),
        F.col("reduction"),
        to_double(F.col("net")).alias("net_income"),
    )


def id_labels(raw: DataFrame) -> DataFrame:
    """Invoice, client, item and order ids under display labels (with spaces).

    The item code is read as an integer (NULL when it is not digits) and the
    order id joins the invoice number and the client id with ``|``.
    """
    return raw.select(
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        F.col("_c0").alias("ID du client"),
        parse_integer(F.col("StockCode"), "int").alias("Code de la marchandise"),
        composite_key(F.col("InvoiceNo"), F.col("_c0")).alias("ID de la commande"),
    )


def undiscounted(priced: DataFrame, countries=HOME_COUNTRIES, low: float = 15) -> DataFrame:
    """Priced lines without a tiered discount from the given countries (exact match).

    The tier is 0 exactly when the amount is below ``low`` (a NULL amount has
    no tier), so the filter tests the amount once instead of the tier's
    three branches; the cheap country test runs first and short-circuits it.
    """
    return priced.filter(F.col("Country").isin(*countries)).filter(F.col("total_amount") < low)


def _money_totals(with_net: bool = True) -> list[Column]:
    out = [F.count(F.lit(1)).alias("lines"), to_double(F.sum("amount")).alias("total_amount")]
    if with_net:
        out.append(to_double(F.sum("net")).alias("net_income"))
    return out


def daily_country_totals(raw: DataFrame) -> DataFrame:
    """Lines, sales and net income per (invoice day, Country)."""
    priced = with_amounts(raw).withColumn("invoice_date", day_of(F.col("InvoiceDate")))
    return priced.groupBy("invoice_date", "Country").agg(*_money_totals())


def country_tier_totals(raw: DataFrame) -> DataFrame:
    """Lines, sales and net income per (Country, tiered discount)."""
    return with_amounts(raw).groupBy("Country", "reduction").agg(*_money_totals())


def customer_totals(raw: DataFrame) -> DataFrame:
    """Distinct invoices, lines, sales and net income per CustomerID as stored."""
    return with_amounts(raw).groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").alias("invoices"), *_money_totals())


def country_totals(raw: DataFrame) -> DataFrame:
    """Lines, sales and net income per Country."""
    return with_amounts(raw).groupBy("Country").agg(*_money_totals())


def quarterly_country_totals(raw: DataFrame) -> DataFrame:
    """Lines and sales per (year, quarter, Country) of the invoice day."""
    day = day_of(F.col("InvoiceDate"))
    priced = with_amounts(raw).withColumns({"year": F.year(day), "quarter": F.quarter(day)})
    return priced.groupBy("year", "quarter", "Country").agg(*_money_totals(with_net=False))


def stock_code_totals(raw: DataFrame) -> DataFrame:
    """Lines, units and sales per StockCode as stored."""
    priced = with_amounts(raw).withColumn("units", parse_integer(F.col("Quantity")))
    return priced.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"),
        to_double(F.sum("amount")).alias("total_amount"))


def cancellations_by_country(raw: DataFrame) -> DataFrame:
    """Per Country: lines, cancellation lines (invoice number starting with
    ``C``), their summed amount and their share of the lines."""
    priced = with_amounts(raw).withColumn("cancelled", F.col("InvoiceNo").startswith("C"))
    return (priced.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_lines"),
                 to_double(F.sum(F.when(F.col("cancelled"), F.col("amount"))))
                 .alias("cancelled_amount"))
            .withColumn("cancelled_share", F.col("cancelled_lines") / F.col("lines")))


def file_row_counts(raw: DataFrame) -> DataFrame:
    """Number of lines of each daily file."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))


CONTENT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                   "UnitPrice", "CustomerID", "Country"]


def duplicate_contents(raw: DataFrame) -> DataFrame:
    """Line contents (ignoring file and row index) that occur two or more times,
    with the number of copies and of distinct files holding them."""
    return (raw.groupBy(*CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.size(F.collect_set("source_file")).cast("bigint").alias("files"))
            .filter(F.col("copies") >= 2))


def late_lines_by_file(raw: DataFrame) -> DataFrame:
    """Per daily file: lines, lines dated before the file's day, and the largest delay."""
    file_day = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    delay = F.datediff(file_day, leading_day(F.col("InvoiceDate")))
    late = F.coalesce(delay > 0, F.lit(False))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, delay)).alias("max_days_late"))


_QUANTITY_OK = r"^[+-]?[0-9]+\z"
_PRICE_OK = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_OK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_failure_reasons(quantity: Column, price: Column, date: Column) -> Column:
    """Names of the fields that are missing or do not parse, in field order.

    A field is trimmed of surrounding spaces first.  Quantity must be an
    optional sign and digits, UnitPrice may add a point and digits, and
    InvoiceDate must be a real ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``.
    """
    q, p, d = F.trim(quantity), F.trim(price), F.trim(date)
    date_ok = d.rlike(_DATE_OK) & d.try_cast("timestamp_ntz").isNotNull()
    checks = [("Quantity", q.rlike(_QUANTITY_OK)), ("UnitPrice", p.rlike(_PRICE_OK)),
              ("InvoiceDate", date_ok)]
    flags = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_parse_failures(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing lines with ``reasons``, passing lines) of the raw invoice lines."""
    checked = raw.withColumn("reasons", parse_failure_reasons(
        F.col("Quantity"), F.col("UnitPrice"), F.col("InvoiceDate")))
    failing = checked.filter(F.size("reasons") > 0)
    passing = checked.filter(F.size("reasons") == 0).drop("reasons")
    return failing, passing


def distinct_customers_by_country(raw: DataFrame) -> DataFrame:
    """Lines and an estimate (HyperLogLog++) of distinct CustomerID per Country."""
    return raw.groupBy("Country").agg(
        F.count(F.lit(1)).alias("lines"),
        distinct_estimate("CustomerID").alias("customers"))


def amount_quantiles_by_country(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of amounts per Country.

    ``percentile_approx`` keeps a mergeable sketch per group, so a country
    holding most lines is summarized map-side before the shuffle; its rank
    error is at most ``n / accuracy``.
    """
    priced = with_amounts(raw)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (priced.groupBy("Country")
            .agg(F.count("amount").alias("n"), q.alias("q"))
            .select("Country", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def frequent_values(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` present in at least ``support`` of the rows, with counts.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    value and map task), which meets any approximate-count tolerance.  The
    threshold needs the total row count, a single number fetched first.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("est_lines"))
    total = df.count()
    return counts.filter(F.col("est_lines") >= F.lit(support * total))
