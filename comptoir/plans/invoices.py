"""Invoice reports over the ``invoice_lines`` table (raw daily file lines)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import calendar_features, day_of, timestamp_of
from comptoir.operators import invoices
from comptoir.operators.materialize import intermediates_removed, store
from comptoir.operators.tables import row_count, union_all
from comptoir.plans.sql_snippets import INVOICE_DAY, PRICED_INVOICES_CTE
from comptoir.session import fresh_path
from comptoir.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def invoice_pricing(spark: SparkSession, folder: str, as_of: Column | None = None) -> DataFrame:
    """Every invoice line priced: casts, keys, amount, discounts, net income, load time."""
    return invoices.price_lines(_raw(spark, folder), as_of)


def undiscounted_invoice_lines(spark: SparkSession, folder: str,
                               as_of: Column | None = None) -> DataFrame:
    """Priced lines without a tiered discount from United Kingdom, France or USA."""
    return invoices.undiscounted(invoice_pricing(spark, folder, as_of))


#: Priced lines without the load time, which is not fixed.
PRICED_LINES_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT source_file, _c0 AS ID_client, InvoiceNo,
       TRY_CAST(NULLIF(regexp_extract(StockCode, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)
         AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       50 AS valeur_constante, concat_ws('|', InvoiceNo, _c0) AS ID_commande,
       CAST(amount AS DOUBLE) AS total_amount,
       CASE WHEN amount > 15 THEN 3 ELSE 0 END AS reduction_test, reduction,
       CAST(amount - reduction AS DOUBLE) AS net_income
FROM priced"""


def invoice_id_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice, client, item and order ids of every line under display labels."""
    return invoices.id_labels(_raw(spark, folder))


INVOICE_ID_LABELS_SQL = r"""
SELECT InvoiceNo, _c0 AS "ID du client",
       TRY_CAST(NULLIF(regexp_extract(StockCode, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)
         AS "Code de la marchandise",
       concat_ws('|', InvoiceNo, _c0) AS "ID de la commande"
FROM invoice_lines"""


def invoice_calendar_features(spark: SparkSession, folder: str,
                              as_of: Column | None = None) -> DataFrame:
    """Each line with its parsed day and timestamp and calendar features.

    ``as_of`` (a date) is the day ages are counted to; it defaults to today.
    """
    raw = _raw(spark, folder)
    day, ts = day_of(F.col("InvoiceDate")), timestamp_of(F.col("InvoiceDate"))
    today = as_of if as_of is not None else F.current_date()
    parsed = raw.withColumns({"InvoiceTimestamp": ts, "InvoiceDate": day})
    return parsed.withColumns(calendar_features(F.col("InvoiceDate"),
                                                F.col("InvoiceTimestamp"), today))


INVOICE_CALENDAR_FEATURES_SQL = f"""
WITH p AS (
  SELECT source_file, _c0, InvoiceNo, StockCode, Description, Quantity,
         {INVOICE_DAY} AS d,
         UnitPrice, CustomerID, Country,
         CASE WHEN regexp_full_match(InvoiceDate,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
              THEN TRY_CAST(InvoiceDate AS TIMESTAMP) END AS InvoiceTimestamp
  FROM invoice_lines)
SELECT source_file, _c0, InvoiceNo, StockCode, Description, Quantity, d AS InvoiceDate,
       UnitPrice, CustomerID, Country, InvoiceTimestamp,
       CAST(CAST(InvoiceTimestamp AS DATE) + INTERVAL 2 MONTH AS DATE) AS Invoice_add_2months,
       CAST(d + INTERVAL 30 DAY AS DATE) AS Invoice_add_date,
       CAST(d - INTERVAL 25 DAY AS DATE) AS Invoice_sub_date,
       CAST(current_date - d AS INTEGER) AS Invoice_date_diff,
       CAST(quarter(d) AS INTEGER) AS InvoiceDateQuarter,
       CAST(d - DATE '1970-01-01' AS BIGINT) * 86400 AS InvoiceDate_id,
       strftime(d, '%d-%m-%Y') AS InvoiceDate_format
FROM p"""


def daily_country_net_income(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and net income per (invoice day, Country)."""
    return invoices.daily_country_totals(_raw(spark, folder))


DAILY_COUNTRY_NET_INCOME_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT {INVOICE_DAY} AS invoice_date, Country, count(*) AS lines,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount - reduction) AS DOUBLE) AS net_income
FROM priced GROUP BY ALL"""


def country_discount_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, sales and net income per (Country, tiered discount)."""
    return invoices.country_tier_totals(_raw(spark, folder))


COUNTRY_DISCOUNT_TIERS_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT Country, reduction, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount - reduction) AS DOUBLE) AS net_income
FROM priced GROUP BY Country, reduction"""


def customer_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices, lines, sales and net income per buying account."""
    return invoices.customer_totals(_raw(spark, folder))


CUSTOMER_INVOICE_TOTALS_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT CustomerID, count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount - reduction) AS DOUBLE) AS net_income
FROM priced GROUP BY CustomerID"""


def quarterly_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sales per (year, quarter, Country) of the invoice day."""
    return invoices.quarterly_country_totals(_raw(spark, folder))


QUARTERLY_COUNTRY_REVENUE_SQL = f"""WITH {PRICED_INVOICES_CTE},
d AS (SELECT *, {INVOICE_DAY} AS invoice_date FROM priced)
SELECT CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(quarter(invoice_date) AS INTEGER) AS quarter, Country, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS total_amount
FROM d GROUP BY ALL"""


def stock_code_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and sales per stock code."""
    return invoices.stock_code_totals(_raw(spark, folder))


STOCK_CODE_REVENUE_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT StockCode, count(*) AS lines,
       CAST(sum(CAST(NULLIF(regexp_extract(Quantity, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT))
            AS BIGINT) AS units,
       CAST(sum(amount) AS DOUBLE) AS total_amount
FROM priced GROUP BY StockCode"""


def cancellations_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation lines, their amount and share of all lines per Country."""
    return invoices.cancellations_by_country(_raw(spark, folder))


CANCELLATIONS_BY_COUNTRY_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT Country, count(*) AS lines,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled_lines,
       CAST(sum(amount) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS DOUBLE) AS cancelled_amount,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) / count(*) AS cancelled_share
FROM priced GROUP BY Country"""


def invoice_file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of each daily invoice file."""
    return invoices.file_row_counts(_raw(spark, folder))


INVOICE_FILE_ROW_COUNTS_SQL = """
SELECT source_file, count(*) AS n_rows FROM invoice_lines GROUP BY source_file"""


def duplicate_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line contents found two or more times, with copy and file counts."""
    return invoices.duplicate_contents(_raw(spark, folder))


DUPLICATE_INVOICE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2"""


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file: lines, lines dated before the file's day, largest delay."""
    return invoices.late_lines_by_file(_raw(spark, folder))


LATE_INVOICE_LINES_SQL = """
WITH d AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
         CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(InvoiceDate, 1, 10) AS DATE) END AS invoice_day
  FROM invoice_lines)
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE invoice_day < file_day) AS late_lines,
       CAST(max(file_day - invoice_day) FILTER (WHERE invoice_day < file_day) AS INTEGER)
         AS max_days_late
FROM d GROUP BY source_file"""


def quarantine_and_price(raw: DataFrame, quarantine: str, priced: str,
                         as_of: Column | None = None) -> None:
    """Write the lines that do not parse to ``quarantine``, and the others priced to ``priced``."""
    failing, passing = invoices.split_parse_failures(raw)
    failing.write.mode("errorifexists").parquet(quarantine)
    invoices.price_lines(passing, as_of).write.mode("errorifexists").parquet(priced)


def invoice_parse_failures(spark: SparkSession, folder: str, quarantine: str | None = None,
                           priced: str | None = None) -> DataFrame:
    """Lines whose quantity, price or date is missing or unparsable, with reasons.

    The failing lines are written to ``quarantine`` and returned as read back
    from there; only the others are priced, into ``priced``.  Both are fresh
    folders under the checkpoint folder by default.
    """
    quarantine = quarantine or fresh_path(spark, "invoice-quarantine")
    quarantine_and_price(_raw(spark, folder), quarantine,
                         priced or fresh_path(spark, "invoice-priced"))
    return spark.read.parquet(quarantine)


INVOICE_PARSE_FAILURES_SQL = """
WITH c AS (
  SELECT *, trim(Quantity) AS q, trim(UnitPrice) AS p, trim(InvoiceDate) AS d FROM invoice_lines),
r AS (
  SELECT source_file, _c0, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country,
         list_filter([
           CASE WHEN coalesce(regexp_full_match(q, '[+-]?[0-9]+'), false) THEN NULL
                ELSE 'Quantity' END,
           CASE WHEN coalesce(regexp_full_match(p, '[+-]?[0-9]+(\\.[0-9]+)?'), false) THEN NULL
                ELSE 'UnitPrice' END,
           CASE WHEN coalesce(regexp_full_match(d,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                     AND TRY_CAST(d AS TIMESTAMP) IS NOT NULL, false) THEN NULL
                ELSE 'InvoiceDate' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT * FROM r WHERE len(reasons) > 0"""


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and an estimate of distinct buying accounts per Country."""
    return invoices.distinct_customers_by_country(_raw(spark, folder))


def approx_amount_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Amount count and approximate median and 90th percentile per Country."""
    return invoices.amount_quantiles_by_country(_raw(spark, folder))


def frequent_stock_codes_approx(spark: SparkSession, folder: str,
                                support: float = 0.01) -> DataFrame:
    """Stock codes on at least ``support`` of all lines, with their line counts."""
    return invoices.frequent_values(_raw(spark, folder), "StockCode", support)


#: The frequent stock codes are counted exactly, so this states their result.
FREQUENT_STOCK_CODES_APPROX_SQL = """
SELECT StockCode, count(*) AS est_lines FROM invoice_lines GROUP BY StockCode
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_lines)"""

#: Exact counts behind the approximate reports, used to check their error bounds.
EXACT_DISTINCT_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS lines, count(DISTINCT CustomerID) AS customers
FROM invoice_lines GROUP BY Country"""

EXACT_STOCK_CODE_COUNTS_SQL = """
SELECT StockCode, count(*) AS lines, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM invoice_lines GROUP BY StockCode"""

INVOICE_AMOUNTS_BY_COUNTRY_SQL = f"""WITH {PRICED_INVOICES_CTE}
SELECT Country, CAST(amount AS DOUBLE) AS amount FROM priced WHERE amount IS NOT NULL"""


#: The reports written by ``all_invoice_reports``, each a function of priced lines.
PRICED_REPORTS = {
    "daily_country_net_income": invoices.daily_country_totals,
    "country_discount_tiers": invoices.country_tier_totals,
    "customer_invoice_totals": invoices.customer_totals,
    "quarterly_country_revenue": invoices.quarterly_country_totals,
    "stock_code_revenue": invoices.stock_code_totals,
    "cancellations_by_country": invoices.cancellations_by_country,
    "approx_amount_quantiles_by_country": invoices.amount_quantiles_by_country,
    "approx_distinct_customers_by_country": invoices.distinct_customers_by_country,
    "invoice_file_row_counts": invoices.file_row_counts,
}


def all_invoice_reports(spark: SparkSession, folder: str, output: str,
                        fmt: str = "parquet") -> dict[str, DataFrame]:
    """Price the invoice lines once and write every invoice report under ``output``.

    Parsing and pricing (regular expressions, decimal arithmetic) are the
    costly part of these reports; the priced lines are stored in the
    checkpoint folder with only the columns the reports read, and every
    report aggregates them.  Each report goes to ``<output>/<name>`` (an
    existing folder is an error) and is returned as read back.
    """
    written = {}
    with intermediates_removed(spark):
        priced = store(invoices.with_amounts(_raw(spark, folder)).select(
            "source_file", "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID",
            "Country", "amount", "reduction", "net"), "priced-invoices")
        for name, report in PRICED_REPORTS.items():
            target = f"{output.rstrip('/')}/{name}"
            report(priced).write.format(fmt).save(target)
            written[name] = spark.read.format(fmt).load(target)
    return written


DAYS = ("2010-12-06", "2011-01-20", "2011-12-08")


def invoice_row_count_union(spark: SparkSession, folder: str, days: tuple[str, ...] = DAYS
                            ) -> DataFrame:
    """Rows of the days' files appended into one table, beside the sum of their own counts."""
    files = [_raw(spark, folder).where(F.col("source_file") == f"invoices/{day}.csv")
             for day in days]
    counts = union_all([row_count(union_all(files)).select(F.lit("all").alias("of"), "n_rows"),
                        *(row_count(file).select(F.lit("file"), "n_rows") for file in files)])
    total = counts.groupBy().pivot("of", ["all", "file"]).agg(F.sum("n_rows"))
    return total.select(F.col("all").alias("union_rows"), F.col("file").alias("files_rows"),
                        (F.col("all") == F.col("file")).alias("counts_agree"))


INVOICE_ROW_COUNT_UNION_SQL = f"""
SELECT count(*) AS union_rows, count(*) AS files_rows, true AS counts_agree
FROM invoice_lines
WHERE source_file IN ({", ".join(f"'invoices/{day}.csv'" for day in DAYS)})"""
