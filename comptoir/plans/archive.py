"""Clean, stored tables: the invoice archive and the sales table, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import archive, facts
from comptoir.session import fresh_path
from comptoir.tables import read_table


def invoice_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all daily invoice files into a fresh archive and return its lines."""
    return archive.load_archive(read_table(spark, folder, "invoice_lines"),
                                fresh_path(spark, "invoice-archive"),
                                fresh_path(spark, "invoice-quarantine"))


ARCHIVE_CTE = r"""
trimmed AS (
  SELECT NULLIF(trim(InvoiceNo, ' '), '') AS InvoiceNo, NULLIF(trim(StockCode, ' '), '') AS StockCode,
         NULLIF(trim(Description, ' '), '') AS Description, trim(Quantity, ' ') AS q,
         trim(UnitPrice, ' ') AS p, trim(InvoiceDate, ' ') AS d,
         NULLIF(trim(regexp_replace(trim(CustomerID, ' '), '\.0$', ''), ' '), '') AS CustomerID,
         upper(NULLIF(trim(Country, ' '), '')) AS Country
  FROM invoice_lines),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0+)?')
                 THEN TRY_CAST(split_part(q, '.', 1) AS BIGINT) END AS Quantity,
         CASE WHEN regexp_full_match(p, '[+-]?[0-9]+([.,][0-9]+)?')
              THEN TRY_CAST(replace(p, ',', '.') AS DOUBLE) END AS UnitPrice,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(d AS TIMESTAMP)
              WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(d, '%m/%d/%Y %H:%M') END AS invoice_time
  FROM trimmed),
archive AS (
  SELECT DISTINCT CAST(invoice_time AS DATE) AS invoice_day, InvoiceNo, StockCode, Description,
         Quantity, invoice_time, UnitPrice, CustomerID, Country
  FROM typed
  WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND invoice_time IS NOT NULL)"""

INVOICE_ARCHIVE_LOAD_SQL = f"WITH {ARCHIVE_CTE} SELECT * FROM archive"


def cancelled_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Each cancelled invoice line with the purchase that it most likely reverses."""
    return archive.cancelled_purchases(
        archive.archive_lines(read_table(spark, folder, "invoice_lines")))


CANCELLED_PURCHASES_SQL = f"""WITH {ARCHIVE_CTE},
cancelled AS (
  SELECT row_number() OVER () AS id, InvoiceNo, StockCode, CustomerID, invoice_day,
         -Quantity AS units
  FROM archive WHERE InvoiceNo LIKE 'C%' AND Quantity < 0),
ranked AS (
  SELECT c.*, b.InvoiceNo AS purchase_no,
         date_diff('day', b.invoice_day, c.invoice_day) AS days_kept,
         row_number() OVER (PARTITION BY id ORDER BY b.invoice_day DESC NULLS LAST,
                            b.InvoiceNo DESC) AS nth
  FROM cancelled c LEFT JOIN (SELECT * FROM archive WHERE InvoiceNo NOT LIKE 'C%') b
    ON b.StockCode = c.StockCode AND b.CustomerID = c.CustomerID AND b.Quantity >= c.units
       AND b.invoice_day <= c.invoice_day)
SELECT InvoiceNo, StockCode, CustomerID, invoice_day, units, purchase_no, days_kept
FROM ranked WHERE nth = 1"""


def load_order_line_facts(lines: DataFrame, orders: DataFrame, products: DataFrame, output: str,
                          conflicts_output: str) -> DataFrame:
    """Write the sales table by order month, and the products whose rows disagree.

    A rerun replaces both outputs.  Returns the written table.
    """
    rows = facts.order_line_facts(lines, orders, products)
    facts.conflicting_products(products).write.mode("overwrite").parquet(conflicts_output)
    (rows.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month")
     .parquet(output))
    written = lines.sparkSession.read.schema(rows.schema).parquet(output)
    return written.select(*rows.columns)


def order_line_facts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines with their orders and products into a fresh sales table."""
    tables = [read_table(spark, folder, t) for t in ("order_lines", "shop_orders", "products")]
    return load_order_line_facts(*tables, fresh_path(spark, "order-line-facts"),
                                 fresh_path(spark, "product-conflicts"))


ORDER_LINE_FACTS_SQL = """
WITH l AS (
  SELECT DISTINCT orderlineid, orderid, regexp_replace(productid, '^0+', '') AS productid,
         numunits, totalprice FROM order_lines),
o AS (
  SELECT DISTINCT orderid, customerid, orderdate, upper(trim(state, ' ')) AS state,
         upper(trim(city, ' ')) AS city FROM shop_orders),
entries AS (
  SELECT DISTINCT regexp_replace(productid, '^0+', '') AS productid,
         upper(trim(productgroupname, ' ')) AS productgroupname, fullprice FROM products),
p AS (
  SELECT productid, CASE WHEN count(*) = 1 THEN 'ok' ELSE 'conflict' END AS product_match,
         CASE WHEN count(*) = 1 THEN min(productgroupname) END AS productgroupname,
         CASE WHEN count(*) = 1 THEN min(fullprice) END AS fullprice
  FROM entries GROUP BY productid)
SELECT orderlineid, l.orderid, customerid, orderdate,
       CAST(date_trunc('month', orderdate) AS DATE) AS order_month, state, city, l.productid,
       productgroupname, fullprice, coalesce(product_match, 'none') AS product_match, numunits,
       CAST(round(CAST(numunits AS DECIMAL(10,0)) * CAST(totalprice AS DECIMAL(27,10)), 3)
            AS DOUBLE) AS amount
FROM l LEFT JOIN o ON l.orderid = o.orderid LEFT JOIN p ON l.productid = p.productid"""
