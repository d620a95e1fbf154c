"""Regional sales reports over the order line, order and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import sales
from comptoir.operators.materialize import intermediates_removed, store
from comptoir.plans.sql_snippets import SALES_STAR_CTE
from comptoir.tables import read_table


def joined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their orders and products, with the line amount."""
    return sales.sales_star(read_table(spark, folder, "order_lines"),
                            read_table(spark, folder, "shop_orders"),
                            read_table(spark, folder, "products"))


def state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined order line with its state's total sales (the flagship rows)."""
    return sales.state_sales_rows(joined_sales(spark, folder))


STATE_SALES_SQL = f"""WITH {SALES_STAR_CTE}
SELECT orderlineid, zipcode, productgroupname, state,
       CAST(sum(amount) OVER (PARTITION BY state) AS DOUBLE) AS Ventes_par_departement
FROM joined"""


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per (state, city) of the joined order lines."""
    return sales.revenue_by_city(joined_sales(spark, folder))


CITY_REVENUE_SQL = f"""WITH {SALES_STAR_CTE}
SELECT state, city, CAST(sum(amount) AS DOUBLE) AS revenue FROM joined GROUP BY state, city"""


def state_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines and sales per state."""
    return sales.revenue_by_state(joined_sales(spark, folder))


STATE_REVENUE_TOTALS_SQL = f"""WITH {SALES_STAR_CTE}
SELECT state, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS revenue
FROM joined GROUP BY state"""


def city_share_of_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's sales beside its state's sales and their ratio."""
    return sales.city_share_of_state(joined_sales(spark, folder))


CITY_SHARE_OF_STATE_SQL = f"""WITH {SALES_STAR_CTE},
c AS (SELECT state, city, sum(amount) AS cr FROM joined GROUP BY state, city),
s AS (SELECT state, sum(amount) AS sr FROM joined GROUP BY state)
SELECT c.state, c.city, CAST(cr AS DOUBLE) AS city_revenue, CAST(sr AS DOUBLE) AS state_revenue,
       CASE WHEN sr <> 0 THEN CAST(cr AS DOUBLE) / CAST(sr AS DOUBLE) END AS share
FROM c JOIN s ON c.state IS NOT DISTINCT FROM s.state"""


def product_group_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines and sales per (state, product group)."""
    return sales.revenue_by_state_and_group(joined_sales(spark, folder))


PRODUCT_GROUP_STATE_SALES_SQL = f"""WITH {SALES_STAR_CTE}
SELECT state, productgroupname, count(*) AS lines, CAST(sum(amount) AS DOUBLE) AS revenue
FROM joined GROUP BY state, productgroupname"""


def campaign_revenue_5day(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines and sales per (campaign, 5-day period of the order date)."""
    return sales.revenue_by_campaign_period(joined_sales(spark, folder), "5 days")


CAMPAIGN_REVENUE_5DAY_SQL = f"""WITH {SALES_STAR_CTE},
b AS (SELECT *, time_bucket(INTERVAL '5 days', orderdate, TIMESTAMP '1970-01-01') AS start
      FROM joined WHERE orderdate IS NOT NULL)
SELECT campaignid, start, start + INTERVAL '5 days' AS "end", count(*) AS lines,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM b GROUP BY campaignid, start"""


def approx_distinct_products_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Joined lines and an estimate of distinct products per state."""
    return sales.distinct_products_by_state(joined_sales(spark, folder))


def unmatched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines the sales joins drop, with the reason."""
    return sales.unmatched_lines(read_table(spark, folder, "order_lines"),
                                 read_table(spark, folder, "shop_orders"),
                                 read_table(spark, folder, "products"))


UNMATCHED_ORDER_LINES_SQL = """
SELECT orderlineid, orderid, productid,
       CASE WHEN orderid IS NULL OR orderid NOT IN (SELECT orderid FROM shop_orders)
            THEN 'no_order' ELSE 'no_product' END AS reason
FROM order_lines l
WHERE orderid IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orderid = l.orderid)
   OR productid IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = l.productid)"""


def order_line_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a missing, non-positive or inconsistent total price."""
    return sales.line_amount_check(read_table(spark, folder, "order_lines"))


ORDER_LINE_AMOUNT_CHECK_SQL = """
WITH c AS (
  SELECT orderlineid, orderid, unitprice, numunits, totalprice,
         CAST(unitprice AS DECIMAL(27,10)) * CAST(numunits AS DECIMAL(10,0)) AS e
  FROM order_lines),
r AS (
  SELECT orderlineid, orderid, unitprice, numunits, totalprice,
         CAST(round(e, 2) AS DOUBLE) AS expected,
         CASE WHEN unitprice IS NULL OR numunits IS NULL OR totalprice IS NULL THEN 'missing'
              WHEN totalprice <= 0 THEN 'non_positive'
              WHEN abs(CAST(totalprice AS DECIMAL(27,10)) - e) > 0.005 THEN 'mismatch'
         END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL"""


def order_header_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's header totals beside the count and sum of its lines."""
    return sales.header_line_check(read_table(spark, folder, "shop_orders"),
                                   read_table(spark, folder, "order_lines"))


ORDER_HEADER_LINE_CHECK_SQL = """
WITH h AS (SELECT orderid, max(totalprice) AS header_totalprice,
                  max(numorderlines) AS header_numorderlines
           FROM shop_orders GROUP BY orderid),
     l AS (SELECT orderid, count(*) AS line_count,
                  sum(CAST(totalprice AS DECIMAL(27,10))) AS line_dec
           FROM order_lines GROUP BY orderid)
SELECT h.orderid, header_totalprice, header_numorderlines,
       coalesce(line_count, 0) AS line_count, CAST(line_dec AS DOUBLE) AS line_total
FROM h LEFT JOIN l ON h.orderid = l.orderid"""


#: The reports written by ``all_sales_reports``, each a function of the joined rows.
JOINED_REPORTS = {
    "city_revenue": sales.revenue_by_city,
    "state_revenue_totals": sales.revenue_by_state,
    "product_group_state_sales": sales.revenue_by_state_and_group,
    "campaign_revenue_5day": sales.revenue_by_campaign_period,
    "approx_distinct_products_by_state": sales.distinct_products_by_state,
    "state_sales": sales.with_state_totals,
    "city_share_of_state": sales.city_share_of_state,
}


def all_sales_reports(spark: SparkSession, folder: str, output: str,
                      fmt: str = "parquet") -> dict[str, DataFrame]:
    """Join the sales tables once and write every sales report under ``output``.

    The narrow joined rows are stored in the checkpoint folder, so the join
    of order lines, orders and products runs once for all reports instead of
    once per report.  Each report goes to ``<output>/<name>`` (an existing
    folder is an error) and is returned as read back.
    """
    written = {}
    with intermediates_removed(spark):
        joined = store(joined_sales(spark, folder).select(
            "orderlineid", "productid", "state", "city", "zipcode", "campaignid", "orderdate",
            "productgroupname", "amount"), "joined-sales")
        for name, report in JOINED_REPORTS.items():
            target = f"{output.rstrip('/')}/{name}"
            report(joined).write.format(fmt).save(target)
            written[name] = spark.read.format(fmt).load(target)
    return written
