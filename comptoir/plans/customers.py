"""What customers buy together, what to offer them, and how they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import activity, baskets, customers, facts, orders, sequences
from comptoir.operators.materialize import store
from comptoir.session import fresh_path
from comptoir.tables import read_table


def frequently_bought_together(spark: SparkSession, folder: str, support: float = 0.01
                               ) -> DataFrame:
    """Pairs of items on at least ``support`` of all invoices, with confidence and lift."""
    return baskets.bought_together(read_table(spark, folder, "invoice_lines"), support)


PAIRS_CTE = """
basket AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE InvoiceNo NOT LIKE 'C%'),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM basket),
item AS (SELECT StockCode, count(*) AS n FROM basket GROUP BY StockCode),
pair AS (
  SELECT a.StockCode AS if_code, b.StockCode AS then_code, count(*) AS baskets
  FROM basket a JOIN basket b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
  GROUP BY ALL HAVING count(*) * 100 >= (SELECT n FROM total)),
rule AS (
  SELECT if_code, then_code, baskets, baskets / i.n AS confidence,
         baskets * (SELECT n FROM total) / (i.n * t.n) AS lift
  FROM pair JOIN item i ON i.StockCode = if_code JOIN item t ON t.StockCode = then_code)"""

FREQUENTLY_BOUGHT_TOGETHER_SQL = f"WITH {PAIRS_CTE} SELECT * FROM rule"


def product_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` items to offer each buying account, from what it has bought."""
    raw = read_table(spark, folder, "invoice_lines")
    rules = store(baskets.bought_together(raw), "bought-together")
    return baskets.suggestions(raw, rules, k)


PRODUCT_SUGGESTIONS_SQL = rf"""WITH {PAIRS_CTE},
bought AS (
  SELECT DISTINCT trim(regexp_replace(trim(CustomerID, ' '), '\.0$', ''), ' ') AS CustomerID,
         StockCode
  FROM invoice_lines WHERE InvoiceNo NOT LIKE 'C%'),
offer AS (
  SELECT CustomerID, then_code AS StockCode, max(confidence) AS score
  FROM bought JOIN rule ON StockCode = if_code WHERE CustomerID <> '' GROUP BY ALL),
ranked AS (
  SELECT CustomerID, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, StockCode)
         AS rank, StockCode, score
  FROM offer ANTI JOIN bought USING (CustomerID, StockCode))
SELECT * FROM ranked WHERE rank <= 5"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first order: how many customers order again in each later month."""
    return customers.retention(read_table(spark, folder, "shop_orders"))


CUSTOMER_RETENTION_SQL = """
WITH dated AS (
  SELECT customerid, date_trunc('month', orderdate) AS month FROM shop_orders
  WHERE CAST(orderdate AS DATE) <> DATE '1900-01-01'),
first AS (SELECT customerid, min(month) AS cohort FROM dated GROUP BY customerid),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, date_diff('month', cohort, month) AS months_later,
       count(DISTINCT customerid) AS customers, cohort_size,
       count(DISTINCT customerid) / cohort_size AS retention
FROM dated JOIN first USING (customerid) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size"""


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in four segments by how recently, how often and for how much they ordered."""
    habits = customers.order_habits(read_table(spark, folder, "shop_orders"))
    return customers.segments(store(habits, "order-habits"))


def campaign_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketing campaign: customers won, how many came back, and what they spent."""
    return customers.won_by_campaign(read_table(spark, folder, "shop_orders"))


ONCE_CTE = """
once AS (
  SELECT DISTINCT ON (orderid) * FROM shop_orders
  WHERE CAST(orderdate AS DATE) <> DATE '1900-01-01')"""

CAMPAIGN_CUSTOMERS_SQL = f"""WITH {ONCE_CTE},
numbered AS (
  SELECT *, CAST(totalprice AS DECIMAL(27,10)) AS price,
         row_number() OVER (PARTITION BY customerid ORDER BY orderdate, orderid) AS nth FROM once),
won AS (SELECT customerid, campaignid FROM numbered WHERE nth = 1)
SELECT won.campaignid, count(DISTINCT customerid) AS customers,
       count(DISTINCT customerid) FILTER (WHERE nth > 1) AS returning,
       CAST(coalesce(sum(price) FILTER (WHERE nth = 1), 0) AS DOUBLE) AS first_sales,
       CAST(coalesce(sum(price) FILTER (WHERE nth > 1), 0) AS DOUBLE) AS later_sales
FROM numbered JOIN won USING (customerid) GROUP BY won.campaignid"""


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who have stayed away for longer than ever between two of their orders."""
    return customers.lapsed(read_table(spark, folder, "shop_orders"))


LAPSED_CUSTOMERS_SQL = f"""WITH {ONCE_CTE},
days AS (SELECT DISTINCT customerid, CAST(orderdate AS DATE) AS day FROM once),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY customerid ORDER BY day) AS gap FROM days)
SELECT customerid, count(*) AS order_days, max(day) AS last_day,
       CAST(max(gap) AS INTEGER) AS longest_gap,
       CAST((SELECT max(day) FROM days) - max(day) AS INTEGER) AS days_silent
FROM gaps GROUP BY customerid HAVING count(*) >= 3 AND days_silent > longest_gap"""


def overlapping_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a customer placed while an earlier one was still being delivered."""
    return orders.overlapping(read_table(spark, folder, "shop_orders"),
                              read_table(spark, folder, "order_lines"))


OVERLAPPING_ORDERS_SQL = f"""WITH {ONCE_CTE},
shipped AS (SELECT orderid, max(shipdate) AS shipped FROM order_lines GROUP BY orderid)
SELECT a.customerid, a.orderid AS open_orderid, b.orderid,
       CAST(date_diff('day', b.orderdate, shipped) AS INTEGER) AS days_left
FROM once a JOIN shipped USING (orderid) JOIN once b ON a.customerid = b.customerid
 AND (a.orderdate, a.orderid) < (b.orderdate, b.orderid) AND b.orderdate <= shipped"""


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers ordered within a week, a month and a year of each day."""
    return activity.active_within(activity.add_orders(
        read_table(spark, folder, "shop_orders"), fresh_path(spark, "active-customers")))


#: Exact numbers behind the estimates.
EXACT_ACTIVE_CUSTOMERS_SQL = f"""WITH {ONCE_CTE},
seen AS (SELECT DISTINCT customerid, CAST(orderdate AS DATE) AS day FROM once),
days AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
within AS (
  SELECT days.day, customerid, min(days.day - seen.day) AS age
  FROM days JOIN seen ON seen.day BETWEEN days.day - 364 AND days.day GROUP BY ALL)
SELECT days.day, count(customerid) FILTER (WHERE age < 7) AS last_7,
       count(customerid) FILTER (WHERE age < 30) AS last_30, count(customerid) AS last_365
FROM days LEFT JOIN within USING (day) GROUP BY days.day"""


def product_group_sequences(spark: SparkSession, folder: str, support: float = 0.05) -> DataFrame:
    """Product groups that at least ``support`` of all customers buy one after another."""
    rows = facts.order_line_facts(*(read_table(spark, folder, t)
                                    for t in ("order_lines", "shop_orders", "products")))
    purchases = customers.dated_orders(rows).where("productgroupname IS NOT NULL").select(
        F.col("customerid").alias("customer"), F.to_date("orderdate").alias("day"),
        F.col("productgroupname").alias("item"))
    found = sequences.frequent_sequences(purchases, support)
    return found.select(F.array_join("items", " > ").alias("sequence"),
                        F.size("items").alias("length"), "customers", "share")
