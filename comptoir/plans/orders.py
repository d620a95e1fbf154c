"""Order time periods and state names over the ``shop_orders`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import load_date_label, tumbling
from comptoir.functions.money import to_double
from comptoir.operators import orders
from comptoir.sources.inline import inline_table
from comptoir.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def order_period_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated order's time with its 5-second period."""
    return orders.periods(_orders(spark, folder), "5 seconds", keep_time=True)


ORDER_PERIOD_SECONDS_SQL = """
WITH b AS (SELECT orderdate, time_bucket(INTERVAL '5 seconds', orderdate, TIMESTAMP '1970-01-01')
                  AS start
           FROM shop_orders WHERE orderdate IS NOT NULL)
SELECT orderdate, start, start + INTERVAL '5 seconds' AS "end" FROM b"""


def order_period_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated order's 5-day period."""
    return orders.periods(_orders(spark, folder), "5 days")


ORDER_PERIOD_DAYS_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL '5 days', orderdate, TIMESTAMP '1970-01-01') AS start
           FROM shop_orders WHERE orderdate IS NOT NULL)
SELECT start, start + INTERVAL '5 days' AS "end" FROM b"""


def order_counts_5second(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders in each 5-second period."""
    return orders.counts_per_period(_orders(spark, folder), "5 seconds")


ORDER_COUNTS_5SECOND_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL '5 seconds', orderdate, TIMESTAMP '1970-01-01') AS start
           FROM shop_orders WHERE orderdate IS NOT NULL)
SELECT start, start + INTERVAL '5 seconds' AS "end", count(*) AS n_orders FROM b GROUP BY start"""


def state_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's state with its name from the small state map."""
    return orders.with_state_name(_orders(spark, folder))


STATE_NAME_LOOKUP_SQL = """
SELECT orderid, state,
       CASE state WHEN 'AK' THEN 'Alaska' WHEN 'IL' THEN 'Illinois' WHEN 'KY' THEN 'Kentucky' END
         AS state_name
FROM shop_orders"""


def load_date_labels(spark: SparkSession, folder: str, as_of: date = date(2017, 3, 5)) -> DataFrame:
    """Every dated order with its 5-second and 5-day period and the load date as dd/MM/yyyy."""
    dated = _orders(spark, folder).where(F.col("orderdate").isNotNull())
    return (dated.select("orderid", "orderdate", load_date_label(as_of=F.lit(as_of))
                         .alias("date_lecture"),
                         tumbling(F.col("orderdate"), "5 seconds").alias("periode_secondes"))
            .select("*", tumbling(F.col("orderdate"), "5 days").alias("periode_jour")))


LOAD_DATE_LABELS_SQL = """
WITH b AS (
  SELECT orderid, orderdate,
         time_bucket(INTERVAL '5 seconds', orderdate, TIMESTAMP '1970-01-01') AS s,
         time_bucket(INTERVAL '5 days', orderdate, TIMESTAMP '1970-01-01') AS d
  FROM shop_orders WHERE orderdate IS NOT NULL)
SELECT orderid, orderdate, '05/03/2017' AS date_lecture,
       {'start': s, 'end': s + INTERVAL '5 seconds'} AS periode_secondes,
       {'start': d, 'end': d + INTERVAL '5 days'} AS periode_jour
FROM b"""

#: The four census regions of the United States and their states.
REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}


def region_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and order amounts per region; unknown states form the NULL region.

    Repeated rows of an order count once.  A state matches whatever its case
    and surrounding spaces.
    """
    regions = inline_table(spark, [(state, region) for region, states in REGIONS.items()
                                   for state in states.split()], "code string, region string")
    once = _orders(spark, folder).groupBy("orderid").agg(
        F.max(F.struct("state", "customerid", "totalprice")).alias("o")).select("o.*")
    placed = once.join(regions, F.upper(F.trim("state")) == F.col("code"), "left")
    return placed.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customerid").alias("customers"),
        to_double(F.sum(F.col("totalprice").cast("decimal(27,10)"))).alias("total"))


REGION_ORDER_TOTALS_SQL = f"""
WITH r AS (SELECT unnest(string_split(states, ' ')) AS code, region FROM (VALUES {", ".join(
    f"('{states}', '{region}')" for region, states in REGIONS.items())}) t(states, region)),
o AS (SELECT DISTINCT orderid, state, customerid, totalprice FROM shop_orders)
SELECT region, count(*) AS orders, count(DISTINCT customerid) AS customers,
       CAST(sum(CAST(totalprice AS DECIMAL(27,10))) AS DOUBLE) AS total
FROM o LEFT JOIN r ON upper(trim(state)) = code GROUP BY region"""
