"""Regional sales: order lines joined to their orders and products.

The join is the star of the sales reports: every order line meets its order
(on ``orderid``) and its product (on ``productid`` compared as exact text).
Both joins are inner: NULL or unmatched keys drop out and repeated keys on
either side multiply rows.  The amount of a joined line is the line's units
times the line's price, rounded half up to 3 places in decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.dates import tumbling
from comptoir.functions.money import LINE_PRICE_TYPE as LINE_PRICE
from comptoir.functions.money import UNITS_TYPE as UNITS
from comptoir.functions.money import sales_amount, to_double
from comptoir.operators.materialize import store
from comptoir.operators.tables import distinct_estimate

STATE_TOTAL = "Ventes_par_departement"


def _orders(orders: DataFrame) -> DataFrame:
    """Order columns used by the reports; the order's own price and units are
    renamed away so the line's values are the ones summed."""
    return orders.select(
        F.col("orderid").try_cast("bigint").alias("orderid"),
        "state", "city", "zipcode", "campaignid", "orderdate",
        F.col("totalprice").alias("totalprice_order"),
        F.col("numunits").alias("numunits_order"),
    )


def sales_star(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines inner-joined to orders and products, with the line amount.

    Works for typed tables and for all-text files alike: ids, units and
    prices are converted with ``try_cast`` (a value that does not parse
    becomes NULL), so ``orderid`` compares as a number and ``productid`` as text.
    The planner and adaptive execution pick the join strategy from sizes.
    """
    line = lines.select(
        F.col("orderlineid").try_cast("bigint").alias("orderlineid"),
        F.col("orderid").try_cast("bigint").alias("orderid"),
        F.col("productid").cast("string").alias("productid"),
        sales_amount(F.col("numunits"), F.col("totalprice")).alias("amount"),
    )
    product = products.select(F.col("productid").cast("string").alias("productid"),
                              "productgroupname")
    return line.join(_orders(orders), "orderid").join(product, "productid")


def _revenue(amount: str = "amount"):
    return to_double(F.sum(amount))


def state_sales_rows(joined: DataFrame) -> DataFrame:
    """Every joined line with the total sales of its state.

    Equivalent to ``sum(amount) OVER (PARTITION BY state)`` but without
    sending each state to a single task.  The joined rows are stored once as
    Parquet in the checkpoint folder (the join runs once and its lineage is
    cut) for ``with_state_totals``.
    """
    rows = joined.select("orderlineid", "zipcode", "productgroupname", "state", "amount")
    return with_state_totals(store(rows, "state-sales-rows"))


def with_state_totals(rows: DataFrame) -> DataFrame:
    """The same over joined rows that are stored already.

    The totals are aggregated with map-side partial sums, stored too, and
    joined back null-safely (NULL states form one group).  The planner knows
    the stored files' size and broadcasts them only if small.
    """
    totals = rows.groupBy("state").agg(F.sum("amount").alias("state_total"))
    totals = totals.withColumnRenamed("state", "total_state")
    totals = store(totals, "state-sales-totals")
    out = rows.join(totals, rows.state.eqNullSafe(totals.total_state))
    return out.select("orderlineid", "zipcode", "productgroupname", "state",
                      to_double(F.col("state_total")).alias(STATE_TOTAL))


def revenue_by_city(joined: DataFrame) -> DataFrame:
    """One row per (state, city) with the sum of amounts."""
    return joined.groupBy("state", "city").agg(_revenue().alias("revenue"))


def revenue_by_state(joined: DataFrame) -> DataFrame:
    """One row per state: joined lines and summed amount."""
    return joined.groupBy("state").agg(F.count(F.lit(1)).alias("lines"),
                                       _revenue().alias("revenue"))


def city_share_of_state(joined: DataFrame) -> DataFrame:
    """Each city's revenue beside its state's revenue and their ratio.

    The city revenues are aggregated once (map-side partial sums) and stored;
    the state totals are summed from the stored city rows, stored, and joined
    back null-safely, so no task ever holds all rows of a large state and the join of
    the sales tables runs once.
    """
    cities = store(joined.groupBy("state", "city").agg(F.sum("amount").alias("city_dec")),
                   "city-revenue")
    states = (cities.groupBy("state").agg(F.sum("city_dec").alias("state_dec"))
              .withColumnRenamed("state", "total_state"))
    states = store(states, "state-revenue")
    both = cities.join(states, cities.state.eqNullSafe(states.total_state))
    return both.select(
        "state", "city",
        to_double(F.col("city_dec")).alias("city_revenue"),
        to_double(F.col("state_dec")).alias("state_revenue"),
        F.when(F.col("state_dec") != 0,
               to_double(F.col("city_dec")) / to_double(F.col("state_dec"))).alias("share"),
    )


def revenue_by_state_and_group(joined: DataFrame) -> DataFrame:
    """One row per (state, productgroupname): lines and revenue."""
    return joined.groupBy("state", "productgroupname").agg(
        F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"))


def revenue_by_campaign_period(joined: DataFrame, duration: str = "5 days") -> DataFrame:
    """One row per (campaignid, tumbling period of orderdate); NULL dates dropped."""
    dated = joined.filter(F.col("orderdate").isNotNull())
    return (dated.groupBy("campaignid", tumbling(F.col("orderdate"), duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"))
            .select("campaignid", F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                    "lines", "revenue"))


def distinct_products_by_state(joined: DataFrame) -> DataFrame:
    """Joined lines and an estimate of distinct products per state (HyperLogLog)."""
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        distinct_estimate("productid").alias("products"))


def unmatched_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines the inner joins drop, with ``reason`` ``no_order`` or ``no_product``.

    Semi and anti joins cannot multiply lines, however often an order or
    product is repeated, and adaptive execution can split their hot keys.
    """
    order_keys = orders.select(F.col("orderid").try_cast("bigint").alias("orderid"))
    product_keys = products.select(F.col("productid").cast("string").alias("productid"))
    line = lines.select(F.col("orderlineid").try_cast("bigint").alias("orderlineid"),
                        F.col("orderid").try_cast("bigint").alias("orderid"),
                        F.col("productid").cast("string").alias("productid"))
    columns = ("orderlineid", "orderid", "productid")
    no_order = line.join(order_keys, "orderid", "left_anti").select(
        *columns, F.lit("no_order").alias("reason"))
    no_product = (line.join(order_keys, "orderid", "left_semi")
                  .join(product_keys, "productid", "left_anti")
                  .select(*columns, F.lit("no_product").alias("reason")))
    return no_order.union(no_product)


def header_line_check(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct order's header totals beside the count and sum of its lines.

    Identical repeated order rows count once; lines are aggregated per order
    before the join, so only one row per order meets one row of line totals.
    """
    headers = orders.groupBy("orderid").agg(
        F.max("totalprice").alias("header_totalprice"),
        F.max("numorderlines").alias("header_numorderlines"))
    line_totals = lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("totalprice").cast("decimal(27,10)")).alias("line_dec"))
    joined = headers.join(line_totals, "orderid", "left")
    return joined.select(
        "orderid", "header_totalprice", "header_numorderlines",
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
        to_double(F.col("line_dec")).alias("line_total"))


def line_amount_check(lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Order lines whose amounts cannot be trusted, with the reason.

    ``missing`` when unit price, units or total price is NULL; otherwise
    ``non_positive`` when the total price is zero or negative; otherwise
    ``mismatch`` when it differs from unit price x units by more than
    ``tolerance`` (compared in decimals).  ``expected`` is unit price x units
    rounded half up to 2 places.
    """
    product = (F.col("unitprice").try_cast(LINE_PRICE)
               * F.col("numunits").try_cast(UNITS))
    total = F.col("totalprice").try_cast(LINE_PRICE)
    reason = (F.when(F.col("unitprice").isNull() | F.col("numunits").isNull()
                     | F.col("totalprice").isNull(), F.lit("missing"))
              .when(F.col("totalprice") <= 0, F.lit("non_positive"))
              .when(F.abs(total - product) > tolerance, F.lit("mismatch")))
    checked = lines.select("orderlineid", "orderid", "unitprice", "numunits", "totalprice",
                           to_double(F.round(product, 2)).alias("expected"),
                           reason.alias("reason"))
    return checked.filter(F.col("reason").isNotNull())
