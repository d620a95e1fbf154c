"""Order-level features: periods of the order time, state names, and overlapping deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.arrays import lookup
from comptoir.functions.dates import tumbling
from comptoir.operators.customers import dated_orders
from comptoir.operators.intervals import moments_in_spans
from comptoir.operators.materialize import store
from comptoir.operators.tables import one_per

#: State codes and names of the small lookup map.
STATE_NAMES = {"AK": "Alaska", "IL": "Illinois", "KY": "Kentucky"}


def periods(orders: DataFrame, duration: str, keep_time: bool = False) -> DataFrame:
    """Each dated order's tumbling period ``start``/``end``; undated orders dropped."""
    dated = orders.filter(F.col("orderdate").isNotNull())
    w = dated.select("orderdate", tumbling(F.col("orderdate"), duration).alias("w"))
    cols = (["orderdate"] if keep_time else []) + [F.col("w.start").alias("start"),
                                                     F.col("w.end").alias("end")]
    return w.select(*cols)


def counts_per_period(orders: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Number of orders in each tumbling period that holds at least one."""
    dated = orders.filter(F.col("orderdate").isNotNull())
    return (dated.groupBy(tumbling(F.col("orderdate"), duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "n_orders"))


def with_state_name(orders: DataFrame, names: dict[str, str] = STATE_NAMES) -> DataFrame:
    """orderid, state and the state's name from a literal map (exact match)."""
    return orders.select("orderid", "state", lookup(names, F.col("state")).alias("state_name"))


def overlapping(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of a customer's orders where the later came while the earlier was being delivered.

    An order is being delivered from its time to the latest ``shipdate`` of its
    lines.  Copies of an order or a line count once.
    """
    once = store(one_per(dated_orders(orders).select("orderid", "customerid", "orderdate"), "orderid"),
                 "dated-orders")
    shipped = lines.groupBy(F.col("orderid").alias("open_orderid")).agg(
        F.max("shipdate").alias("shipped"))
    deliveries = store(once.select("customerid", F.col("orderid").alias("open_orderid"),
                                   F.col("orderdate").alias("opened"))
                       .join(shipped, "open_orderid").where("shipped >= opened"), "deliveries")
    return (moments_in_spans(once, deliveries, ["customerid"], "orderdate", "opened", "shipped")
            .where("(orderdate, orderid) > (opened, open_orderid)")
            .select("customerid", "open_orderid", "orderid",
                    F.datediff("shipped", "orderdate").alias("days_left")))
