"""The sales table: every order line once, with its order and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.money import sales_amount, to_double
from comptoir.operators.tables import one_per


def _clean(text: str) -> Column:
    return F.upper(F.trim(F.col(text))).alias(text)


def _product_key() -> Column:
    return F.regexp_replace("productid", "^0+(?=.)", "").alias("productid")


def clean_products(products: DataFrame) -> DataFrame:
    """Catalog rows with the id and group name that the sales table uses."""
    return products.select(_product_key(), _clean("productgroupname"), "fullprice")


def product_matches(products: DataFrame) -> DataFrame:
    """One row per product id: its group and price, or ``conflict`` when its rows disagree."""
    entry = F.struct("productgroupname", "fullprice")
    return (clean_products(products).where("productid IS NOT NULL").groupBy("productid")
            .agg(F.min(entry).alias("low"), F.max(entry).alias("high"))
            .withColumn("agreed", F.when(F.col("low").eqNullSafe(F.col("high")), F.col("low")))
            .select("productid", "agreed.*", F.when(F.col("agreed").isNull(), "conflict")
                    .otherwise("ok").alias("product_match")))


def conflicting_products(products: DataFrame) -> DataFrame:
    """The catalog rows, as stored, of product ids whose rows disagree."""
    conflicts = product_matches(products).where("product_match = 'conflict'")
    return (products.withColumn("key", _product_key())
            .join(conflicts.select(F.col("productid").alias("key")), "key", "left_semi")
            .drop("key"))


def order_line_facts(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line once, whether or not its order and product are known."""
    once = one_per(lines.select("orderlineid", "orderid", _product_key(), "numunits",
                                 "totalprice"), "orderlineid")
    headers = one_per(orders.where("orderid IS NOT NULL").select(
        "orderid", "customerid", "orderdate", _clean("state"), _clean("city")), "orderid")
    return (once.join(headers, "orderid", "left").join(product_matches(products), "productid", "left")
            .select("orderlineid", "orderid", "customerid", "orderdate",
                    F.trunc("orderdate", "month").alias("order_month"), "state", "city",
                    "productid", "productgroupname", "fullprice",
                    F.coalesce("product_match", F.lit("none")).alias("product_match"), "numunits",
                    to_double(sales_amount(F.col("numunits"), F.col("totalprice")))
                    .alias("amount")))
