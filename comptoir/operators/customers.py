"""Customers by when they first ordered, what won them, and how they order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.tables import one_per

#: Day that stands for an unknown order date.
PLACEHOLDER_DAY = "1900-01-01"


def dated_orders(orders: DataFrame) -> DataFrame:
    """Orders of known customers with a real order date."""
    return orders.where(F.col("customerid").isNotNull()
                        & (F.to_date("orderdate") != F.lit(PLACEHOLDER_DAY).cast("date")))


def retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: the customers who order, and their share."""
    active = dated_orders(orders).select(
        "customerid", F.trunc("orderdate", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customerid"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))


def won_by_campaign(orders: DataFrame) -> DataFrame:
    """Per campaign of a customer's first order: customers won, those who came back, their sales.

    Every order counts once.  A customer's orders are reduced to the first one
    and totals by an aggregate, so a busy customer needs no sort.
    """
    once = one_per(dated_orders(orders).select(
        "orderid", "customerid", "orderdate", "campaignid",
        F.col("totalprice").cast("decimal(27,10)").alias("price")), "orderid")
    customers = once.groupBy("customerid").agg(
        F.min(F.struct("orderdate", "orderid", "campaignid", "price")).alias("first"),
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spent"))
    first_price = F.coalesce("first.price", F.lit(0))
    return (customers.groupBy(F.col("first.campaignid").alias("campaignid"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("orders") > 1).alias("returning"),
                 F.sum(first_price).cast("double").alias("first_sales"),
                 F.sum(F.coalesce("spent", F.lit(0)) - first_price).cast("double")
                 .alias("later_sales")))


def lapsed(orders: DataFrame) -> DataFrame:
    """Customers who have stayed away for longer than ever between two of their order days.

    Days without an order are counted up to the latest order of any customer.
    Customers with fewer than three order days have no rhythm and are left out.
    """
    dated = dated_orders(orders)
    latest = dated.agg(F.to_date(F.max("orderdate"))).scalar()
    in_order = Window.partitionBy("customerid").orderBy("day")
    return (dated.select("customerid", F.to_date("orderdate").alias("day")).distinct()
            .withColumn("gap", F.datediff("day", F.lag("day").over(in_order)))
            .groupBy("customerid")
            .agg(F.count(F.lit(1)).alias("order_days"), F.max("day").alias("last_day"),
                 F.max("gap").alias("longest_gap"))
            .withColumn("days_silent", F.datediff(latest, "last_day"))
            .where("order_days >= 3 AND days_silent > longest_gap"))


def order_habits(orders: DataFrame) -> DataFrame:
    """Per customer: days since the last order, number of orders and their sum."""
    once = dated_orders(orders).dropDuplicates(["orderid"])
    habits = once.groupBy("customerid").agg(
        F.to_date(F.max("orderdate")).alias("last_day"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("totalprice").cast("decimal(27,10)")), F.lit(0)).cast("double")
        .alias("spent"))
    latest = habits.agg(F.max("last_day")).scalar()
    return habits.select("customerid", F.datediff(latest, "last_day").alias("days_since"),
                         "orders", "spent")


def segments(habits: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Customers in ``k`` groups of similar recency, frequency and spending (k-means)."""
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(None).cast("int"))
    measures = {"recency": F.log1p("days_since"), "frequency": F.log1p("orders"),
                "spending": F.log1p(F.greatest("spent", F.lit(0.0)))}
    vectors = VectorAssembler(inputCols=list(measures), outputCol="raw").transform(
        habits.withColumns(measures))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-6, predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(*habits.columns, (F.col("cluster") + 1).alias("segment"))
