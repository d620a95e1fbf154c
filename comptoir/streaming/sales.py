"""Streaming sales: order lines arriving as Parquet parts, joined to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comptoir.functions.money import to_double
from comptoir.operators import sales
from comptoir.streaming.common import read_update_log, start_update_log


def start_state_sales(spark: SparkSession, landing: str, line_schema: StructType,
                      orders: DataFrame, products: DataFrame, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      **trigger) -> StreamingQuery:
    """Running joined lines and sales per state.

    Each micro-batch of arriving order lines is inner-joined to the stored
    ``orders`` and ``products`` (stream-static joins, read again every batch,
    so they may change between batches) and folded into per-state totals.
    Each batch is planned anew, from the stored tables' size at that time.
    """
    reader = spark.readStream.schema(line_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    joined = sales.sales_star(reader.parquet(landing), orders, products)
    totals = joined.groupBy("state").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum("amount").alias("revenue_dec"))
    return start_update_log(totals, output, checkpoint, **trigger)


def state_sales(spark: SparkSession, output: str) -> DataFrame:
    """Current joined lines and sales per state from the update log."""
    latest = read_update_log(spark, output, ["state"], ["lines", "revenue_dec"])
    return latest.select("state", "lines", to_double(F.col("revenue_dec")).alias("revenue"))
