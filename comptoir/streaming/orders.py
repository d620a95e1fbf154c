"""Order counts per tumbling period with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comptoir.functions.dates import tumbling
from comptoir.streaming.common import start_append


def start_watermarked_counts(spark: SparkSession, landing: str, order_schema: StructType,
                             output: str, checkpoint: str, period: str = "5 seconds",
                             lateness: str = "1 hour", max_files_per_trigger: int | None = None,
                             **trigger) -> StreamingQuery:
    """Count orders per tumbling period of ``orderdate`` as they arrive.

    The watermark trails the largest order time seen by ``lateness``; a
    period is written once (append mode) when the watermark passes its end,
    and orders older than the watermark are dropped.  Only open periods are
    kept in the state store, so the state stays bounded.  Watermarks need a
    time-zone-aware event time, so the order time is read in the session time
    zone for the watermark and the period bounds are converted back.
    """
    reader = spark.readStream.schema(order_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    orders = reader.parquet(landing).filter(F.col("orderdate").isNotNull())
    event_time = orders.withColumn("event_time", F.col("orderdate").cast("timestamp"))
    counts = (event_time.withWatermark("event_time", lateness)
              .groupBy(tumbling(F.col("event_time"), period).alias("w"))
              .agg(F.count(F.lit(1)).alias("n_orders"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("start"),
                      F.col("w.end").cast("timestamp_ntz").alias("end"), "n_orders"))
    return start_append(counts, output, checkpoint, **trigger)


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The closed periods written so far, with their order counts."""
    return spark.read.parquet(output)
