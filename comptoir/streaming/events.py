"""A stream of events that sources may deliver more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from comptoir.streaming.common import start_append


def start_distinct_events(spark: SparkSession, landing: str, event_schema: StructType, output: str,
                          checkpoint: str, lateness: str = "1 day",
                          max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Append each event once, however often it arrives within ``lateness``.

    An event is known by its id, time and type.  What has been seen is
    forgotten once the watermark, which trails the latest event time by
    ``lateness``, has passed it, so the state stays bounded.  Events that come
    later than that are dropped, and so are those without a time.
    """
    reader = spark.readStream.schema(event_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(landing).where("ts IS NOT NULL")
    once = (events.withColumn("event_time", F.col("ts").cast("timestamp"))
            .withWatermark("event_time", lateness)
            .dropDuplicatesWithinWatermark(["event_id", "ts", "event_type"]).drop("event_time"))
    return start_append(once, output, checkpoint, **trigger)


def daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Events of each day and type that have been written so far."""
    return (spark.read.parquet(output).groupBy(F.to_date("ts").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))
