"""What users do one after another: visits, and the event that comes before a purchase.

Neither job sorts all events of a user in one task.  Events are first reduced
within short periods, by aggregates that combine before they are shuffled.
What is then put in order per user has one row a period at most, so its size
depends on the time covered, not on how busy a user is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import seconds_between, tumbling
from comptoir.operators.materialize import store

PURCHASE = "purchase"


def visits(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per visit: events of a user that follow each other in less than ``gap``.

    Events in the same period of length ``gap`` always share a visit, so only
    the first and last time of each period are compared.  ``events`` and
    ``purchases`` count distinct event ids.  Events without a user or time are
    left out, and repeated rows change nothing.
    """
    seen = store(events.where("user_id IS NOT NULL AND ts IS NOT NULL")
                 .withColumn("period", tumbling(F.col("ts"), f"{gap.total_seconds():f} seconds").start)
                 .groupBy("user_id", "period", "event_id")
                 .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                      F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)))
                      .alias("purchase")), "visit-events")
    in_order = Window.partitionBy("user_id").orderBy("period")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= F.lit(gap), F.lit(True))
    starts = (seen.groupBy("user_id", "period")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("start", F.when(begins, F.col("first")))
              .select("user_id", "period",
                      F.last("start", ignorenulls=True).over(in_order).alias("visit_start")))
    return (seen.join(starts, ["user_id", "period"])
            .groupBy("user_id", "visit_start", "event_id")
            .agg(F.max("last").alias("last"), F.max("purchase").alias("purchase"))
            .groupBy("user_id", "visit_start")
            .agg(F.max("last").alias("visit_end"), F.count("event_id").alias("events"),
                 F.count_if("purchase").alias("purchases"))
            .select("user_id", "visit_start", "visit_end",
                    seconds_between(F.col("visit_start"), F.col("visit_end")).alias("seconds"),
                    "events", "purchases"))


def purchase_leads(events: DataFrame) -> DataFrame:
    """Each purchase with the latest earlier event of its user that is not a purchase.

    Of several events at that time, the one with the greatest id counts, then
    the one whose type comes first.  The latest event within the hour of the
    purchase is looked up first, then the latest one of the hours before.
    Purchases without a user, a time or an earlier event have null leads.
    """
    timed = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    lead = F.when(F.col("event_type") != PURCHASE, F.struct(
        (-F.col("event_id")).alias("order"), "event_type", "ts"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    moments = store(
        timed.withColumn("hour", tumbling(F.col("ts"), "1 hour").start)
        .groupBy("user_id", "hour", "ts").agg(F.min(lead).alias("lead"))
        .withColumn("within", F.last("lead", ignorenulls=True).over(before("user_id", "hour", "ts"))),
        "moments")
    hours = (moments.groupBy("user_id", "hour")
             .agg(F.max_by("lead", F.when(F.col("lead").isNotNull(), F.col("ts"))).alias("latest"))
             .select("user_id", "hour", F.last("latest", ignorenulls=True).over(
                 before("user_id", "hour")).alias("earlier")))
    return (events.where(F.col("event_type") == PURCHASE).select("event_id", "user_id", "ts")
            .distinct()
            .join(moments.select("user_id", "ts", "hour", "within"), ["user_id", "ts"], "left")
            .join(hours, ["user_id", "hour"], "left")
            .withColumn("lead", F.coalesce("within", "earlier"))
            .select("event_id", "user_id", "ts", (-F.col("lead.order")).alias("lead_event_id"),
                    F.col("lead.event_type").alias("lead_type"),
                    seconds_between(F.col("lead.ts"), F.col("ts")).alias("seconds_before")))
