"""What users do in the events table: visits and what leads to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import visits
from comptoir.tables import read_table


def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user, with their length, events and purchases."""
    return visits.visits(read_table(spark, folder, "events"))


USER_VISITS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER mine >= INTERVAL 30 MINUTE, true) AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW mine AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (
    PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end,
       date_diff('microsecond', min(ts), max(ts)) / 1000000 AS seconds,
       count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit"""


def purchase_lead_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the last other thing that its user did before."""
    return visits.purchase_leads(read_table(spark, folder, "events"))


PURCHASE_LEAD_EVENTS_SQL = """
WITH bought AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'purchase'),
ranked AS (
  SELECT b.*, e.event_id AS lead_event_id, e.event_type AS lead_type,
         date_diff('microsecond', e.ts, b.ts) / 1000000 AS seconds_before,
         row_number() OVER (PARTITION BY b.event_id, b.user_id, b.ts
                            ORDER BY e.ts DESC NULLS LAST, e.event_id DESC, e.event_type) AS nth
  FROM bought b LEFT JOIN (SELECT * FROM events WHERE event_type <> 'purchase') e
    ON e.user_id = b.user_id AND e.ts < b.ts)
SELECT * EXCLUDE (nth) FROM ranked WHERE nth = 1"""
