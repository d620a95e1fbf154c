"""Grade records: emptiness checks, rankings and tuple text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.text import as_tuple_text


def is_empty(df: DataFrame) -> DataFrame:
    """One row: whether ``df`` has no rows.  Stops at the first row found."""
    return df.select(F.lit(1).alias("one")).limit(1).agg(
        (F.count(F.lit(1)) == 0).alias("is_empty"))


def subject_is_empty(grades: DataFrame, subject: str = "Math") -> DataFrame:
    """Whether no record has exactly this subject."""
    return is_empty(grades.filter(F.col("subject") == subject))


def tuple_lines(grades: DataFrame) -> DataFrame:
    """``(name,subject,grade)`` text lines in a ``value`` column."""
    return grades.select(as_tuple_text("name", "subject", "grade").alias("value"))


def subject_ranking(grades: DataFrame) -> DataFrame:
    """Pupils of each subject ranked by mean grade; equal means share a rank.

    Names and subjects count without case and surrounding spaces.  Ranks are
    taken over the distinct means of a subject, which are far fewer than its
    pupils.
    """
    pupils = (grades.select(F.lower(F.trim("subject")).alias("subject"),
                            F.lower(F.trim("name")).alias("name"), "grade")
              .where("subject != '' AND name != '' AND grade IS NOT NULL")
              .groupBy("subject", "name")
              .agg(F.count(F.lit(1)).alias("grades"), F.avg("grade").alias("mean_grade")))
    better = (Window.partitionBy("subject").orderBy(F.desc("mean_grade"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (pupils.groupBy("subject", "mean_grade").agg(F.count(F.lit(1)).alias("pupils"))
             .select("subject", "mean_grade", (F.coalesce(F.sum("pupils").over(better), F.lit(0))
                                               + 1).cast("int").alias("rank")))
    return (pupils.join(ranks, ["subject", "mean_grade"])
            .select("subject", "name", "grades", "mean_grade", "rank"))
