"""Checks over the ``grade_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import grades
from comptoir.plans import batch
from comptoir.session import fresh_path
from comptoir.tables import read_table


def empty_input_check(spark: SparkSession, folder: str, subject: str = "Math") -> DataFrame:
    """Whether no grade record has exactly the given subject."""
    return grades.subject_is_empty(read_table(spark, folder, "grade_records"), subject)


EMPTY_INPUT_CHECK_SQL = """
SELECT NOT EXISTS (SELECT 1 FROM grade_records WHERE subject = 'Math') AS is_empty"""


def grade_tuples_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Tuple text lines of every grade record, saved as part files and as one
    file in fresh folders under the checkpoint folder."""
    return batch.grade_tuples_text_export(read_table(spark, folder, "grade_records"),
                                          fresh_path(spark, "grade-tuples"),
                                          fresh_path(spark, "grade-tuples-single"))


GRADE_TUPLES_TEXT_EXPORT_SQL = """
SELECT '(' || coalesce(name, 'null') || ',' || coalesce(subject, 'null') || ','
       || coalesce(CAST(grade AS VARCHAR), 'null') || ')' AS value
FROM grade_records"""


def subject_grade_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Pupils of each subject ranked by their mean grade."""
    return grades.subject_ranking(read_table(spark, folder, "grade_records"))


SUBJECT_GRADE_RANKING_SQL = """
WITH pupils AS (
  SELECT lower(trim(subject, ' ')) AS subject, lower(trim(name, ' ')) AS name,
         count(*) AS grades, avg(grade) AS mean_grade
  FROM grade_records
  WHERE trim(subject, ' ') <> '' AND trim(name, ' ') <> '' AND grade IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY subject ORDER BY mean_grade DESC) AS rank FROM pupils"""
