"""List and record operations over the ``class_rolls`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import rolls
from comptoir.tables import read_table


def _rolls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "class_rolls")


def capitalized_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's first names with the first character upper-cased."""
    return rolls.capitalized_names(_rolls(spark, folder))


CAPITALIZED_FIRST_NAMES_SQL = """
SELECT roll_id,
       [CASE WHEN length(upper(x[1])) = 1 THEN upper(x[1]) || x[2:] ELSE x END
        FOR x IN first_names] AS names_cap
FROM class_rolls"""


def seat_number_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's odd seat numbers from 1 below its seat count."""
    return rolls.seat_numbers(_rolls(spark, folder))


SEAT_NUMBER_RANGES_SQL = """
SELECT roll_id, CASE WHEN seats IS NULL THEN NULL
                     ELSE CAST(range(1, greatest(seats, 1), 2) AS INTEGER[]) END AS seat_numbers
FROM class_rolls"""


def first_listed_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's first listed name (NULL for an empty or missing list)."""
    return rolls.first_names(_rolls(spark, folder))


FIRST_LISTED_NAME_SQL = "SELECT roll_id, first_names[1] AS first_name FROM class_rolls"


def names_ending_in_n(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's names ending in a lower-case n, in list order."""
    return rolls.names_ending_in(_rolls(spark, folder), "n")


NAMES_ENDING_IN_N_SQL = """
SELECT roll_id, list_filter(first_names, lambda x: suffix(x, 'n')) AS names_n FROM class_rolls"""


def count_names_ending_in_n(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's number of names ending in a lower-case n."""
    return rolls.count_names_ending_in(_rolls(spark, folder), "n")


COUNT_NAMES_ENDING_IN_N_SQL = """
SELECT roll_id, CAST(len(list_filter(first_names, lambda x: suffix(x, 'n'))) AS INTEGER)
         AS n_names_n
FROM class_rolls"""


def scores_above_five(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's scores above 5, in list order."""
    return rolls.scores_above(_rolls(spark, folder), 5)


SCORES_ABOVE_FIVE_SQL = """
SELECT roll_id, list_filter(scores, lambda x: x > 5) AS high_scores FROM class_rolls"""


def doubled_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's scores, each doubled."""
    return rolls.doubled_scores(_rolls(spark, folder))


DOUBLED_SCORES_SQL = """
SELECT roll_id, [CAST(x * 2 AS INTEGER) FOR x IN scores] AS scores_x2 FROM class_rolls"""


def teacher_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every roll's (room, teacher, seats) record and the teacher's age read through it."""
    return rolls.teacher_records(_rolls(spark, folder))


TEACHER_RECORDS_SQL = """
SELECT roll_id, {'room': room, 'teacher': teacher, 'seats': seats} AS entry,
       teacher.age AS teacher_age
FROM class_rolls"""
