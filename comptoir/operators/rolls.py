"""Class rolls: list, record and nested-field operations on array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions import arrays


def capitalized_names(rolls: DataFrame) -> DataFrame:
    """Names with the first character upper-cased."""
    return rolls.select("roll_id", arrays.capitalize_each(F.col("first_names")).alias("names_cap"))


def seat_numbers(rolls: DataFrame, step: int = 2) -> DataFrame:
    """Odd seat numbers from 1 below the seat count."""
    seats = arrays.stepped_range(F.lit(1), F.col("seats"), step)
    return rolls.select("roll_id", seats.alias("seat_numbers"))


def first_names(rolls: DataFrame) -> DataFrame:
    """First element of each name list."""
    return rolls.select("roll_id", arrays.first_element(F.col("first_names")).alias("first_name"))


def names_ending_in(rolls: DataFrame, suffix: str = "n") -> DataFrame:
    """Names ending in ``suffix``, in list order."""
    names = arrays.ending_with(F.col("first_names"), suffix)
    return rolls.select("roll_id", names.alias("names_n"))


def count_names_ending_in(rolls: DataFrame, suffix: str = "n") -> DataFrame:
    """Number of names ending in ``suffix``."""
    return rolls.select("roll_id",
                        arrays.count_ending_with(F.col("first_names"), suffix).alias("n_names_n"))


def scores_above(rolls: DataFrame, threshold: int = 5) -> DataFrame:
    """Scores above ``threshold``, in list order."""
    return rolls.select("roll_id", arrays.above(F.col("scores"), threshold).alias("high_scores"))


def doubled_scores(rolls: DataFrame) -> DataFrame:
    """Scores multiplied by 2."""
    return rolls.select("roll_id", arrays.times(F.col("scores"), 2).alias("scores_x2"))


def teacher_records(rolls: DataFrame) -> DataFrame:
    """A nested (room, teacher, seats) record and the teacher's age read through it."""
    entry = F.struct(F.col("room"), F.col("teacher"), F.col("seats"))
    with_entry = rolls.select("roll_id", entry.alias("entry"))
    return with_entry.select("roll_id", "entry",
                             F.col("entry.teacher.age").alias("teacher_age"))
