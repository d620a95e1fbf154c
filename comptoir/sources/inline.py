"""Small lookup tables written in code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table from in-memory rows, for small lookup tables such as code lists.

    Larger data belongs in files: the rows are shipped with the plan.
    """
    return spark.createDataFrame(rows, schema)
