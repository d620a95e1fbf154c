"""Lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.sources.files import plain_path


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line (``path``, ``value``) of every file under ``path``.

    Only ``\\n`` ends a line, so a carriage return stays inside the line text.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(path)
    return lines.select(plain_path(F.col("_metadata.file_path")).alias("path"), "value")
