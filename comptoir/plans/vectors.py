"""Reports over stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import neighbours
from comptoir.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` other vectors most similar to each vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), k)
