"""Product string features and a repeatable preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import composite_key

PRODUCT_COLUMNS = ["productid", "productname", "productgroupname", "productgroupcode",
                   "instockflag", "fullprice"]


def string_features(products: DataFrame) -> DataFrame:
    """Group-name fragment and length, id|stock key and lower-case group code."""
    group = F.col("productgroupname")
    return products.select(
        *PRODUCT_COLUMNS,
        F.substring(group, 2, 2).alias("productGP"),
        F.length(group).alias("productln"),
        composite_key(F.col("productid"), F.col("instockflag")).alias("concat_product"),
        F.lower(F.col("productgroupcode")).alias("PRODUCTGROUPCODEMIN"),
    )


def preview(df: DataFrame, n: int = 10, order=None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns, NULLs first)."""
    keys = [F.col(c).asc_nulls_first() for c in (order or df.columns)]
    return df.orderBy(*keys).limit(n)
