"""Sales of suppliers, with the totals of their nations and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.money import to_double
from comptoir.operators.tables import one_per


def sales_levels(lines: DataFrame, suppliers: DataFrame, nations: DataFrame, regions: DataFrame
                 ) -> DataFrame:
    """Lines and revenue per supplier, nation and region, and of everything, told by ``level``.

    Lines are summed up per supplier before they are joined to anything.  Every
    line is kept: unknown suppliers, nations and regions are null at their level.
    """
    revenue = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("decimal(38,10)")
    sold = lines.groupBy(F.col("l_suppkey").alias("supplier")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(revenue).alias("revenue"))
    places = (one_per(suppliers.select(F.col("s_suppkey").alias("supplier"), "s_nationkey"), "supplier")
              .join(one_per(nations.select(F.col("n_nationkey").alias("s_nationkey"),
                                           F.col("n_name").alias("nation"),
                                           F.col("n_regionkey").alias("r_regionkey")), "s_nationkey"),
                    "s_nationkey", "left")
              .join(one_per(regions.select("r_regionkey", F.col("r_name").alias("region")),
                            "r_regionkey"), "r_regionkey", "left"))
    level = F.element_at(F.create_map(*map(F.lit, (0, "supplier", 1, "nation", 3, "region", 7, "all"))),
                         F.grouping_id().cast("int"))
    return (sold.join(places, "supplier", "left").rollup("region", "nation", "supplier")
            .agg(level.alias("level"), F.sum("lines").alias("lines"),
                 to_double(F.sum("revenue")).alias("revenue"))
            .select("level", "region", "nation", "supplier", "lines", "revenue"))
