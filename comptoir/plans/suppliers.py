"""Sales reports over suppliers and their places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import suppliers
from comptoir.tables import read_table


def supplier_sales_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by supplier, nation and region, with the totals of every level."""
    return suppliers.sales_levels(*(read_table(spark, folder, t)
                                    for t in ("lineitem", "supplier", "nation", "region")))


SUPPLIER_SALES_LEVELS_SQL = """
SELECT CASE grouping(r_name, n_name, l_suppkey) WHEN 0 THEN 'supplier' WHEN 1 THEN 'nation'
            WHEN 3 THEN 'region' ELSE 'all' END AS level,
       r_name AS region, n_name AS nation, l_suppkey AS supplier, count(*) AS lines,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation ON n_nationkey = s_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, l_suppkey)"""
