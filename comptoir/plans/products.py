"""Product string features over the ``products`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import products
from comptoir.session import fresh_path
from comptoir.sinks.files import write_orc
from comptoir.tables import read_table


def product_string_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every product with its group-name fragment and length, id|stock key and lower-case code."""
    return products.string_features(read_table(spark, folder, "products"))


PRODUCT_STRING_FEATURES_SQL = """
SELECT productid, productname, productgroupname, productgroupcode, instockflag, fullprice,
       substring(productgroupname, 2, 2) AS productGP,
       CAST(length(productgroupname) AS INTEGER) AS productln,
       concat_ws('|', productid, instockflag) AS concat_product,
       lower(productgroupcode) AS PRODUCTGROUPCODEMIN
FROM products"""


def first_rows_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` products with their features, in a repeatable order."""
    return products.preview(product_string_features(spark, folder), n,
                            order=products.PRODUCT_COLUMNS)


FIRST_ROWS_PREVIEW_SQL = f"""
SELECT * FROM ({PRODUCT_STRING_FEATURES_SQL})
ORDER BY productid NULLS FIRST, productname NULLS FIRST, productgroupname NULLS FIRST,
         productgroupcode NULLS FIRST, instockflag NULLS FIRST, fullprice NULLS FIRST
LIMIT 10"""


def product_features_orc(spark: SparkSession, folder: str, output: str | None = None
                         ) -> DataFrame:
    """Product string features saved as ORC, with a bloom filter on the product
    id for point lookups and dictionary encoding of the repetitive group
    columns; returns the rows read back from the ORC files."""
    target = output or fresh_path(spark, "product-features-orc")
    write_orc(product_string_features(spark, folder), target,
              bloom_filter_columns=["productid"], dictionary_key_threshold=1.0,
              direct_encoding_columns=["productname"])
    return spark.read.orc(target)
