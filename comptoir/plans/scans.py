"""Reads of the raw input files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.sources import delimited

#: The three daily files read by default.
DEFAULT_DAYS = ("2010-12-06", "2011-01-20", "2011-12-08")


def invoice_csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All daily invoice files of a folder with header, every field as text."""
    return delimited.read_invoice_folder(spark, folder)


def invoice_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All daily invoice files of a folder with inferred column types."""
    return delimited.read_invoice_folder_inferred(spark, folder)


def invoice_day_files_union(spark: SparkSession, folder: str, days=DEFAULT_DAYS) -> DataFrame:
    """The listed days' files of a folder appended by position."""
    paths = [f"{folder.rstrip('/')}/{day}.csv" for day in days]
    return delimited.read_invoice_files(spark, paths)


def orders_tsv_typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated orders file with the declared schema."""
    return delimited.read_orders_tsv(spark, path)
