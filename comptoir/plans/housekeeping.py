"""File housekeeping: listing a folder, renaming, deleting and copying.

Copies run as Spark jobs; listings, renames and deletes are single metadata
calls on the Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.sinks.files import copy_dataset, write_csv_single_file
from comptoir.sources import files
from comptoir.session import fresh_path


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file directly inside ``folder``: name and size in bytes."""
    return files.data_files(spark, folder)


def dataset_copy(spark: SparkSession, source: str, target: str, back: str,
                 fmt: str = "parquet") -> DataFrame:
    """Copy a dataset to ``target`` and from there to ``back``; return ``back``.

    The rows are kept exactly (nulls and repeated rows included); the source
    is only read.
    """
    copy_dataset(spark, source, target, fmt)
    return copy_dataset(spark, target, back, fmt)


def order_lines_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the ``order_lines`` table through two fresh folders."""
    return dataset_copy(spark, f"{folder.rstrip('/')}/order_lines.parquet",
                        fresh_path(spark, "copy-target"), fresh_path(spark, "copy-back"))


def folder_housekeeping(spark: SparkSession, folder: str, work: str, target: str) -> DataFrame:
    """List a folder of text files, and copy it to other storage and back.

    1. list the data files of ``folder`` and write the listing as a draft
       CSV report under ``work``;
    2. rename the draft to its final name;
    3. copy the lines of ``folder`` to ``<target>/copy``, such as a folder of
       another file system, and from there to ``<target>/copy-back``;
    4. delete the first copy, which is compressed.

    Executors copy the lines.  Only files this call created are renamed or
    deleted.  Returns the listing read back from the final report.
    """
    work, target = work.rstrip("/"), target.rstrip("/")
    listing = files.data_files(spark, folder)
    draft, report = f"{work}/listing-draft", f"{work}/listing"
    write_csv_single_file(listing, draft, header=True)
    if not files.rename(spark, draft, report):
        raise OSError(f"could not rename {draft} to {report}")
    copy_dataset(spark, folder, f"{target}/copy", "text", lineSep="\n", compression="gzip")
    copy_dataset(spark, f"{target}/copy", f"{target}/copy-back", "text", lineSep="\n")
    files.delete(spark, f"{target}/copy")
    return spark.read.csv(report, header=True, schema="name string, length bigint")
