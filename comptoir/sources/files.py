"""File-system metadata through the session's Hadoop file system.

These calls run on the Spark driver and touch only metadata (listings,
renames, deletes); no rows pass through the driver.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, in the given order."""
    return [p for p in paths if exists(spark, p)]


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder; True on success."""
    fs, src = _fs_and_path(spark, source)
    return bool(fs.rename(src, _fs_and_path(spark, target)[1]))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    """Delete a file or folder; True on success."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, recursive))


def list_status(spark: SparkSession, folder: str) -> list[tuple[str, int, bool]]:
    """(name, size in bytes, is a folder) of every entry directly inside ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    return [(s.getPath().getName(), int(s.getLen()), bool(s.isDirectory()))
            for s in fs.listStatus(p)]


def numbered_folders(spark: SparkSession, folder: str, prefix: str, finished: bool) -> list[int]:
    """Sorted ids of the ``<prefix><id>`` subfolders (with ``_SUCCESS`` if ``finished``)."""
    if not exists(spark, folder):
        return []
    return sorted(int(name[len(prefix):]) for name, _, is_dir in list_status(spark, folder)
                  if is_dir and name.startswith(prefix)
                  and (not finished or exists(spark, f"{folder}/{name}/_SUCCESS")))


def plain_path(path: Column) -> Column:
    """A file's real name from the encoded path that Spark reports (``%20`` for a space)."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def data_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """One row per data file directly inside ``folder``: ``name`` and ``length``.

    Only the listing is read.  Empty files count; subfolders are not entered,
    and names starting with ``_`` or ``.`` are left out, as for every Spark
    file source.
    """
    found = [(name, size) for name, size, is_folder in list_status(spark, folder)
             if not is_folder and name[0] not in "_." and fnmatchcase(name, glob or "*")]
    return spark.createDataFrame(found, "name string, length bigint")
