"""Stored intermediate tables.

An intermediate result that several steps read is written once as Parquet
into the session's shared checkpoint folder and read back.  That cuts the
lineage (a lost executor does not re-run the upstream joins), computes the
rows exactly once, and gives the planner real file sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import fresh_path
from comptoir.sources import files

_open_job: ContextVar[list[str] | None] = ContextVar("open_job", default=None)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Delete the tables that ``store`` writes inside this block when it ends.

    For jobs that write their whole result elsewhere; nothing that reads the
    stored tables may be used afterwards, but for those after whose storing the
    function that this gives was called.  They are left to the surrounding job.
    """
    paths: list[str] = []
    outer = _open_job.get()

    def keep_latest() -> None:
        path = paths.pop()
        if outer is not None:
            outer.append(path)

    token = _open_job.set(paths)
    try:
        yield keep_latest
    finally:
        _open_job.reset(token)
        for path in paths:
            files.delete(spark, path)


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and free the disk that its shuffles took.

    Spark otherwise keeps shuffle files until the driver happens to collect its
    garbage, so that those of many steps add up.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(name, before)


def _intermediate_path(spark: SparkSession, label: str) -> str:
    path = fresh_path(spark, label)
    stored = _open_job.get()
    if stored is not None:
        stored.append(path)
    return path


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back."""
    path = _intermediate_path(df.sparkSession, label)
    write_once(df, path)
    return df.sparkSession.read.parquet(path)


def store_only(spark: SparkSession, build: Callable[[Callable[[], None]], DataFrame],
               label: str) -> DataFrame:
    """Store what ``build`` returns, and delete the tables that it has stored on its way.

    ``build`` gets a function that keeps the table stored last.
    """
    path = _intermediate_path(spark, label)
    with intermediates_removed(spark) as keep_latest:
        write_once(build(keep_latest), path)
    return spark.read.parquet(path)
