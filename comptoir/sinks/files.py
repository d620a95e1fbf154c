"""Output writers.

Text round trips keep values as they are: no trimming on write, NULL as an
empty field and the empty string as a quoted empty field, timestamps with
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              sep: str = ",", **options) -> None:
    """CSV part files in ``path``; ``overwrite`` replaces earlier output."""
    (df.write.options(**WRITE_OPTIONS).options(**options)
     .csv(path, mode=mode, header=header, sep=sep))


def write_csv_single_file(df: DataFrame, path: str, header: bool = True,
                          mode: str = "overwrite", **options) -> None:
    """Exactly one CSV data file.  ``repartition(1)`` keeps the upstream stage
    parallel and moves only the final rows to the single writing task."""
    write_csv(df.repartition(1), path, header=header, mode=mode, **options)


def write_orc(df: DataFrame, path: str, bloom_filter_columns=(), dictionary_key_threshold=None,
              direct_encoding_columns=(), mode: str = "overwrite") -> None:
    """ORC files with optional bloom filters, dictionary threshold and direct encoding.

    Column names are checked first, because the ORC writer silently ignores
    names that are not in the table.
    """
    missing = [c for c in (*bloom_filter_columns, *direct_encoding_columns) if c not in df.columns]
    if missing:
        raise ValueError(f"ORC options name unknown columns: {missing}")
    writer = df.write.mode(mode)
    if bloom_filter_columns:
        writer = writer.option("orc.bloom.filter.columns", ",".join(bloom_filter_columns))
    if dictionary_key_threshold is not None:
        writer = writer.option("orc.dictionary.key.threshold", str(dictionary_key_threshold))
    if direct_encoding_columns:
        writer = writer.option("orc.column.encoding.direct", ",".join(direct_encoding_columns))
    writer.orc(path)


def write_text(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """One line per row of a single string column; an existing path is an error
    unless ``overwrite`` is set."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    writer.text(path, lineSep="\n")


def write_text_single_file(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """The same lines as exactly one part file."""
    write_text(df.repartition(1), path, overwrite=overwrite)


def copy_dataset(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                 mode: str = "errorifexists", **options) -> DataFrame:
    """Copy the rows of a dataset to another location and return the copy.

    Rows, column names and types are kept; file names and sizes may differ.
    Executors read and write in parallel, nothing passes through the driver.
    """
    read = spark.read.format(fmt).options(**options)
    read.load(source).write.format(fmt).mode(mode).options(**options).save(target)
    return read.load(target)
