"""File-to-file batch jobs: the retail daily batch, the text batch and exports.

Each job reads its input files, builds its plans, and writes its outputs.
Inputs are all opened (paths listed, headers read) before anything is
written, so a missing input stops the job with no partial output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from comptoir.operators import grades, invoices, products, sales, text
from comptoir.operators.materialize import intermediates_removed, store
from comptoir.sinks.files import write_csv, write_text, write_text_single_file
from comptoir.sources import files
from comptoir.sources.delimited import (read_delimited, read_invoice_folder, read_orders_tsv,
                                        read_tsv_text)
from comptoir.sources.text import read_lines

SALES_HEADER = ["orderlineid", "zipcode", "productgroupname", "state", sales.STATE_TOTAL]


def _refuse_existing(spark: SparkSession, outputs: list[str], overwrite: bool) -> None:
    if not overwrite:
        taken = [p for p in outputs if files.exists(spark, p)]
        if taken:
            raise FileExistsError(f"output already exists: {taken}")


def read_sales_inputs(spark: SparkSession, orders_path: str, lines_path: str,
                      products_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders with the declared schema; order lines and products as text."""
    return (read_orders_tsv(spark, orders_path), read_tsv_text(spark, lines_path),
            read_tsv_text(spark, products_path))


def regional_sales_report(spark: SparkSession, orders_path: str, lines_path: str,
                          products_path: str, output: str, single_file: bool = False
                          ) -> DataFrame:
    """Every joined order line with its state's sales total, written as CSV.

    By default the rows go to headerless CSV part files; ``single_file``
    writes exactly one CSV file with a header instead.  Earlier output in
    ``output`` is replaced.  Returns the rows as read back.
    """
    return _write_state_sales(
        spark, *read_sales_inputs(spark, orders_path, lines_path, products_path), output,
        single_file)


def _write_state_sales(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                       prods: DataFrame, output: str, single_file: bool = False) -> DataFrame:
    with intermediates_removed(spark):
        rows = sales.state_sales_rows(sales.sales_star(lines, orders, prods))
        schema = rows.schema
        if single_file:
            # The rows are stored: one task reads them packed by column, a fraction of a shuffle.
            write_csv(rows.coalesce(1), output, header=True)
        else:
            write_csv(rows, output, header=False)
    return read_delimited(spark, output, schema=schema, header=single_file, multiLine=True)


def retail_daily_batch(spark: SparkSession, invoices_folder: str, orders_path: str,
                       lines_path: str, products_path: str, output: str,
                       as_of: Column | None = None) -> DataFrame:
    """The daily batch: price the invoice files, derive product features and
    write each order line with its state's sales total (headerless CSV,
    replacing earlier output, so a rerun leaves the same rows)."""
    raw_invoices = read_invoice_folder(spark, invoices_folder)
    orders, lines, prods = read_sales_inputs(spark, orders_path, lines_path, products_path)
    priced = invoices.price_lines(raw_invoices, as_of)
    features = products.string_features(prods)
    for plan in (priced, features):
        # Every row is computed, so an unreadable file stops the batch before it writes.
        plan.write.format("noop").mode("overwrite").save()
    return _write_state_sales(spark, orders, lines, prods, output)


def grade_tuples_text_export(grade_records: DataFrame, parts_output: str, single_output: str,
                             overwrite: bool = False) -> DataFrame:
    """Write ``(name,subject,grade)`` lines as text part files and as one file.

    An existing output folder is an error unless ``overwrite`` is set,
    raised before anything is written.  Returns the lines.
    """
    _refuse_existing(grade_records.sparkSession, [parts_output, single_output], overwrite)
    lines = grades.tuple_lines(grade_records)
    write_text(lines, parts_output, overwrite=overwrite)
    write_text_single_file(lines, single_output, overwrite=overwrite)
    return lines


def comma_field_count(lines: DataFrame, output: str, overwrite: bool = False) -> DataFrame:
    """Count comma-separated fields over all lines; save ``(field,count)`` lines
    as one text file.  The counts are stored once and both written and returned."""
    counts = store(text.field_counts(lines), "comma-field-counts")
    write_text_single_file(counts.select(text.as_tuple_text("field", "count").alias("value")),
                           output, overwrite=overwrite)
    return counts


def text_batch(spark: SparkSession, text_folder: str, grade_records: DataFrame,
               keyword_output: str, tuples_output: str, tuples_single_output: str,
               overwrite: bool = False, keyword: str = text.KEYWORD,
               profile_output: str | None = None) -> DataFrame:
    """The text batch: word counts over every line of every file in a folder.

    Each line's upper case, length and keyword flag go to ``profile_output``,
    by default the folder ``<keyword_output>-profile``.

    The (token, 1) occurrence table is persisted for its two consumers: the
    keyword occurrences, written to ``keyword_output``, and the word counts,
    stored and returned.  The grade records are exported as tuple text like
    ``grade_tuples_text_export``.  Existing outputs are an error unless
    ``overwrite`` is set, raised before anything is written.
    """
    profile_output = profile_output or f"{keyword_output.rstrip('/')}-profile"
    _refuse_existing(spark, [keyword_output, tuples_output, tuples_single_output, profile_output],
                     overwrite)
    mode = "overwrite" if overwrite else "errorifexists"
    lines = read_lines(spark, text_folder)
    text.line_profile(lines).write.mode(mode).parquet(profile_output)
    occurrences = text.cached(text.pairs_table(lines))
    try:
        text.keyword_occurrences(occurrences, keyword).write.mode(mode).parquet(keyword_output)
        counts = store(text.word_counts(occurrences), "word-counts")
    finally:
        occurrences.unpersist()
    grade_tuples_text_export(grade_records, tuples_output, tuples_single_output, overwrite)
    return counts
