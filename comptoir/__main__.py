"""Command line: run a job and write its result.

    python -m comptoir --master 'local[8]' report city_revenue --tables /data/retail \\
        --output /out/city --format csv
    python -m comptoir retail-daily-batch --invoices /in/invoices --orders /in/orders.txt \\
        --lines /in/orderline.txt --products /in/product.txt --output /out/sales
    python -m comptoir text-batch --texts /in/texts --tables /data/retail --output /out/text
    python -m comptoir stream invoice-pricing --landing /in/invoices --output /out/priced \\
        --checkpoint /ckpt/priced

With ``spark-submit`` the session comes from the submit settings; run
directly, pass ``--master local[8]`` for a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from comptoir.plans import batch, grades, invoices, orders, products, rolls, sales, text
from comptoir.session import RECOMMENDED_CONF
from comptoir.streaming import invoices as invoice_streams
from comptoir.streaming import text as text_streams
from comptoir.streaming.common import run_until_idle
from comptoir.tables import read_table

#: Streaming jobs runnable once over the files landed since their last run.
STREAMS = {
    "invoice-pricing": lambda spark, a: invoice_streams.start_invoice_pricing(
        spark, a.landing, a.output, a.checkpoint),
    "undiscounted-lines": lambda spark, a: invoice_streams.start_invoice_pricing(
        spark, a.landing, a.output, a.checkpoint, undiscounted_only=True),
    "country-net-income": lambda spark, a: invoice_streams.start_country_net_income(
        spark, a.landing, a.output, a.checkpoint),
    "word-count": lambda spark, a: text_streams.start_word_count(
        spark, a.landing, a.output, a.checkpoint),
}

#: Table-bound reports by name; each takes (spark, tables folder).
REPORTS = {
    name: getattr(module, name)
    for module, names in [
        (sales, ["state_sales", "city_revenue", "state_revenue_totals", "city_share_of_state",
                 "product_group_state_sales", "campaign_revenue_5day",
                 "approx_distinct_products_by_state", "unmatched_order_lines",
                 "order_header_line_check", "order_line_amount_check"]),
        (invoices, ["invoice_pricing", "undiscounted_invoice_lines", "invoice_id_labels",
                    "invoice_calendar_features", "daily_country_net_income",
                    "country_discount_tiers", "customer_invoice_totals",
                    "quarterly_country_revenue", "stock_code_revenue", "invoice_file_row_counts",
                    "cancellations_by_country",
                    "duplicate_invoice_lines", "late_invoice_lines", "invoice_parse_failures",
                    "approx_distinct_customers_by_country", "approx_amount_quantiles_by_country",
                    "frequent_stock_codes_approx"]),
        (orders, ["order_period_seconds", "order_period_days", "order_counts_5second",
                  "state_name_lookup"]),
        (products, ["product_string_features", "first_rows_preview"]),
        (rolls, ["capitalized_first_names", "seat_number_ranges", "first_listed_name",
                 "names_ending_in_n", "count_names_ending_in_n", "scores_above_five",
                 "doubled_scores", "teacher_records"]),
        (grades, ["empty_input_check"]),
        (text, ["line_token_arrays", "trimmed_text_length", "text_line_profile",
                "token_pairs_table", "keyword_token_occurrences", "text_word_count",
                "word_count_by_file", "top_words", "keyword_line_counts_by_file",
                "approx_distinct_tokens_by_folder"]),
    ]
    for name in names
}


def _session(master: str | None) -> SparkSession:
    """The submit session, or a local one without web UI when ``master`` is given."""
    builder = SparkSession.builder.appName("comptoir")
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="comptoir", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="run locally, e.g. local[8] (default: spark-submit's)")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run a table-bound report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder of <table>.parquet")
    report.add_argument("--output", required=True)
    report.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    report.add_argument("--overwrite", action="store_true", help="replace existing output")
    for command, text_help in (("sales-reports", "every sales report from one join"),
                               ("invoice-reports", "every invoice report from one pricing")):
        everything = sub.add_parser(command, help=text_help)
        everything.add_argument("--tables", required=True, help="folder of <table>.parquet")
        everything.add_argument("--output", required=True)
        everything.add_argument("--format", default="parquet", choices=["parquet", "orc"])
    daily = sub.add_parser("retail-daily-batch", help="price invoices, write state sales as CSV")
    for option in ("--invoices", "--orders", "--lines", "--products", "--output"):
        daily.add_argument(option, required=True)
    stream = sub.add_parser("stream", help="process the files landed since the last run")
    stream.add_argument("job", choices=sorted(STREAMS))
    for option in ("--landing", "--output", "--checkpoint"):
        stream.add_argument(option, required=True)
    texts = sub.add_parser("text-batch", help="word counts of a text folder, grade tuples as text")
    texts.add_argument("--texts", required=True, help="folder of text files")
    texts.add_argument("--tables", required=True, help="folder holding grade_records.parquet")
    texts.add_argument("--output", required=True)
    texts.add_argument("--overwrite", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    args = _parser().parse_args(argv)
    spark = _session(args.master)
    if args.command == "report":
        result = REPORTS[args.name](spark, args.tables)
        mode = "overwrite" if args.overwrite else "errorifexists"
        writer = result.write.mode(mode).format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    elif args.command == "sales-reports":
        sales.all_sales_reports(spark, args.tables, args.output, args.format)
    elif args.command == "invoice-reports":
        invoices.all_invoice_reports(spark, args.tables, args.output, args.format)
    elif args.command == "stream":
        run_until_idle(STREAMS[args.job](spark, args))
    elif args.command == "retail-daily-batch":
        batch.retail_daily_batch(spark, args.invoices, args.orders, args.lines, args.products,
                                 args.output)
    else:
        out = args.output.rstrip("/")
        grade_records = read_table(spark, args.tables, "grade_records")
        counts = batch.text_batch(spark, args.texts, grade_records, f"{out}/keyword_occurrences",
                                  f"{out}/grade_tuples", f"{out}/grade_tuples_single",
                                  overwrite=args.overwrite)
        counts.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(
            f"{out}/word_counts")


if __name__ == "__main__":
    main()
