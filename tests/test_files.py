"""Round trips through the file readers and writers, on small files the tests write."""

import csv
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from comptoir.plans import batch, housekeeping, scans
from comptoir.sinks import files as sinks
from comptoir.sources import files
from comptoir.sources.text import read_lines

# Made-up invoice lines for the tests: repeated lines, odd spacing and a
# field with a comma and quotes.
INVOICE_ROWS = [
    ["1", "536365", "85123A", "WHITE HANGING HEART", "6", "2010-12-06 08:26:00", "2.55", "17850", "United Kingdom"],
    ["2", "536365", "71053", "WHITE METAL LANTERN", " 6", "2010-12-06 08:26:00", "3,39", "17850.0", "France "],
    ["3", "536365", "71053", "WHITE METAL LANTERN", " 6", "2010-12-06 08:26:00", "3,39", "17850.0", "France "],
    ["", "C536379", "D", 'DISCOUNT, "BIG"', "-1", "12/6/2010 9:41", "27.50", "", "usa"],
]


def write_invoice_file(folder, day, rows, header_first=""):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{day}.csv"), "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, escapechar="\\", doublequote=False)
        w.writerow([header_first, "InvoiceNo", "StockCode", "Description", "Quantity",
                    "InvoiceDate", "UnitPrice", "CustomerID", "Country"])
        w.writerows(rows)


def test_invoice_folder_header_scan(spark, workdir):
    folder = os.path.join(workdir, "invoices")
    write_invoice_file(folder, "2010-12-06", INVOICE_ROWS)
    write_invoice_file(folder, "2010-12-07", INVOICE_ROWS[:1])
    os.makedirs(os.path.join(folder, "sub"))
    write_invoice_file(os.path.join(folder, "sub"), "2010-12-08", INVOICE_ROWS)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an invoice file\n")
    df = scans.invoice_csv_header_scan(spark, folder)
    assert df.columns == ["source_file", "_c0", "InvoiceNo", "StockCode", "Description",
                          "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert len(rows) == 5
    assert ("invoices/2010-12-06.csv", None, "C536379", "D", 'DISCOUNT, "BIG"', "-1",
            "12/6/2010 9:41", "27.50", None, "usa") in rows
    assert sum(r[9] == "France " and r[5] == " 6" for r in rows) == 2
    inferred = scans.invoice_folder_scan(spark, folder)
    assert inferred.count() == 5


def test_file_paths_are_cut_before_they_are_decoded(spark, workdir):
    """Else every row pays for the length of its file's path, more than for its own."""
    folder = os.path.join(workdir, "a long way down", "daily invoices+")
    write_invoice_file(folder, "2010-12-06 50% a+b", INVOICE_ROWS)
    df = scans.invoice_csv_header_scan(spark, folder)
    assert {r.source_file for r in df.collect()} == {"daily invoices+/2010-12-06 50% a+b.csv"}
    assert "substring_index(_metadata" in df._jdf.queryExecution().analyzed().toString()


def test_day_files_union_by_position(spark, workdir):
    folder = os.path.join(workdir, "invoices")
    write_invoice_file(folder, "2010-12-06", INVOICE_ROWS, header_first="_c0")
    write_invoice_file(folder, "2011-01-20", INVOICE_ROWS[:2], header_first="index")
    df = scans.invoice_day_files_union(spark, folder)
    assert df.count() == 6
    assert {r.source_file for r in df.collect()} == {"invoices/2010-12-06.csv",
                                                     "invoices/2011-01-20.csv"}
    empty = scans.invoice_day_files_union(spark, folder, days=["1999-01-01"])
    assert empty.count() == 0 and empty.columns == df.columns


def test_orders_tsv_typed_read(spark, workdir):
    path = os.path.join(workdir, "orders.txt")
    with open(path, "w") as fh:
        fh.write("orderid\tcustomerid\tcampaignid\torderdate\tcity\tstate\tzipcode\tpaymenttype\t"
                 "totalprice\tnumorderlines\tnumunit\n")
        fh.write("1\t2\t3\t2012-01-02 03:04:05\tNEW YORK \tNY\t01234\tVI\t10.5\t1\t2\n")
        fh.write("2\t2\tx\t\t\t\t\t\tabc\t\t\n")
    rows = scans.orders_tsv_typed_scan(spark, path).collect()
    assert rows[0].zipcode == "01234" and rows[0].city == "NEW YORK " and rows[0].numunits == 2
    assert rows[0].orderdate.isoformat() == "2012-01-02T03:04:05"
    assert rows[1].campaignid is None and rows[1].totalprice is None and rows[1].orderdate is None


def test_csv_sinks(spark, workdir):
    df = spark.createDataFrame([(1, " a ", None), (2, "b,c", 1.5)], "id long, s string, x double")
    out = os.path.join(workdir, "parts")
    sinks.write_csv(df, out)
    sinks.write_csv(df, out)  # replaces, does not append
    back = spark.read.csv(out, schema="id long, s string, x double")
    assert sorted(map(tuple, back.collect())) == [(1, " a ", None), (2, "b,c", 1.5)]
    single = os.path.join(workdir, "single")
    sinks.write_csv_single_file(df, single)
    data_files = [f for f in os.listdir(single) if f.startswith("part-")]
    assert len(data_files) == 1
    with open(os.path.join(single, data_files[0])) as fh:
        assert fh.readline().strip() == "id,s,x"


def test_text_sinks_refuse_existing_output(spark, workdir):
    lines = spark.createDataFrame([("(Julien,Math,16)",), ("(null,Math,null)",)], "value string")
    out = os.path.join(workdir, "tuples")
    sinks.write_text(lines, out)
    with pytest.raises(AnalysisException):
        sinks.write_text(lines, out)
    sinks.write_text(lines, out, overwrite=True)
    single = os.path.join(workdir, "tuples-one")
    sinks.write_text_single_file(lines, single)
    assert len(glob.glob(os.path.join(single, "part-*"))) == 1
    assert sorted(r.value for r in spark.read.text(single).collect()) == \
        sorted(r.value for r in lines.collect())


def test_orc_sink_checks_column_names(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(ValueError):
        sinks.write_orc(df, os.path.join(workdir, "bad"), bloom_filter_columns=["favorite_color"])
    out = os.path.join(workdir, "orc")
    sinks.write_orc(df, out, bloom_filter_columns=["name"], dictionary_key_threshold=1.0,
                    direct_encoding_columns=["name"])
    assert spark.read.orc(out).collect()[0].name == "a"


def test_listing_and_copy(spark, workdir):
    folder = os.path.join(workdir, "data")
    os.makedirs(os.path.join(folder, "sub"))
    for name, body in [("a.csv", "x"), ("b.csv", "yy"), ("_SUCCESS", ""), (".hidden", "z"),
                       ("sub/c.csv", "zzz")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    listing = sorted(map(tuple, housekeeping.folder_listing(spark, folder).collect()))
    assert listing == [("a.csv", 1), ("b.csv", 2)]
    src = os.path.join(workdir, "src")
    rows = [(1, None, "x"), (1, None, "x"), (2, 3.5, None)]
    spark.createDataFrame(rows, "a long, b double, c string").write.parquet(src)
    back = housekeeping.dataset_copy(spark, src, os.path.join(workdir, "t"),
                                     os.path.join(workdir, "back"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert back.schema == spark.read.parquet(src).schema


def test_housekeeping_touches_only_its_own_files(spark, workdir):
    folder = os.path.join(workdir, "data")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write("x\r\n\n y,\n")
    work, target = os.path.join(workdir, "work"), os.path.join(workdir, "target")
    listing = housekeeping.folder_housekeeping(spark, folder, work, target)
    assert [tuple(r) for r in listing.collect()] == [("a.csv", 8)]
    assert os.listdir(folder) == ["a.csv"]
    back = read_lines(spark, os.path.join(target, "copy-back")).collect()
    assert sorted(r.value for r in back) == ["", " y,", "x\r"]
    assert os.listdir(target) == ["copy-back"]


def test_text_lines_keep_carriage_returns(spark, workdir):
    folder = os.path.join(workdir, "texts")
    os.makedirs(os.path.join(folder, "notes"))
    with open(os.path.join(folder, "notes", "doc_1.txt"), "w", newline="") as fh:
        fh.write("la banane\r\n\nBanane  \n")
    values = sorted(r.value for r in read_lines(spark, folder).collect())
    assert values == ["", "Banane  ", "la banane\r"]


def test_retail_daily_batch_reruns_replace_output(spark, workdir):
    inv = os.path.join(workdir, "invoices")
    write_invoice_file(inv, "2010-12-06", INVOICE_ROWS)
    orders = os.path.join(workdir, "orders.txt")
    with open(orders, "w") as fh:
        fh.write("orderid\tcustomerid\tcampaignid\torderdate\tcity\tstate\tzipcode\tpaymenttype\t"
                 "totalprice\tnumorderlines\tnumunits\n1\t2\t3\t2012-01-02 00:00:00\tA\tNY\t00001"
                 "\tVI\t99\t1\t1\n")
    lines = os.path.join(workdir, "orderline.txt")
    with open(lines, "w") as fh:
        fh.write("orderlineid\torderid\tproductid\tshipdate\tunitprice\tnumunits\ttotalprice\n"
                 "10\t1\t07\t\t1.0\t2\t1.25\n11\t1\t7\t\t1.0\t1\t0.5\n")
    products = os.path.join(workdir, "product.txt")
    with open(products, "w") as fh:
        fh.write("productid\tproductname\tproductgroupname\tproductgroupcode\tinstockflag\t"
                 "fullprice\n07\tX\tBOOK\tBO\tY\t1.0\n")
    out = os.path.join(workdir, "out")
    for _ in range(2):
        rows = batch.retail_daily_batch(spark, inv, orders, lines, products, out).collect()
    assert [tuple(r) for r in rows] == [(10, "00001", "BOOK", "NY", 2.5)]
    written = spark.read.csv(out).collect()
    assert [tuple(r) for r in written] == [("10", "00001", "BOOK", "NY", "2.5")]
    with pytest.raises(AnalysisException):
        batch.retail_daily_batch(spark, inv, orders, lines, os.path.join(workdir, "missing"),
                                 os.path.join(workdir, "never"))
    assert not os.path.exists(os.path.join(workdir, "never"))


def test_text_batch_counts_words_and_exports_grades(spark, workdir):
    folder = os.path.join(workdir, "texts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("Alain mange une banane\nLa banane est un bon aliment pour la santé\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("Acheter une bonne banane\n")
    grades_df = spark.createDataFrame([(1, "Julien", "Math", 16), (2, "Aline", "Math", 13)],
                                      "record_id long, name string, subject string, grade int")
    kw, parts, single = (os.path.join(workdir, n) for n in ("kw", "parts", "single"))
    counts = {r.word: r["count"] for r in
              batch.text_batch(spark, folder, grades_df, kw, parts, single).collect()}
    assert counts["banane"] == 3 and sum(counts.values()) == 17
    assert spark.read.parquet(kw).count() == 3
    assert sorted(r.value for r in spark.read.text(single).collect()) == \
        ["(Aline,Math,13)", "(Julien,Math,16)"]
    with pytest.raises(FileExistsError):
        batch.text_batch(spark, folder, grades_df, os.path.join(workdir, "kw2"), parts, single)
    assert not os.path.exists(os.path.join(workdir, "kw2"))
    batch.text_batch(spark, folder, grades_df, kw, parts, single, overwrite=True)


def test_comma_field_count_single_file(spark, workdir):
    lines = spark.createDataFrame([("a,b,,",), ("a",), ("",), (",,",)], "value string")
    out = os.path.join(workdir, "fields")
    counts = {r.field: r["count"] for r in batch.comma_field_count(lines, out).collect()}
    assert counts == {"a": 2, "b": 1, "": 1}
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        assert sorted(fh.read().splitlines()) == ["(,1)", "(a,2)", "(b,1)"]


def test_existing_paths_filter(spark, workdir):
    present = os.path.join(workdir, "x.csv")
    open(present, "w").close()
    assert files.existing_paths(spark, [present, os.path.join(workdir, "y.csv")]) == [present]


def test_command_line_report(spark, sf0001, workdir):
    from comptoir.__main__ import REPORTS, main
    out = os.path.join(workdir, "city")
    main(["report", "city_revenue", "--tables", sf0001, "--output", out, "--format", "csv"])
    written = spark.read.csv(out, header=True)
    assert written.columns == ["state", "city", "revenue"]
    assert written.count() == REPORTS["city_revenue"](spark, sf0001).count()


def test_command_line_sales_reports(spark, sf0001, workdir):
    from comptoir.__main__ import main
    out = os.path.join(workdir, "reports")
    main(["sales-reports", "--tables", sf0001, "--output", out])
    assert sorted(os.listdir(out)) == sorted([
        "approx_distinct_products_by_state", "campaign_revenue_5day", "city_revenue",
        "city_share_of_state", "product_group_state_sales", "state_revenue_totals", "state_sales"])


def test_command_line_invoice_reports(spark, sf0001, workdir):
    from comptoir.__main__ import main
    from comptoir.plans.invoices import PRICED_REPORTS
    out = os.path.join(workdir, "reports")
    main(["invoice-reports", "--tables", sf0001, "--output", out, "--format", "orc"])
    assert sorted(os.listdir(out)) == sorted(PRICED_REPORTS)


def test_command_line_stream_runs_new_files_once(spark, workdir):
    from comptoir.__main__ import main
    landing = os.path.join(workdir, "landing", "invoices")
    write_invoice_file(landing, "2010-12-06", INVOICE_ROWS)
    args = ["stream", "invoice-pricing", "--landing", landing,
            "--output", os.path.join(workdir, "out"), "--checkpoint", os.path.join(workdir, "ck")]
    main(args)
    main(args)
    assert spark.read.parquet(os.path.join(workdir, "out")).count() == len(INVOICE_ROWS)
    write_invoice_file(landing, "2010-12-07", INVOICE_ROWS[:1])
    main(args)
    assert spark.read.parquet(os.path.join(workdir, "out")).count() == len(INVOICE_ROWS) + 1
