"""Edge cases of the column functions and operators on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.functions import arrays, money, text
from comptoir.operators import grades, invoices, sales


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_discount_table(spark):
    amounts = [None, "-5.00", "14.99", "15.00", "20.00", "20.01"]
    df = one_column(spark, amounts, "a string").select(
        F.col("a").cast("decimal(10,2)").alias("a"))
    rows = df.select(money.flat_discount(F.col("a")).alias("flat"),
                     money.tiered_discount(F.col("a")).alias("tier"),
                     money.net_income(F.col("a"), money.tiered_discount(F.col("a"))).alias("net")
                     ).collect()
    assert [r.flat for r in rows] == [0, 0, 0, 0, 3, 3]
    assert [r.tier for r in rows] == [None, 0, 0, 3, 3, 4]
    assert [r.net for r in rows] == [None, Decimal("-5.00"), Decimal("14.99"), Decimal("12.00"),
                                     Decimal("17.00"), Decimal("16.01")]


def test_undiscounted_filter_keeps_exact_home_countries(spark):
    rows = [("f", "1", "X1", "1", "D", "1", "2011-01-01", "1.00", "1", c)
            for c in ["United Kingdom", "France", "USA", "france", "France ", "usa", None]]
    rows.append(("f", "2", "X2", "1", "D", "3", "2011-01-01", "5.00", "1", "France"))
    raw = spark.createDataFrame(rows, "source_file string, _c0 string, InvoiceNo string, "
                                "StockCode string, Description string, Quantity string, "
                                "InvoiceDate string, UnitPrice string, CustomerID string, "
                                "Country string")
    kept = invoices.undiscounted(invoices.price_lines(raw)).select("Country").collect()
    assert sorted(r.Country for r in kept) == ["France", "USA", "United Kingdom"]


def test_parsing_of_raw_numbers(spark):
    df = one_column(spark, ["123A", "12.7", " 12 ", "-4", "+7", None, ""], "t string")
    got = [r.v for r in df.select(money.parse_integer(F.col("t"), "int").alias("v")).collect()]
    assert got == [None, None, 12, -4, 7, None, None]
    prices = one_column(spark, ["2,50", "2.50", " 3 ", "1.005", None], "t string")
    got = [r.v for r in prices.select(money.parse_decimal(F.col("t")).alias("v")).collect()]
    assert got == [None, Decimal("2.50000000"), Decimal("3.00000000"), Decimal("1.00500000"), None]


def test_amounts_round_half_up_in_decimals(spark):
    df = spark.createDataFrame([("3", "1.005"), ("-3", "1.005"), ("2", None)], "q string, p string")
    got = [r.a for r in df.select(money.invoice_amount(F.col("q"), F.col("p")).alias("a")).collect()]
    assert got == [Decimal("3.02"), Decimal("-3.02"), None]
    lines = spark.createDataFrame([(3, 1.0005), (None, 2.0)], "u int, p double")
    got = [r.a for r in lines.select(money.sales_amount(F.col("u"), F.col("p")).alias("a")).collect()]
    assert got == [Decimal("3.002"), None]


def test_tokens_follow_string_split(spark):
    values = [" a  b  ", "", "   ", None, "a\tb c\r", "la La  la\r\n"]
    df = one_column(spark, values, "t string")
    got = [r.v for r in df.select(text.split_tokens(F.col("t")).alias("v")).collect()]
    assert got == [["", "a", "", "b"], [""], [], None, ["a\tb", "c\r"], ["la", "La", "", "la\r\n"]]
    commas = one_column(spark, ["a,,b,,", ",,", "x y", ""], "t string")
    got = [r.v for r in commas.select(text.split_tokens(F.col("t"), ",").alias("v")).collect()]
    assert got == [["a", "", "b"], [], ["x y"], [""]]


def test_trimmed_length_strips_controls_only_at_edges(spark):
    values = ["qu'avez vous fait ce matin ?  ", "je suis dieu", "\t\r\n x \x01", " x ",
              " \t ", None]
    df = one_column(spark, values, "t string")
    got = [r.v for r in df.select(text.trimmed_length(F.col("t")).alias("v")).collect()]
    assert got == [28, 12, 1, 3, 0, None]


def test_capitalize_first_character_only(spark):
    df = spark.createDataFrame([(["aB cD", "ßa", "", None, "élodie", "Jean"],), (None,), ([],)],
                               "names array<string>")
    got = [r.v for r in df.select(arrays.capitalize_each(F.col("names")).alias("v")).collect()]
    assert got == [["AB cD", "ßa", "", None, "Élodie", "Jean"], None, []]


def test_upper_follows_full_unicode_rules(spark):
    df = one_column(spark, ["straße"], "t string")
    assert df.select(F.upper("t").alias("u")).first().u == "STRASSE"


def test_list_operations(spark):
    names = ["Jean", "Philippe", "Marc", "Arnaud", "Pierre", "Julien", "Arthur", "Louis", "Barn"]
    df = spark.createDataFrame([(names, list(range(1, 10)), 15), ([], [], 1), (None, None, None),
                                (["", None, "N", "n ", "Yann"], [None, 6, 5], 2)],
                               "n array<string>, s array<int>, seats int")
    rows = df.select(arrays.ending_with(F.col("n")).alias("e"),
                     arrays.count_ending_with(F.col("n")).alias("c"),
                     arrays.first_element(F.col("s")).alias("f"),
                     arrays.times(F.col("s")).alias("x2"),
                     arrays.above(arrays.stepped_range(F.lit(1), F.col("seats"))).alias("hi"),
                     arrays.stepped_range(F.lit(1), F.col("seats")).alias("r")).collect()
    assert rows[0].e == ["Jean", "Julien", "Barn"] and rows[0].c == 3
    assert rows[0].f == 1 and rows[0].x2 == list(range(2, 19, 2))
    assert rows[0].r == [1, 3, 5, 7, 9, 11, 13] and rows[0].hi == [7, 9, 11, 13]
    assert (rows[1].e, rows[1].c, rows[1].f, rows[1].r) == ([], 0, None, [])
    assert (rows[2].e, rows[2].c, rows[2].x2, rows[2].r) == (None, None, None, None)
    assert rows[3].e == ["Yann"] and rows[3].c == 1 and rows[3].x2 == [None, 12, 10]
    assert rows[3].r == [1]


def test_state_map_lookup_is_exact(spark):
    df = one_column(spark, ["AK", "ky", "KY", None, "TX"], "state string")
    df = df.withColumn("orderid", F.monotonically_increasing_id())
    from comptoir.operators.orders import with_state_name
    got = [r.state_name for r in with_state_name(df).collect()]
    assert got == ["Alaska", None, "Kentucky", None, None]


def test_composite_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a", "b")], "x string, y string")
    got = [r.k for r in df.select(text.composite_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert got == ["a", "", "a|b"]


def _sales_inputs(spark):
    lines = spark.createDataFrame(
        [(1, 10, "7", 2, 1.5), (2, 10, "07", 1, 1.0), (3, 99, "7", 1, 1.0), (4, None, "7", 1, 1.0),
         (5, 11, "8", 1, 2.0), (6, 12, "8", None, 4.0), (7, 10, None, 1, 1.0)],
        "orderlineid long, orderid long, productid string, numunits int, totalprice double")
    orders = spark.createDataFrame(
        [(10, "NY", "A", "00001", 1, dt.datetime(2012, 1, 1), 9.0, 9),
         (11, None, "B", "00002", 1, dt.datetime(2012, 1, 1), 9.0, 9),
         (12, "TX", "C", "00003", 2, None, 1.0, 1)],
        "orderid long, state string, city string, zipcode string, campaignid int, "
        "orderdate timestamp_ntz, totalprice double, numunits int")
    products = spark.createDataFrame(
        [("7", "BOOK"), ("8", "HOME"), ("8", "HOME DECOR")], "productid string, productgroupname string")
    return lines, orders, products


def test_sales_join_edges_and_state_totals(spark):
    lines, orders, products = _sales_inputs(spark)
    joined = sales.sales_star(lines, orders, products)
    rows = sales.state_sales_rows(joined).collect()
    by_line = sorted((r.orderlineid, r.state, r.Ventes_par_departement) for r in rows)
    # line 1 joins; 2 ('07'), 3 (orphan), 4 (null key), 7 (null product) drop out;
    # lines 5 and 6 meet a duplicated product and appear twice.
    assert by_line == [(1, "NY", 3.0), (5, None, 4.0), (5, None, 4.0), (6, "TX", None), (6, "TX", None)]
    unmatched = sorted((r.orderlineid, r.reason) for r in sales.unmatched_lines(lines, orders, products).collect())
    assert unmatched == [(2, "no_product"), (3, "no_order"), (4, "no_order"), (7, "no_product")]
    cities = {(r.state, r.city): r.revenue for r in sales.revenue_by_city(joined).collect()}
    assert cities == {("NY", "A"): 3.0, (None, "B"): 4.0, ("TX", "C"): None}


def test_state_totals_without_broadcast_give_the_same_rows(spark, request):
    lines, orders, products = _sales_inputs(spark)
    joined = sales.sales_star(lines, orders, products)
    a = sorted(map(tuple, sales.state_sales_rows(joined).collect()), key=repr)
    request.getfixturevalue("no_broadcast")
    b = sorted(map(tuple, sales.state_sales_rows(joined).collect()), key=repr)
    assert a == b


def test_is_empty(spark):
    grades_df = spark.createDataFrame([(1, "Ann", "Math ", 12), (2, "Bob", None, 3)],
                                      "record_id long, name string, subject string, grade int")
    assert grades.subject_is_empty(grades_df, "Math").first().is_empty is True
    assert grades.subject_is_empty(grades_df, "Math ").first().is_empty is False
    assert grades.is_empty(grades_df.limit(0)).first().is_empty is True
    lines = [r.value for r in grades.tuple_lines(
        spark.createDataFrame([(1, "Julien", "Math", 16), (2, None, "Math", None)],
                              "record_id long, name string, subject string, grade int")).collect()]
    assert lines == ["(Julien,Math,16)", "(null,Math,null)"]


def test_parse_failure_reasons(spark):
    rows = [("1", "1.00", "2011-01-01"), (" 2 ", "2,5", "2011-01-01 10:00:00"),
            ("6.0", "1", "1/2/2011 8:00"), (None, None, None), ("3", "1", "2011-02-30")]
    raw = spark.createDataFrame(rows, "Quantity string, UnitPrice string, InvoiceDate string")
    got = [r.r for r in raw.select(invoices.parse_failure_reasons(
        F.col("Quantity"), F.col("UnitPrice"), F.col("InvoiceDate")).alias("r")).collect()]
    assert got == [[], ["UnitPrice"], ["Quantity", "InvoiceDate"],
                   ["Quantity", "UnitPrice", "InvoiceDate"], ["InvoiceDate"]]


def test_cluster_settings_scale_with_input():
    from comptoir.session import cluster_conf
    conf = cluster_conf(100 * 2**40)
    maps = 100 * 2**40 / int(conf["spark.sql.files.maxPartitionBytes"])
    assert maps * int(conf["spark.sql.shuffle.partitions"]) <= 1e9
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(cluster_conf(10 << 20)["spark.sql.shuffle.partitions"]) == 200


def test_state_totals_under_a_hot_state(spark, request):
    from pyspark.sql import Window
    rows = spark.range(0, 60_000, numPartitions=8).select(
        F.col("id").alias("orderlineid"),
        F.lit("00001").alias("zipcode"),
        F.lit("BOOK").alias("productgroupname"),
        F.when(F.col("id") % 3 == 0, F.lit("NY"))
         .when(F.col("id") % 101 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))).alias("state"),
        ((F.col("id") % 997).cast("decimal(35,3)") / 7).cast("decimal(35,3)").alias("amount"))
    brute = rows.select("orderlineid", "state",
                        F.sum("amount").over(Window.partitionBy("state")).cast("double")
                        .alias("Ventes_par_departement"))
    want = sorted(map(tuple, brute.collect()), key=repr)
    saved = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        for fixture in (None, "no_broadcast"):
            if fixture:
                request.getfixturevalue(fixture)
            got = sales.state_sales_rows(rows).select(
                "orderlineid", "state", "Ventes_par_departement")
            assert sorted(map(tuple, got.collect()), key=repr) == want
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def test_line_amount_check_reasons(spark):
    lines = spark.createDataFrame(
        [(1, 10, 2.5, 2, 5.0), (2, 10, 2.5, 2, 5.004), (3, 10, 2.5, 2, 5.01),
         (4, 10, None, 2, 5.0), (5, 10, 2.5, 2, 0.0), (6, 10, 1.005, 3, 3.015)],
        "orderlineid long, orderid long, unitprice double, numunits int, totalprice double")
    got = {r.orderlineid: (r.reason, r.expected) for r in sales.line_amount_check(lines).collect()}
    assert got == {3: ("mismatch", 5.0), 4: ("missing", None), 5: ("non_positive", 5.0)}


def test_tokens_of_a_line_with_very_many_spaces(spark):
    import time
    line = spark.createDataFrame([("a" + " " * 100_000 + "b  ",)], "value string")
    started = time.monotonic()
    tokens = line.select(text.split_tokens(F.col("value")).alias("t")).first().t
    assert len(tokens) == 100_001 and tokens[-1] == "b"
    assert time.monotonic() - started < 10


def test_unmatched_lines_split_hot_keys(spark, no_broadcast):
    keys = {"skewedPartitionThresholdInBytes": "2k", "skewedPartitionFactor": "1.5"}
    for key, value in keys.items():
        spark.conf.set(f"spark.sql.adaptive.skewJoin.{key}", value)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        lines = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("orderlineid"), F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id"))
            .alias("orderid"), F.lit("7").alias("productid"))
        found = sales.unmatched_lines(lines, spark.range(1, 5).withColumnRenamed("id", "orderid"),
                                      spark.createDataFrame([("8",)], "productid string"))
        assert len(found.collect()) == 60_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in keys:
            spark.conf.unset(f"spark.sql.adaptive.skewJoin.{key}")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
