"""Generated strings: the Spark expressions agree with plain-Python versions of
the JVM string rules they reproduce."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.functions import text

ALPHABET = st.sampled_from([" ", "a", "B", ",", "\t", "\r", "\n", "é", "ß", "\x01", "\xa0", "😀"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def jvm_split(value: str, delimiter: str) -> list[str]:
    """String.split with a literal one-character delimiter and limit 0."""
    if value == "":
        return [""]
    pieces = value.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def jvm_trim_length(value: str) -> int:
    return len(value.strip("".join(chr(c) for c in range(0x21))))


def capitalize(value: str) -> str:
    if not value:
        return value
    head = value[0].upper()
    return head + value[1:] if len(head) == 1 else value


def evaluate(spark, values, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", column.alias("out")).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(LINES, st.sampled_from([" ", ","]))
def test_split_tokens(spark, values, delimiter):
    got = evaluate(spark, values, text.split_tokens(F.col("v"), delimiter))
    assert got == [jvm_split(v, delimiter) for v in values]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_trimmed_length(spark, values):
    got = evaluate(spark, values, text.trimmed_length(F.col("v")))
    assert got == [jvm_trim_length(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_capitalize_first(spark, values):
    got = evaluate(spark, values, text.capitalize_first(F.col("v")))
    assert got == [capitalize(v) for v in values]


QUANTITIES = st.one_of(st.integers(-10**6, 10**6).map(str),
                       st.sampled_from(["", " 12", "12 ", "6.0", "+7", "-0", "1e3", "1 2", "\t5"]))
PRICES = st.one_of(st.decimals(min_value=-10**5, max_value=10**5, places=3,
                               allow_nan=False, allow_infinity=False).map(str),
                   st.sampled_from(["", "3,39", " 2.5 ", ".5", "5.", "1.005", "-1.005", "2.50x"]))


def exact_amount(quantity: str, price: str):
    q = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", quantity)
    p = re.fullmatch(r"\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*", price)
    if not q or not p:
        return None
    return (Decimal(q.group(1)) * Decimal(p.group(1))).quantize(Decimal("0.01"), ROUND_HALF_UP)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(QUANTITIES, PRICES), min_size=1, max_size=40))
def test_invoice_amount_is_exact(spark, pairs):
    from comptoir.functions.money import invoice_amount
    df = spark.createDataFrame([(i, q, p) for i, (q, p) in enumerate(pairs)],
                               "i int, q string, p string")
    got = [r.a for r in df.select("i", invoice_amount(F.col("q"), F.col("p")).alias("a"))
           .orderBy("i").collect()]
    assert got == [exact_amount(q, p) for q, p in pairs]


DAYS = st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
                 st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
                 st.sampled_from(["", " 10:20:30", " 24:00:00", " 9:05", "T10:00:00", "x", " ", " soon", "\n",
                                  " 10:20:30\n", " 10:20:30 x", " 10:20:30.5"]))


def python_day(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_timestamp(text: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text if " " in text else text + " 00:00:00")
    except ValueError:
        return None


NAME_LISTS = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(
    alphabet=st.sampled_from(["n", "N", "a", "é", " ", "ß"]), max_size=4)), max_size=6))
SCORE_LISTS = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=6))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(NAME_LISTS, SCORE_LISTS, st.one_of(st.none(), st.integers(-2, 30))),
                min_size=1, max_size=30))
def test_list_operations(spark, rolls):
    from comptoir.functions import arrays
    df = spark.createDataFrame([(i, n, s, k) for i, (n, s, k) in enumerate(rolls)],
                               "i int, names array<string>, scores array<int>, seats int")
    got = df.select(
        "i", arrays.ending_with(F.col("names")).alias("e"),
        arrays.count_ending_with(F.col("names")).alias("c"),
        arrays.capitalize_each(F.col("names")).alias("cap"),
        arrays.first_element(F.col("names")).alias("f"),
        arrays.above(F.col("scores")).alias("hi"), arrays.times(F.col("scores")).alias("x2"),
        arrays.stepped_range(F.lit(1), F.col("seats")).alias("r")).orderBy("i").collect()
    for row, (names, scores, seats) in zip(got, rolls):
        ends = None if names is None else [x for x in names if x is not None and x.endswith("n")]
        assert row.e == ends and row.c == (None if ends is None else len(ends))
        assert row.cap == (None if names is None else
                           [None if x is None else capitalize(x) for x in names])
        assert row.f == (names[0] if names else None)
        assert row.hi == (None if scores is None else [x for x in scores if x is not None and x > 5])
        assert row.x2 == (None if scores is None else [None if x is None else 2 * x for x in scores])
        assert row.r == (None if seats is None else list(range(1, seats, 2)))


AMOUNTS = st.one_of(st.none(), st.sampled_from([Decimal("15.00"), Decimal("20.00"),
                                                Decimal("14.99"), Decimal("20.01")]),
                    st.decimals(min_value=-50, max_value=50, places=2,
                                allow_nan=False, allow_infinity=False))


@settings(max_examples=10, deadline=None)
@given(st.lists(AMOUNTS, min_size=1, max_size=40))
def test_discount_rules(spark, amounts):
    from comptoir.functions import money
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i int, a decimal(10,2)")
    tier = money.tiered_discount(F.col("a"))
    got = df.select("i", money.flat_discount(F.col("a")).alias("flat"), tier.alias("tier"),
                    money.net_income(F.col("a"), tier).alias("net")).orderBy("i").collect()
    for row, a in zip(got, amounts):
        want_tier = None if a is None else 0 if a < 15 else 3 if a <= 20 else 4
        assert row.flat == (3 if a is not None and a > 15 else 0)
        assert row.tier == want_tier
        assert row.net == (None if a is None else a - want_tier)


TIMES = st.datetimes(min_value=dt.datetime(1890, 1, 1), max_value=dt.datetime(2100, 1, 1))
