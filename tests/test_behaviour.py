"""Visits, spans of time, active customers and purchase sequences against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

from comptoir.operators import activity, sequences, visits
from comptoir.operators.intervals import moments_in_spans

START = datetime(2024, 1, 1)
EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"


def test_visits_end_after_the_gap(spark):
    """Exactly 30 minutes start a new visit; one event may be in two visits, or twice in one."""
    minutes = lambda *m: [START + timedelta(minutes=x) for x in m]
    rows = [(k, 1, t, "purchase" if k == 2 else "view")
            for k, t in enumerate(minutes(0, 29, 58.5, 88.5, 88.5, 118.4))]
    rows += [(0, 1, START + timedelta(minutes=10), None), (0, 1, START + timedelta(hours=9), "view"),
             (7, 2, START, "purchase"), (7, 2, START, "purchase"), (8, None, START, "view"),
             (9, 2, None, "view")]
    found = visits.visits(spark.createDataFrame(rows, EVENTS)).orderBy("user_id", "visit_start")
    assert [tuple(r) for r in found.collect()] == [
        (1, START, START + timedelta(minutes=58.5), 3510.0, 3, 1),
        (1, START + timedelta(minutes=88.5), START + timedelta(minutes=118.4), 1794.0, 3, 0),
        (1, START + timedelta(hours=9), START + timedelta(hours=9), 0.0, 1, 0),
        (2, START, START, 0.0, 1, 1)]


def test_moments_in_spans_of_any_length(spark):
    rng = random.Random(4)
    spans = [(k % 3, START + timedelta(hours=rng.uniform(0, 9000)), 10 ** rng.uniform(-2, 4.5))
             for k in range(150)]
    spans = [(key, a, a + timedelta(hours=length)) for key, a, length in spans]
    spans += [(1, START, START), (1, START, START - timedelta(1)), (2, START, None), (None, START, START)]
    moments = [(k % 4, START + timedelta(hours=rng.uniform(0, 9000))) for k in range(150)] + [
        (1, START), (None, START), (2, None), (0, spans[0][2])]
    found = moments_in_spans(
        spark.createDataFrame(moments, "key int, at timestamp_ntz"),
        spark.createDataFrame(spans, "key int, begin timestamp_ntz, finish timestamp_ntz"),
        ["key"], "at", "begin", "finish")
    expected = Counter((k, a, b, m) for (k, a, b), (other, m) in product(spans, moments)
                       if k is not None and k == other and b and m and a <= m <= b)
    assert Counter((r.key, r.begin, r.finish, r.at) for r in found.collect()) == expected
    assert len(expected) > 500


def test_active_customers_of_any_span(spark, workdir):
    """Orders that arrive day by day, some twice, count like all of them at once."""
    rng = random.Random(8)
    rows = [(k, rng.randint(1, 6000), START + timedelta(days=int(rng.triangular(0, 60, 50)), hours=k % 24))
            for k in range(20000)]
    rows += [(-1, 1, None), (-2, 2, datetime(1900, 1, 1)), (-3, 3, START + timedelta(days=75))]
    orders = spark.createDataFrame(rows, "orderid long, customerid long, orderdate timestamp_ntz")
    for part in ("orderid % 3 = 0", "orderid % 3 <> 0", "orderid % 2 = 0"):
        summaries = activity.add_orders(orders.where(part), f"{workdir}/active")
    seen = defaultdict(set)
    for _, customer, at in rows:
        if at and at.year > 1900:
            seen[at.date()].add(customer)
    exact = lambda first, last: len(set().union(*(seen.get(first + timedelta(k), ())
                                                  for k in range((last - first).days + 1))))
    close = lambda found, true: abs(found - true) <= max(1 if true else 0, 0.05 * true)
    lengths = (1, 3, 8, 50)
    result = activity.active_within(summaries, lengths).collect()
    assert [r.day for r in result] == [min(seen) + timedelta(k) for k in range(76)]
    for row in result:
        for length, found in zip(lengths, row[1:]):
            assert close(found, exact(row.day - timedelta(length - 1), row.day))
    first, last = date(2024, 1, 9), date(2024, 2, 11)
    assert close(activity.active_between(summaries, first, last).first()[0], exact(first, last))
    assert activity.active_between(summaries, date(2020, 1, 1), date(2020, 2, 1)).first()[0] == 0
    assert activity.active_within(activity.daily_summaries(orders.limit(0))).count() == 0


def test_sequences_of_any_length(spark):
    """The share of customers may equal the support exactly; items repeat; one day gives no order."""
    rng = random.Random(2)
    rows = [(customer, START.date() + timedelta(rng.randint(0, 9)), rng.choice("aaabbcd"))
            for customer in range(40) for _ in range(rng.randint(0, 12))]
    rows += [(99, START.date(), x) for x in "abcd"] + rows[:20]
    by_customer = defaultdict(lambda: defaultdict(set))
    for customer, day, item in rows:
        by_customer[customer][day].add(item)

    def follows(days, wanted):
        place = 0
        for day in sorted(days):
            if place < len(wanted) and wanted[place] in days[day]:
                place += 1
        return place == len(wanted)

    for support in (0.05, 0.3):
        expected, level = {}, [(x,) for x in "abcd"]
        while level:
            counts = {s: sum(follows(days, s) for days in by_customer.values()) for s in level}
            level = [s for s in level if counts[s] >= round(support * len(by_customer), 9)]
            expected |= {s: counts[s] for s in level if len(s) > 1}
            level = [(*s, x) for s in level for x in "abcd"]
        found = sequences.frequent_sequences(
            spark.createDataFrame(rows, "customer long, day date, item string"), support).collect()
        assert {tuple(r["items"]): r.customers for r in found} == expected
        assert max(map(len, expected)) >= 3
        assert all(r.share == r.customers / len(by_customer) for r in found)
    none = spark.createDataFrame([], "customer long, day date, item string")
    assert sequences.frequent_sequences(none).count() == 0
