"""Approximate reports stay within their stated error of the exact answers."""

import math

from comptoir.plans import customers, invoices, sales
from tests.oracle import duckdb_rows

JOINED_PRODUCTS_BY_STATE_SQL = sales.STATE_SALES_SQL.split("SELECT orderlineid")[0] + """
SELECT state, count(*) AS lines, count(DISTINCT productid) AS products FROM joined GROUP BY state"""


def test_distinct_customers_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, invoices.EXACT_DISTINCT_CUSTOMERS_BY_COUNTRY_SQL)
    exact = {r[0]: r[1:] for r in exact}
    got = invoices.approx_distinct_customers_by_country(spark, sf001).collect()
    assert {r.Country for r in got} == set(exact)
    for r in got:
        lines, customers = exact[r.Country]
        assert r.lines == lines
        assert abs(r.customers - customers) <= 0.05 * customers


def test_distinct_products_within_five_percent(spark, odd):
    _, exact = duckdb_rows(odd, JOINED_PRODUCTS_BY_STATE_SQL)
    exact = {r[0]: r[1:] for r in exact}
    for r in sales.approx_distinct_products_by_state(spark, odd).collect():
        assert r.lines == exact[r.state][0]
        assert abs(r.products - exact[r.state][1]) <= 0.05 * exact[r.state][1]


def test_amount_quantiles_rank_error(spark, odd):
    _, amounts = duckdb_rows(odd, invoices.INVOICE_AMOUNTS_BY_COUNTRY_SQL)
    by_country = {}
    for country, amount in amounts:
        by_country.setdefault(country, []).append(amount)
    for r in invoices.approx_amount_quantiles_by_country(spark, odd).collect():
        values = sorted(by_country.get(r.Country, []))
        assert r.n == len(values)
        if not values:
            assert r.p50 is None and r.p90 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of {r.Country}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(values)


def test_frequent_stock_codes(spark, odd):
    _, exact = duckdb_rows(odd, invoices.EXACT_STOCK_CODE_COUNTS_SQL)
    total = sum(r[1] for r in exact)
    got = {r.StockCode: r.est_lines for r in invoices.frequent_stock_codes_approx(spark, odd).collect()}
    for code, lines, share in exact:
        if share >= 0.01:
            assert code in got
        if code in got:
            assert lines >= (0.01 - 0.001) * total
            assert abs(got[code] - lines) <= 0.001 * total


def test_active_customers_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, customers.EXACT_ACTIVE_CUSTOMERS_SQL)
    exact = {r[0]: r[1:] for r in exact}
    got = {r.day: r[1:] for r in customers.active_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, counts in exact.items():
        for found, true in zip(got[day], counts):
            assert abs(found - true) <= max(1 if true else 0, 0.05 * true)
