"""Every table-bound report equals the SQL statement of its result over the same tables."""

import pytest

from comptoir.plans import (customers, invoices, orders, products,
                            sales)
from comptoir.session import scratch_root
from comptoir.sources.files import list_status
from tests.oracle import assert_same


def test_priced_lines_match_sql(spark, sf001):
    assert_same(invoices.invoice_pricing(spark, sf001).drop("Created_dt"), sf001,
                invoices.PRICED_LINES_SQL)


def test_undiscounted_lines_match_sql(spark, odd):
    sql = (f"SELECT * FROM ({invoices.PRICED_LINES_SQL}) WHERE reduction = 0 "
           "AND Country IN ('United Kingdom', 'France', 'USA')")
    assert_same(invoices.undiscounted_invoice_lines(spark, odd).drop("Created_dt"), odd, sql)


def test_quarantine_and_pricing_cover_every_line(spark, odd, workdir):
    from comptoir.tables import read_table
    raw = read_table(spark, odd, "invoice_lines")
    quarantine = f"{workdir}/quarantine"
    invoices.quarantine_and_price(raw, quarantine, f"{workdir}/priced")
    priced = spark.read.parquet(f"{workdir}/priced")
    failing = spark.read.parquet(quarantine)
    assert priced.count() + failing.count() == raw.count()
    assert failing.filter("size(reasons) = 0").count() == 0
    assert priced.filter("total_amount IS NULL").count() == 0


def test_report_jobs_leave_no_intermediates(spark, odd, workdir):
    root = scratch_root(spark)
    before = {name for name, _, _ in list_status(spark, root)}
    sales.all_sales_reports(spark, odd, f"{workdir}/sales")
    invoices.all_invoice_reports(spark, odd, f"{workdir}/invoices")
    assert {name for name, _, _ in list_status(spark, root)} == before


def test_all_sales_reports_from_one_join(spark, odd, workdir):
    written = sales.all_sales_reports(spark, odd, f"{workdir}/reports")
    statements = {"city_revenue": sales.CITY_REVENUE_SQL,
                  "state_revenue_totals": sales.STATE_REVENUE_TOTALS_SQL,
                  "product_group_state_sales": sales.PRODUCT_GROUP_STATE_SALES_SQL,
                  "campaign_revenue_5day": sales.CAMPAIGN_REVENUE_5DAY_SQL,
                  "state_sales": sales.STATE_SALES_SQL,
                  "city_share_of_state": sales.CITY_SHARE_OF_STATE_SQL}
    for name, sql in statements.items():
        assert_same(written[name], odd, sql)
    assert written["approx_distinct_products_by_state"].count() == \
        written["state_revenue_totals"].count()


def test_all_invoice_reports_from_one_pricing(spark, odd, workdir):
    written = invoices.all_invoice_reports(spark, odd, f"{workdir}/reports")
    statements = {"daily_country_net_income": invoices.DAILY_COUNTRY_NET_INCOME_SQL,
                  "country_discount_tiers": invoices.COUNTRY_DISCOUNT_TIERS_SQL,
                  "customer_invoice_totals": invoices.CUSTOMER_INVOICE_TOTALS_SQL,
                  "quarterly_country_revenue": invoices.QUARTERLY_COUNTRY_REVENUE_SQL,
                  "stock_code_revenue": invoices.STOCK_CODE_REVENUE_SQL,
                  "cancellations_by_country": invoices.CANCELLATIONS_BY_COUNTRY_SQL,
                  "invoice_file_row_counts": invoices.INVOICE_FILE_ROW_COUNTS_SQL}
    for name, sql in statements.items():
        assert_same(written[name], odd, sql)
    assert written["approx_amount_quantiles_by_country"].count() == \
        written["approx_distinct_customers_by_country"].count()
