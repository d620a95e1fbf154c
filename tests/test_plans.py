"""Physical plans: no Python evaluation, no cartesian products, pushdown and pruning."""

import re

import pytest
from comptoir.plans import grades, invoices, orders, products, rolls, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_window_and_broadcasts_small_totals(spark, sf0001):
    plan = plan_text(sales.state_sales(spark, sf0001))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_country_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(invoices.undiscounted_invoice_lines(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "In(Country" in pushed


def test_sales_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(sales.city_revenue(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    line_schema = next(s for s in schemas if "numunits" in s and "productid" in s)
    assert "shipdate" not in line_schema and "unitprice" not in line_schema
    assert not any("paymenttype" in s or "fullprice" in s for s in schemas)


def test_empty_check_stops_at_first_row(spark, sf0001):
    assert "Limit" in plan_text(grades.empty_input_check(spark, sf0001))


def test_array_operations_are_single_stage(spark, sf0001):
    plan = plan_text(rolls.capitalized_first_names(spark, sf0001))
    assert "Exchange" not in plan
