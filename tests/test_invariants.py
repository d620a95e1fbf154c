"""Laws that tie the reports together, checked on the dirty tables."""

import math

from pyspark.sql import functions as F

from comptoir.operators import sales as sales_ops
from comptoir.plans import invoices, orders, rolls, sales
from comptoir.tables import read_table


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None
                                         and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def test_city_revenues_add_up_to_state_totals(spark, odd):
    states = {r.state: r.revenue for r in sales.state_revenue_totals(spark, odd).collect()}
    cities = sales.city_revenue(spark, odd).groupBy("state").agg(F.sum("revenue").alias("r"))
    for r in cities.collect():
        assert close(r.r, states[r.state])
    flagship = {r.state: r.Ventes_par_departement for r in
                sales.state_sales(spark, odd).select("state", "Ventes_par_departement")
                .distinct().collect()}
    assert flagship.keys() == states.keys()
    assert all(close(flagship[s], states[s]) for s in states)


def test_city_shares_add_up_to_one(spark, odd):
    shares = sales.city_share_of_state(spark, odd)
    clean = shares.groupBy("state").agg(F.sum("share").alias("s"),
                                        F.count(F.when(F.col("share").isNull(), 1)).alias("nulls"))
    for r in clean.filter("nulls = 0").collect():
        assert math.isclose(r.s, 1.0, rel_tol=1e-9)


def test_unmatched_and_joined_lines_account_for_every_line(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    joined_ids = sales_ops.sales_star(lines, read_table(spark, odd, "shop_orders"),
                                      read_table(spark, odd, "products"))
    matched = lines.join(joined_ids.select("orderlineid").distinct(), "orderlineid", "left_semi")
    unmatched = sales.unmatched_order_lines(spark, odd)
    assert matched.count() + unmatched.count() == lines.count()


def test_invoice_counts_add_up_to_the_table(spark, odd):
    n = read_table(spark, odd, "invoice_lines").count()
    for df, column in [(invoices.invoice_file_row_counts(spark, odd), "n_rows"),
                       (invoices.daily_country_net_income(spark, odd), "lines"),
                       (invoices.country_discount_tiers(spark, odd), "lines"),
                       (invoices.customer_invoice_totals(spark, odd), "lines"),
                       (invoices.stock_code_revenue(spark, odd), "lines"),
                       (invoices.late_invoice_lines(spark, odd), "n_lines")]:
        assert df.agg(F.sum(column)).first()[0] == n


def test_periods_contain_their_time(spark, odd):
    rows = orders.order_period_seconds(spark, odd)
    assert rows.filter(~((F.col("start") <= F.col("orderdate")) &
                         (F.col("orderdate") < F.col("end")))).count() == 0
    dated = read_table(spark, odd, "shop_orders").filter("orderdate IS NOT NULL").count()
    assert orders.order_counts_5second(spark, odd).agg(F.sum("n_orders")).first()[0] == dated
    assert orders.order_period_days(spark, odd).count() == dated


def test_name_count_equals_list_length(spark, odd):
    counts = rolls.count_names_ending_in_n(spark, odd)
    names = rolls.names_ending_in_n(spark, odd)
    both = counts.join(names, "roll_id")
    mismatched = both.filter(~F.col("n_names_n").eqNullSafe(F.size("names_n")) &
                             F.col("names_n").isNotNull())
    assert mismatched.count() == 0
    assert both.filter(F.col("names_n").isNull() & F.col("n_names_n").isNotNull()).count() == 0
