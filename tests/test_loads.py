"""Loads that can be repeated, and customer segments."""

from comptoir.operators import customers
from comptoir.plans.archive import load_order_line_facts
from comptoir.plans.customers import customer_segments
from comptoir.tables import read_table


def test_sales_table_is_replaced_and_conflicts_are_listed(spark, odd, workdir):
    tables = [read_table(spark, odd, t) for t in ("order_lines", "shop_orders", "products")]
    for _ in range(2):
        rows = load_order_line_facts(*tables, f"{workdir}/facts", f"{workdir}/conflicts")
        assert rows.count() == tables[0].select("orderlineid").distinct().count()
    conflicts = spark.read.parquet(f"{workdir}/conflicts")
    assert conflicts.columns == tables[2].columns


def test_customers_lie_nearest_to_their_own_segment(spark, sf001):
    rows = customer_segments(spark, sf001).toPandas()
    values = rows[["days_since", "orders", "spent"]].clip(lower=0).map(float)
    values = (values + 1).transform("log")
    values = (values - values.mean()) / values.std(ddof=0)
    means = values.groupby(rows["segment"]).mean()
    assert list(means.index) == [1, 2, 3, 4]
    distances = ((values.to_numpy()[:, None, :] - means.to_numpy()[None]) ** 2).sum(axis=2)
    misplaced = (distances.argmin(axis=1) + 1 != rows["segment"]).sum()
    assert misplaced <= -(-len(rows) // 100)


def test_no_customers_no_segments(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders").limit(0)
    assert customers.segments(customers.order_habits(orders)).count() == 0
