"""Sales jobs: distinct orders and customers per total, and how often lines are moved and repeated."""

import datetime

from pyspark.sql import functions as F

from conftest import tables
from tablegate.plans import sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_are_shuffled_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many files
    try:
        assert plan(sales.clean_sales(spark, tables("sf0.001"))).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_monthly_totals_count_an_order_once(spark):
    # made-up lines: order A in two regions and two categories, one line without an order
    rows = [("A", "X", "East", "Toys"), ("a", "Y", "West", "Toys"), ("A\n", "X", "West", "Food"), ("B", "X", "East", "Toys"),
            (None, "X", "East", "Food"), ("C", None, None, "Food")]
    lines = (spark.createDataFrame(rows, "order_id string, customer_id string, region string, category string")
             .select("*", F.lit(datetime.date(2020, 1, 5)).alias("order_date"), F.lit(2).alias("quantity"),
                     F.lit(1.5).alias("sales"), F.lit(0.5).alias("profit")))
    summary = sales.monthly_summary(lines)
    assert "gid" not in plan(summary)  # orders are not repeated for every distinct count in every total
    got = {(r.region, r.category): (r.lines, r.orders, r.customers, r.quantity, r.sales) for r in summary.collect()}
    assert got == {
        ("East", "Toys"): (2, 2, 1, 4, 3.0), ("West", "Toys"): (1, 1, 1, 2, 1.5), ("West", "Food"): (1, 1, 1, 2, 1.5),
        ("East", "Food"): (1, 0, 1, 2, 1.5), (None, "Food"): (1, 1, 0, 2, 1.5),
        ("East", "ALL"): (3, 2, 1, 6, 4.5), ("West", "ALL"): (2, 1, 2, 4, 3.0), (None, "ALL"): (1, 1, 0, 2, 1.5),
        ("ALL", "Toys"): (3, 2, 2, 6, 4.5), ("ALL", "Food"): (3, 2, 1, 6, 4.5), ("ALL", "ALL"): (6, 3, 2, 12, 9.0)}
