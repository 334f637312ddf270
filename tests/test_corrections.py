"""Rejected lines that pass once blanks and letter case are corrected."""

from pyspark.sql import functions as F

from conftest import tables
from tablegate.contract import load_contract
from tablegate.plans import order_lines


def test_texts_are_trimmed_and_put_in_their_declared_case(spark):
    contract = load_contract(spark, tables("sf0.001"))
    # Made-up values: only the named columns hold text.
    made_up = {"order_id": " us-2020-000001\n", "ship_mode": "same DAY", "customer_id": "ab-00001", "city": " Ana ",
               "region": "north", "state": "lomar", "category": "Furniture"}
    columns = [F.lit("k").alias("source_key"), F.lit(1).alias("line_no"), F.lit(None).alias("landed_at"),
               *[F.lit(made_up.get(c)).cast("string").alias(c) for c in contract.names]]
    row = order_lines.corrected_texts(spark.range(1).select(*columns), contract).first()
    assert (row.order_id, row.ship_mode, row.customer_id, row.city) == ("US-2020-000001", "Same Day", "ab-00001", "Ana")
    assert (row.region, row.state, row.category, row.segment) == ("north", "lomar", "Furniture", None)
    assert row.corrected == ["order_id", "ship_mode", "city"]


def test_released_lines_were_rejected_and_name_their_corrections(spark):
    released = order_lines.quarantine_release(spark, tables("sf0.001")).select(*order_lines.META, "corrected").collect()
    rejected = {tuple(r) for r in order_lines.rejected_order_lines(spark, tables("sf0.001"))
                .select(*order_lines.META).collect()}
    assert released and all(r.corrected and tuple(r)[:3] in rejected for r in released)
