"""Zone writing laws: nothing lost, replayable, files replaced per delivery."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import tables
from oracle import rows_of_spark
from tablegate.plans import order_lines
from tablegate.plans.order_lines import cleanse, judged

SCALE = "sf0.001"


def counts(df):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy("source_key", "zone").count().collect()}


def test_cleanse_keeps_every_row_per_file(spark, scratch):
    rows = judged(spark, tables(SCALE))
    out = cleanse(rows, f"{scratch}/zones")
    assert out.count() == rows.count()
    per_input = {r.source_key: r["count"] for r in rows.groupBy("source_key").count().collect()}
    per_output = {r.source_key: r["count"] for r in out.groupBy("source_key").count().collect()}
    assert per_input == per_output
    assert counts(out) == counts(rows)
    assert os.path.isdir(f"{scratch}/zones/zone=accepted") and os.path.isdir(f"{scratch}/zones/zone=rejected")


def test_cleanse_twice_gives_the_same_zones(spark, scratch):
    rows = judged(spark, tables(SCALE))
    first = rows_of_spark(cleanse(rows, f"{scratch}/z"))
    second = rows_of_spark(cleanse(rows, f"{scratch}/z"))
    assert first == second


def test_parity_accepts_the_same_rows(spark):
    a = order_lines.cleanse_order_lines(spark, tables(SCALE)).where("zone = 'accepted'")
    b = order_lines.cleanse_order_lines_parity(spark, tables(SCALE)).where("zone = 'accepted'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    lost = order_lines.lost_order_lines(spark, tables(SCALE)).count()
    total = order_lines.conformed_order_lines(spark, tables(SCALE)).count()
    assert order_lines.cleanse_order_lines_parity(spark, tables(SCALE)).count() + lost == total


def _deliveries(spark, scratch):
    """Two deliveries of one made-up file: the second drops a line and changes a value."""
    rows = judged(spark, tables(SCALE))
    key = rows.select("source_key").orderBy("source_key").first().source_key
    base = rows.where(F.col("source_key") == key)
    first = base.withColumn("landed_at", F.col("landed_at") - F.expr("INTERVAL 1 DAY"))
    second = base.where(F.col("line_no") > 1).withColumn("zone", F.lit("accepted"))
    others = rows.where(F.col("source_key") != key)
    return rows.schema, key, first, second, others


def test_preview_keeps_only_the_first_lines_while_it_reads(spark):
    plan = order_lines.split_preview(spark, tables(SCALE))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" not in plan  # it sorts all lines that a task reads


def small_files(spark, numbers, day, zone="accepted"):
    """One made-up row for each of many files."""
    rows = spark.createDataFrame([(f"f{n}", n, zone) for n in numbers], "source_key string, n int, zone string")
    return rows.withColumn("landed_at", F.to_timestamp_ntz(F.lit(f"2020-01-0{day} 00:00:00")))


@pytest.mark.parametrize("job", [order_lines.cleanse_order_lines, order_lines.cleanse_order_lines_parity])
def test_lines_are_spread_before_they_are_converted(spark, monkeypatch, job):
    written = []
    write = order_lines.write_zones
    monkeypatch.setattr(order_lines, "write_zones", lambda rows, *a, **k: (written.append(rows), write(rows, *a, **k)))
    job(spark, tables(SCALE))
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "RLIKE" in above and "RLIKE" not in below
