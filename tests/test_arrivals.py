"""Routing storage notifications, on made-up notifications and on the tables."""

import datetime
import itertools

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import tables
from tablegate.operators import arrivals

SCHEMA = ("notification_id bigint, received_at timestamp_ntz, records array<struct<event_name: string, "
          "event_time: timestamp_ntz, bucket: string, object_key: string, size: bigint, sequencer: string>>")
T0 = datetime.datetime(2024, 1, 1)


def rec(key, name="ObjectCreated:Put", seq="01", minutes=0, size=10, bucket="B"):
    return (name, T0 + datetime.timedelta(minutes=minutes), bucket, key, size, seq)


def notifications(spark, items):
    rows = [(i + 1, T0 + datetime.timedelta(minutes=i), list(recs)) for i, recs in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


def test_paths_of_the_fixture_keys(spark):
    keys = ["bronce/orders/jan.csv", "bronce/orders/2020/jan.csv", "bronce/orders/bronce/jan.csv",
            "bronce/orders/jan.csv.csv"]
    got = {r.notification_id: r for r in arrivals.routes(notifications(spark, [[rec(k)] for k in keys])).collect()}
    assert got[1].accepted_path == "s3://B/silver/orders/jan/"
    assert got[1].reject_path == "s3://B/reject/orders/jan/"
    assert got[1].input_path == "s3://B/bronce/orders/jan.csv"
    assert got[2].accepted_path == "s3://B/silver/orders/2020/jan/"
    assert got[3].accepted_path == "s3://B/silver/orders/bronce/jan/"
    assert got[4].accepted_path == "s3://B/silver/orders/jan/"


def test_ignored_reasons(spark):
    ev = notifications(spark, [
        [rec("bronce/orders/a.csv"), rec("bronce/orders/b.csv")],
        [rec("bronce/orders/a.csv", name="ObjectRemoved:Delete", size=None)],
        [rec("tmp/a.csv")],
        [rec("bronce/orders/a.CSV")],
        [rec("bronce/orders/")],
    ])
    got = {(r.notification_id, r.rec): r.reason for r in arrivals.ignored(ev).collect()}
    assert got == {(1, 2): "not_first", (2, 1): "not_created", (3, 1): "outside_prefix", (4, 1): "not_csv",
                   (5, 1): "not_csv"}
    assert [r.notification_id for r in arrivals.routes(ev).collect()] == [1]


def brute_force_collisions(pairs):
    out = set()
    for (ka, pa), (kb, pb) in itertools.product(pairs, pairs):
        if ka != kb and pa == pb and ka < kb:
            out.add((ka, kb, "same", pa, pb))
        if ka != kb and pb.startswith(pa) and len(pb) > len(pa):
            out.add((ka, kb, "nested", pa, pb))
    return out


def test_collisions_against_brute_force(spark):
    keys = ["bronce/orders/a.csv", "bronce/orders/a.csv.csv", "bronce/orders/a/b.csv", "bronce/orders/a/b/c.csv",
            "bronce/orders/x.csv", "bronce/orders/a.csv"]
    ev = notifications(spark, [[rec(k)] for k in keys])
    got = {tuple(r) for r in arrivals.path_collisions(ev).collect()}
    pairs = {(r.object_key, r.accepted_path) for r in arrivals.routes(ev).collect()}
    assert got == brute_force_collisions(pairs)
    assert ("bronce/orders/a.csv", "bronce/orders/a.csv.csv", "same", "s3://B/silver/orders/a/",
            "s3://B/silver/orders/a/") in got


def test_object_state_orders_by_sequencer(spark):
    ev = notifications(spark, [
        [rec("bronce/orders/a+b.csv", seq="0FF", minutes=5)],
        [rec("bronce/orders/a%20b.csv", name="ObjectRemoved:Delete", seq="100", minutes=1, size=None)],
        [rec("bronce/orders/a+b.csv", seq="0FF", minutes=5)],
        [rec("bronce/orders/c.csv", seq="9")],
        [rec("bronce/orders/c.csv", seq="A", size=20)],
    ])
    got = {r.object_key: r for r in arrivals.object_state(ev).collect()}
    assert set(got) == {"bronce/orders/a b.csv", "bronce/orders/c.csv"}
    assert got["bronce/orders/a b.csv"].exists is False and got["bronce/orders/a b.csv"].sequencer == "100"
    assert got["bronce/orders/c.csv"].size == 20
    dups = arrivals.duplicate_deliveries(ev).collect()
    assert [(d.object_key, d.deliveries) for d in dups] == [("bronce/orders/a+b.csv", 2)]


def test_final_contents_respect_run_order_and_nesting(spark):
    runs = spark.createDataFrame([
        ((1, 1), "s3://B/silver/o/a/", "s3://B/reject/o/a/", "a.csv"),
        ((2, 2), "s3://B/silver/o/a/b/", "s3://B/reject/o/a/b/", "a/b.csv"),
        ((3, 3), "s3://B/silver/o/c/b/", "s3://B/reject/o/c/b/", "c/b.csv"),
        ((4, 4), "s3://B/silver/o/c/", "s3://B/reject/o/c/", "c.csv"),
        ((5, 5), "s3://B/silver/o/a/", "s3://B/reject/o/a/", "a.csv.csv"),
    ], "order struct<t: int, id: int>, accepted_path string, reject_path string, file_key string")
    got = {(r.path, r.file_key) for r in arrivals.final_contents(runs).collect()}
    assert got == {("s3://B/silver/o/a/", "a.csv.csv"), ("s3://B/reject/o/a/", "a.csv.csv"),
                   ("s3://B/silver/o/c/", "c.csv"), ("s3://B/reject/o/c/", "c.csv")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routes_of_the_tables_against_python(spark, scale):
    from tablegate.plans.arrivals import route_object_events
    con = duckdb.connect()
    rows = con.sql(f"SELECT notification_id, records FROM '{tables(scale)}/object_events.parquet'").fetchall()
    want = set()
    for nid, recs in rows:
        if not recs:
            continue
        r = recs[0]
        k = r["object_key"]
        if r["event_name"].startswith("ObjectCreated:") and k.startswith("bronce/orders/") and k.endswith(".csv"):
            folder, stem = k[:k.rfind("/") + 1], k[k.rfind("/") + 1:].replace(".csv", "")
            base = f"s3://{r['bucket']}/"
            want.add((nid, base + k, base + folder.replace("bronce/", "silver/", 1) + stem + "/",
                      base + folder.replace("bronce/", "reject/", 1) + stem + "/"))
    assert {tuple(r) for r in route_object_events(spark, tables(scale)).collect()} == want


def test_event_driven_paths_hold_their_files_rows(spark):
    from tablegate.plans.arrivals import event_driven_cleanse
    from tablegate.plans.landing import cleanse_landed_file
    out = event_driven_cleanse(spark, tables("sf0.01"))
    per_file = cleanse_landed_file(spark, tables("sf0.01"))
    assert out.drop("path").exceptAll(per_file).count() == 0
    assert out.where(F.col("path").contains("/silver/") != (F.col("zone") == "accepted")).count() == 0
