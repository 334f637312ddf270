"""Event-driven runs resolved by Spark against running them one at a time in Python."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tablegate.plans.arrivals import cleanse_run_report, event_driven_cleanse, recover_skipped_files
from tablegate.sources.tables import read_table

HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
          "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit\n")
T0 = datetime.datetime(2024, 3, 1)


def body(*ids):
    # Made-up order lines; odd ids carry an out-of-domain region and are rejected.
    return HEADER + "".join(
        f"{i},US-2024-00000{i % 10},3/1/2024,3/4/2024,Same Day,AB-0000{i % 10},Ana,Consumer,United States,Lomar,"
        f"Tervia,02150,{'North' if i % 2 else 'West'},OFF-PA-1000000{i % 10},Office Supplies,Paper,Paper,1.5,1,0,0.5\n"
        for i in ids)


FILES = [  # (file_key, minutes after T0, body)
    ("bronce/orders/a.csv", 0, body(1, 2)),
    ("bronce/orders/a/b.csv", 1, body(3, 4)),
    ("bronce/orders/a.csv.csv", 2, body(5, 6)),
    ("bronce/orders/c d.csv", 3, body(7, 8)),
    ("bronce/orders/a.csv", 10, body(9, 10)),
    ("bronce/orders/bad.csv", 4, "Row ID,Order ID\n1,2\n"),
    ("bronce/orders/kept.csv", 5, body(11, 12)),
    ("bronce/orders/kept.csv", 15, "Row ID,Order ID\n1,2\n"),
    ("bronce/orders/late.csv", 16, body(13)),
    ("bronce/orders/late.csv", 18, HEADER),
    ("elsewhere/e.csv", 1, body(14)),
]
EVENTS = [  # (notification id, minutes received, key as sent, event minutes)
    (1, 5, "bronce/orders/a.csv", 0.5),
    (2, 6, "bronce/orders/a/b.csv", 1.5),
    (3, 7, "bronce/orders/c+d.csv", 3.5),
    (4, 8, "bronce/orders/a.csv.csv", 2.5),
    (5, 9, "bronce/orders/missing.csv", 9),
    (6, 12, "bronce/orders/a/b.csv", 12),
    (7, 4.5, "bronce/orders/bad.csv", 4.2),
    (8, 13, "bronce/orders/a.csv", 11),
    (9, 14, "bronce/orders/kept.csv", 6),
    (10, 17, "bronce/orders/kept.csv", 16),  # its header is bad: what run 9 wrote stays
    (11, 18, "bronce/orders/late.csv", 17),
    (12, 19, "bronce/orders/late.csv", 18),
]


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def delivery(key, event):
    """Landing time and body of the file's latest delivery at the event's time."""
    return max(((m, b) for k, m, b in FILES if k == key and m <= event), default=None)


def good(text):
    return len(text.splitlines()[0].split(",")) == 21


def row_ids(text):
    return [int(line.split(",")[0]) for line in text.splitlines()[1:]]


def simulate():
    """Run each qualifying notification in arrival order: clear both paths (nested folders too), write."""
    held = {}
    for nid, received, key, event in sorted(EVENTS, key=lambda e: (e[1], e[0])):
        decoded = key.replace("+", " ")
        found = delivery(decoded, event)
        if not found or not good(found[1]):
            continue
        folder, stem = key[:key.rfind("/") + 1], key[key.rfind("/") + 1:].replace(".csv", "")
        paths = {z: "s3://B/" + folder.replace("bronce/", z + "/", 1) + stem + "/" for z in ("silver", "reject")}
        for p in paths.values():
            for q in [q for q in held if q.startswith(p)]:
                del held[q]
        for row_id in row_ids(found[1]):
            zone = "silver" if row_id % 2 == 0 else "reject"
            held.setdefault(paths[zone], set()).add((decoded, at(found[0]), row_id))
    return {(p, k, t, r) for p, rows in held.items() for k, t, r in rows}


@pytest.fixture(scope="module")
def folder(spark):
    """The made-up files and notifications as tables."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("field_specs", "rule_catalog"):
        read_table(spark, tables("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(k, at(m), b) for k, m, b in FILES], "file_key string, landed_at timestamp_ntz, body string") \
        .write.parquet(f"{folder}/landed_files.parquet")
    schema = ("notification_id bigint, received_at timestamp_ntz, records array<struct<event_name: string, "
              "event_time: timestamp_ntz, bucket: string, object_key: string, size: bigint, sequencer: string>>")
    spark.createDataFrame([(n, at(r), [("ObjectCreated:Put", at(e), "B", k, 1, "01")]) for n, r, k, e in EVENTS],
                          schema).write.parquet(f"{folder}/object_events.parquet")
    return folder


def test_event_runs_match_sequential_simulation(spark, folder):
    out = event_driven_cleanse(spark, folder)
    got = {(r.path, r.file_key, r.landed_at, r.row_id) for r in out.collect()}
    assert got == simulate()
    assert out.where(F.col("path").contains("/silver/") != (F.col("zone") == "accepted")).count() == 0


def test_run_report_tells_the_outcome_of_every_run(spark, folder):
    want = set()
    for nid, _, key, event in EVENTS:
        found = delivery(key.replace("+", " "), event)
        done = found and good(found[1])
        odd = sum(i % 2 for i in row_ids(found[1])) if done else 0
        want.add((nid, key.replace("+", " "), at(found[0]) if found else None,
                  "done" if done else "bad_header" if found else "no_file",
                  len(row_ids(found[1])) - odd if done else 0, odd))
    got = [tuple(r) for r in cleanse_run_report(spark, folder).collect()]
    assert len(got) == len(EVENTS) and set(got) == want


def test_files_that_no_notification_names_exactly_are_recovered(spark, folder):
    latest = {k: max((m, b) for other, m, b in FILES if other == k) for k, _, _ in FILES}
    taken = {(key, found[0]) for _, _, key, event in EVENTS if (found := delivery(key, event))}
    want = {(k, at(m), i, "rejected" if i % 2 else "accepted") for k, (m, b) in latest.items()
            if k.startswith("bronce/orders/") and (k, m) not in taken and good(b) for i in row_ids(b)}
    got = [(r.file_key, r.landed_at, r.row_id, r.zone) for r in recover_skipped_files(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
