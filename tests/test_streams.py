"""Streaming jobs survive stops, restarts and replayed batches, and end where batch jobs do."""

import os

from pyspark.sql import functions as F

from conftest import tables
from oracle import rows_of_spark
from tablegate.contract import load_contract
from tablegate.plans import order_lines
from tablegate.sources.tables import read_table
from tablegate.streaming import order_lines as streams
from tablegate.streaming.sinks import VersionedSink

SCALE = "sf0.001"


def arrival_parts(spark, parts):
    """Order lines cut into ``parts`` frames by landed_at ranges, in arrival order."""
    raw = read_table(spark, tables(SCALE), "order_lines")
    cuts = raw.select(F.percentile_approx("landed_at", [i / parts for i in range(1, parts)]).alias("c")).first().c
    bounds = [None, *cuts, None]
    frames = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("landed_at") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("landed_at") <= F.lit(bounds[i + 1]))
        frames.append(raw.where(cond).coalesce(1))
    return raw.schema, frames


def stage_parts(spark, folder, parts):
    """Write all parts as Parquet files under ``folder``."""
    schema, frames = arrival_parts(spark, parts)
    for i, f in enumerate(frames):
        f.write.mode("overwrite").parquet(f"{folder}/part{i}")
    return schema


def source(spark, schema, folder):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_rule_counts_with_restart(spark, scratch):
    contract = load_contract(spark, tables(SCALE))
    schema, frames = arrival_parts(spark, 4)
    incoming = f"{scratch}/incoming"
    for i, frame in enumerate(frames):
        frame.write.parquet(f"{incoming}/part{i}")
        run(streams.start_rule_counts(source(spark, schema, incoming), contract, f"{scratch}/sink",
                                      f"{scratch}/cp"))
    got = streams.read_rule_counts(spark, f"{scratch}/sink", contract)
    want = order_lines.rule_failure_counts(spark, tables(SCALE))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_verdict_and_value_counts_match_batch(spark, scratch):
    contract = load_contract(spark, tables(SCALE))
    schema = stage_parts(spark, f"{scratch}/in", 3)
    run(streams.start_verdict_counts_by_file(source(spark, schema, f"{scratch}/in"), contract, f"{scratch}/v",
                                             f"{scratch}/cpv"))
    got = streams.read_verdict_counts_by_file(spark, f"{scratch}/v")
    conf = order_lines.conformed(spark, tables(SCALE), contract)
    from tablegate.operators.audit import zone_counts
    assert rows_of_spark(got) == rows_of_spark(zone_counts(conf, contract, ("source_key", "landed_at")))
    cols = ("ship_mode", "region")
    run(streams.start_value_frequencies(source(spark, schema, f"{scratch}/in"), cols, f"{scratch}/f",
                                        f"{scratch}/cpf"))
    raw = read_table(spark, tables(SCALE), "order_lines")
    want = None
    for c in cols:
        part = raw.where(F.col(c).isNotNull()).groupBy(F.lit(c).alias("column_name"), F.col(c).alias("value")).count()
        want = part if want is None else want.unionByName(part)
    assert rows_of_spark(streams.read_value_frequencies(spark, f"{scratch}/f")) == rows_of_spark(want)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    batch = spark.createDataFrame([("a", 3)], "k string, n bigint")
    sink = VersionedSink(f"{scratch}/s", ["k"])
    sink(batch, 0)
    sink(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    sink(spark.createDataFrame([("a", 5)], "k string, n bigint"), 1)
    assert [tuple(r) for r in sink.read(spark, "k string, n bigint").collect()] == [("a", 5)]


def test_delivery_merge_matches_batch_reload(spark, scratch):
    contract = load_contract(spark, tables(SCALE))
    schema = stage_parts(spark, f"{scratch}/in", 3)
    run(streams.start_delivery_merge(source(spark, schema, f"{scratch}/in"), contract, f"{scratch}/z",
                                     f"{scratch}/cp"))
    zone_schema = order_lines._zone_schema(order_lines.judged(spark, tables(SCALE)))
    got = streams.read_merged_zones(spark, f"{scratch}/z", zone_schema)
    want = order_lines.reload_redelivered_files(spark, tables(SCALE))
    assert rows_of_spark(got) == rows_of_spark(want)
    # replaying the last batch leaves the zones as they are
    merge = streams.DeliveryMerge(f"{scratch}/z", contract)
    merge(spark.read.parquet(f"{scratch}/in/part2"), 2)
    assert rows_of_spark(streams.read_merged_zones(spark, f"{scratch}/z", zone_schema)) == rows_of_spark(want)


# Made-up CSV files for the landing stream.
HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
          "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit\n")
LINE = ("{n},US-2020-00000{n},1/5/2020,1/8/2020,Second Class,AB-0000{n},Ana,Consumer,United States,Springfield,"
        "Lomar,02150,West,OFF-PA-1000000{n},Office Supplies,Paper,\"Paper, 8\"\"\",12.5,{q},0.2,-4.25\n")


def put(root, key, lines, mtime):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(LINE.format(n=n, q=q) for n, q in lines))
    os.utime(path, (mtime, mtime))
