"""Streaming jobs over the tables folder: each table is read as a file stream.

Every new Parquet file under a table is a new input; here the whole table
arrives at once and the stream runs until it has taken everything
(``availableNow``).  Checkpoints and sinks live in a fresh folder under the
session's shared checkpoint folder.  Results are read back from the sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.contract import load_contract
from tablegate.operators import arrivals
from tablegate.plans.order_lines import conformed
from tablegate.session import new_work_dir
from tablegate.sources.tables import stream_table
from tablegate.streaming import order_lines as streams

# Raw categorical columns whose values the domain rules watch.
WATCHED = ("ship_mode", "segment", "region", "category", "sub_category")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_rule_failure_counts(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    work = new_work_dir(spark, "stream-rule-counts")
    _run(streams.start_rule_counts(stream_table(spark, tables, "order_lines"), contract, f"{work}/sink",
                                   f"{work}/checkpoint"))
    return streams.read_rule_counts(spark, f"{work}/sink", contract)


def stream_verdict_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    work = new_work_dir(spark, "stream-verdicts")
    _run(streams.start_verdict_counts_by_file(stream_table(spark, tables, "order_lines"), contract,
                                              f"{work}/sink", f"{work}/checkpoint"))
    return streams.read_verdict_counts_by_file(spark, f"{work}/sink")


def stream_value_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    work = new_work_dir(spark, "stream-values")
    _run(streams.start_value_frequencies(stream_table(spark, tables, "order_lines"), WATCHED, f"{work}/sink",
                                         f"{work}/checkpoint"))
    return streams.read_value_frequencies(spark, f"{work}/sink")


def stream_upsert_by_file(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    work = new_work_dir(spark, "stream-upsert")
    _run(streams.start_delivery_merge(stream_table(spark, tables, "order_lines"), contract, f"{work}/zones",
                                      f"{work}/checkpoint"))
    schema = conformed(spark, tables, contract).schema
    return streams.read_merged_zones(spark, f"{work}/zones", schema).select(*schema.names, "zone")


ROUTE_COLUMNS = ("notification_id", "input_path", "accepted_path", "reject_path")


def stream_route_events(spark: SparkSession, tables: str) -> DataFrame:
    """Route notifications as they arrive; the file sink's log keeps each output exactly once."""
    work = new_work_dir(spark, "stream-routes")
    routed = arrivals.routes(stream_table(spark, tables, "object_events")).select(*ROUTE_COLUMNS)
    query = (routed.writeStream.format("parquet").option("path", f"{work}/sink")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(routed.schema).parquet(f"{work}/sink").select(*[F.col(c) for c in ROUTE_COLUMNS])
