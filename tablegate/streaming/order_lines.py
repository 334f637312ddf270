"""Streaming jobs over raw order lines arriving as Parquet files.

The source is any streaming DataFrame of raw order lines (for example
``sources.tables.stream_table``).  Counts are Spark stateful aggregations whose
state lives in the checkpoint; each micro-batch's updated counts go to an
idempotent versioned sink, so a stop, a restart or a replayed batch never
counts a row twice.  The merge into zones replaces a file's rows per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.contract import Contract
from tablegate.operators import audit
from tablegate.operators.conform import conform, rename_by_position
from tablegate.operators.judge import rule_checks, with_zone
from tablegate.operators.zones import merge_deliveries, read_zones
from tablegate.streaming.sinks import VersionedSink

META = ("source_key", "line_no", "landed_at")


def _conformed(raw: DataFrame, contract: Contract) -> DataFrame:
    return conform(rename_by_position(raw, contract, keep=META), contract, keep=META)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- running rule counts ----------------------------------------------------------

RULE_COUNTS_DDL = "rule_id string, seq int, column_name string, passed bigint, failed bigint, unknown bigint"


def rule_counts_sink(path: str, contract: Contract) -> VersionedSink:
    """Sink that stores one row per rule; the aggregation emits one wide row per update."""
    n = len(contract.enforced)
    cols = [f"_p{i}" for i in range(n)] + [f"_f{i}" for i in range(n)] + [f"_u{i}" for i in range(n)]

    def to_rows(batch: DataFrame) -> DataFrame:
        items = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.seq).alias("seq"),
                          F.lit(r.column).alias("column_name"), F.col(f"_p{i}").alias("passed"),
                          F.col(f"_f{i}").alias("failed"), F.col(f"_u{i}").alias("unknown"))
                 for i, r in enumerate(contract.enforced)]
        return batch.select(*cols).select(F.inline(F.array(*items)))

    return VersionedSink(path, ["rule_id"], to_rows)


def start_rule_counts(raw: DataFrame, contract: Contract, sink_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    rows = _conformed(raw, contract)
    aggs = []
    for i, (_, c) in enumerate(rule_checks(contract)):
        aggs += [F.count_if(c).alias(f"_p{i}"), F.count_if(~c).alias(f"_f{i}"),
                 F.count_if(c.isNull()).alias(f"_u{i}")]
    counts = rows.agg(*aggs)
    return _start(counts, rule_counts_sink(sink_path, contract), checkpoint, "update", available_now)


def read_rule_counts(spark: SparkSession, sink_path: str, contract: Contract) -> DataFrame:
    return rule_counts_sink(sink_path, contract).read(spark, RULE_COUNTS_DDL)


# --- per-delivery verdict counts -----------------------------------------------------

VERDICT_COUNTS_DDL = ("source_key string, landed_at timestamp_ntz, rows bigint, accepted bigint, rejected bigint, "
                      "lost bigint")


def start_verdict_counts_by_file(raw: DataFrame, contract: Contract, sink_path: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    counts = audit.zone_counts(_conformed(raw, contract), contract, by=("source_key", "landed_at"))
    return _start(counts, VersionedSink(sink_path, ["source_key", "landed_at"]), checkpoint, "update", available_now)


def read_verdict_counts_by_file(spark: SparkSession, sink_path: str) -> DataFrame:
    return VersionedSink(sink_path, ["source_key", "landed_at"]).read(spark, VERDICT_COUNTS_DDL)


# --- running value counts --------------------------------------------------------------

VALUE_COUNTS_DDL = "column_name string, value string, n bigint"


def start_value_frequencies(raw: DataFrame, columns, sink_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    items = [F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
             for c in columns]
    long = raw.select(F.explode(F.array_compact(F.array(*items))).alias("_x")).select("_x.*")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, VersionedSink(sink_path, ["column_name", "value"]), checkpoint, "update", available_now)


def read_value_frequencies(spark: SparkSession, sink_path: str) -> DataFrame:
    return VersionedSink(sink_path, ["column_name", "value"]).read(spark, VALUE_COUNTS_DDL)


# --- merge deliveries into zones ---------------------------------------------------------

class DeliveryMerge:
    """foreachBatch target: judged rows of each batch's newest delivery per file replace what
    older deliveries left in either zone.  A delivery spread over several batches keeps all its
    parts; a replayed batch replaces only its own part."""

    def __init__(self, root: str, contract: Contract):
        self.root = root
        self.contract = contract

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(with_zone(_conformed(batch, self.contract), self.contract), self.root, part=batch_id, whole=False)


def start_delivery_merge(raw: DataFrame, contract: Contract, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    return _start(raw, DeliveryMerge(root, contract), checkpoint, "append", available_now)


def read_merged_zones(spark: SparkSession, root: str, schema) -> DataFrame:
    """Both zones as readers see them: per source file only its latest delivery."""
    return read_zones(spark, root, schema)

