"""Jobs over the raw order lines: conform, judge, split into zones and audit.

Every job takes the Spark session and the folder holding the tables
(``order_lines``, ``field_specs``, ``rule_catalog``) and returns a DataFrame.
Jobs that write zones put them in a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.contract import Contract, load_contract
from tablegate.operators import audit, deliveries
from tablegate.operators.conform import conform, rename_by_position
from tablegate.operators.judge import (ACCEPTED, REJECTED, accepted, fence, rejected, rule_checks, rule_ids_where, unknown,
                                       verdict_column, with_zone)
from tablegate.operators.zones import deal_lines, merge_deliveries, read_zones, write_zones
from tablegate.session import new_work_dir, shared_root
from tablegate.sources.tables import read_table

META = ("source_key", "line_no", "landed_at")


def raw_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_lines")


def standardized(spark: SparkSession, tables: str, contract: Contract | None = None) -> DataFrame:
    contract = contract or load_contract(spark, tables)
    return rename_by_position(raw_lines(spark, tables), contract, keep=META)


def conformed(spark: SparkSession, tables: str, contract: Contract | None = None) -> DataFrame:
    contract = contract or load_contract(spark, tables)
    return conform(standardized(spark, tables, contract), contract, keep=META)


# --- conform and judge -------------------------------------------------------

def rename_by_position_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines with the 21 data columns renamed, by position, to the declared names."""
    return standardized(spark, tables)


def conformed_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw lines named by position and converted to the declared types."""
    return conformed(spark, tables)


def row_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Three-valued verdict of every raw line under the enforced rules."""
    contract = load_contract(spark, tables)
    return conformed(spark, tables, contract).select(*META, verdict_column(contract).alias("verdict"))


def accepted_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The clean zone's content: conformed lines whose verdict is TRUE."""
    contract = load_contract(spark, tables)
    return accepted(conformed(spark, tables, contract), contract)


def rejected_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The reject zone's content: verdict FALSE or unknown, so that no line is lost."""
    contract = load_contract(spark, tables)
    return rejected(conformed(spark, tables, contract), contract, on_unknown="reject")


def rejected_order_lines_parity(spark: SparkSession, tables: str) -> DataFrame:
    """The original reject zone: verdict FALSE only."""
    contract = load_contract(spark, tables)
    return rejected(conformed(spark, tables, contract), contract, on_unknown="drop")


def lost_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of unknown verdict, which a split on ``p`` / ``~p`` writes nowhere."""
    contract = load_contract(spark, tables)
    return unknown(conformed(spark, tables, contract), contract)


def reject_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Evidence for every rejected line, stored as Parquet: failed rules, undecided rules, raw texts."""
    contract = load_contract(spark, tables)
    std = standardized(spark, tables, contract).withColumn("raw", F.array(*contract.names))
    rows = conform(std, contract, keep=(*META, "raw"))
    checks = rule_checks(contract)
    judged_rows = fence(rows.select(*META, "raw", verdict_column(contract).alias("_verdict"),
                                    rule_ids_where(checks, want_null=False).alias("failed_rules"),
                                    rule_ids_where(checks, want_null=True).alias("unknown_rules")))
    evidence = judged_rows.where(~F.coalesce(F.col("_verdict"), F.lit(False))).select(
        *META, "failed_rules", "unknown_rules", "raw")
    path = new_work_dir(spark, "reject-reasons")
    evidence.write.parquet(path)
    return spark.read.schema(evidence.schema).parquet(path)


def corrected_texts(df: DataFrame, contract: Contract) -> DataFrame:
    """Trim blanks and line breaks, give domain values their declared case, and put texts that miss
    their format in upper case; ``corrected`` names the columns whose text changed."""
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = {c: F.regexp_replace(F.col(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "") for c in contract.names}
    for r in contract.enforced:
        text = texts[r.column]
        if r.kind == "domain":
            plain = F.translate(text, upper, lower)
            for value in r.allowed:
                text = F.when(plain == F.translate(F.lit(value), upper, lower), F.lit(value)).otherwise(text)
        elif r.kind == "format":
            text = F.when(text.rlike(r.pattern), text).otherwise(F.translate(text, lower, upper))
        texts[r.column] = text
    new = df.select(*META, F.struct(*contract.names).alias("_raw"), *[t.alias(c) for c, t in texts.items()])
    changed = F.array_compact(F.array(*[F.when(F.col(c) != F.col(f"_raw.{c}"), F.lit(c)) for c in contract.names]))
    return fence(new.withColumn("corrected", changed).drop("_raw"))


def quarantine_release(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines that pass once stray blanks and letter case are corrected."""
    contract = load_contract(spark, tables)
    std = standardized(spark, tables, contract).withColumn("_texts", F.struct(*contract.names))
    refused = rejected(conform(std, contract, keep=(*META, "_texts")), contract).select(*META, "_texts.*")
    fixed = conform(corrected_texts(refused, contract), contract, keep=(*META, "corrected"))
    return accepted(fixed, contract).select(*META, *contract.names, "corrected")


# --- counts --------------------------------------------------------------------

def verdict_counts(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.verdict_counts(conformed(spark, tables, contract), contract)


def rule_failure_counts(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.rule_counts(conformed(spark, tables, contract), contract)


def rule_failure_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing month and enforced rule: lines landed, failed and unknown, to see whether
    the exports get better or worse over time."""
    contract = load_contract(spark, tables)
    rows = conformed(spark, tables, contract).withColumn(
        "month", F.trunc(F.to_date(F.col("landed_at")), "month"))
    per = audit.rule_counts(rows, contract, by=("month",))
    return per.select("month", "rule_id", (F.col("passed") + F.col("failed") + F.col("unknown")).alias("rows"),
                      "failed", "unknown")


def rule_failures_by_file(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    per = audit.rule_counts(conformed(spark, tables, contract), contract, by=("source_key",))
    return (per.where((F.col("failed") + F.col("unknown")) > 0)
            .select("source_key", "rule_id", "failed", "unknown"))


def reconcile_zone_counts(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.zone_counts(conformed(spark, tables, contract), contract, by=("source_key",))


def quality_scorecard_by_file(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.scorecard(conformed(spark, tables, contract), contract, by=("source_key", "landed_at"))


def noted_rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """How many accepted lines would fail the rules that are noted but not enforced."""
    contract = load_contract(spark, tables)
    rows = accepted(conformed(spark, tables, contract), contract)
    return audit.rule_counts(rows, contract, rules=contract.noted).select(
        "rule_id", "column_name", "failed", "unknown", "passed")


def cast_failures(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.cast_failures(standardized(spark, tables, contract), contract)


def domain_violations(spark: SparkSession, tables: str) -> DataFrame:
    contract = load_contract(spark, tables)
    return audit.domain_violations(conformed(spark, tables, contract), contract)


def null_token_audit(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_lines(spark, tables)
    data = raw.columns[raw.columns.index("landed_at") + 1:]
    return audit.null_token_counts(raw, data)


def null_summary(spark: SparkSession, tables: str) -> DataFrame:
    return audit.null_summary(raw_lines(spark, tables))


LATE_AFTER_DAYS = 90


def late_order_lines(spark: SparkSession, tables: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lines that landed more than ``days`` days after their order date, with the lag in days.

    Late lines change numbers already reported for their order period; the lag comes from
    the conformed order date and the landing time, so lines without a valid order date
    are not listed.  Repeated lines stay repeated.
    """
    rows = conformed(spark, tables)
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("order_date"))
    return (rows.select(*META, "order_id", "order_date", lag.alias("lag_days"))
            .where(F.col("lag_days") > F.lit(days)))


def late_lines_by_file(spark: SparkSession, tables: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery: lines, lines that landed more than ``days`` days after their order date,
    and the largest lag, to find files that carry back-dated orders (one partial aggregate)."""
    rows = conformed(spark, tables)
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("order_date"))
    return rows.groupBy("source_key", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(lag > F.lit(days)).alias("late"),
        F.max(lag).alias("max_lag_days"))


# --- deliveries ----------------------------------------------------------------

def duplicate_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.duplicate_lines(raw_lines(spark, tables))


def latest_delivery_per_file(spark: SparkSession, tables: str) -> DataFrame:
    return deliveries.latest_deliveries(raw_lines(spark, tables))


def redelivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    raw = raw_lines(spark, tables)
    texts = raw.columns[raw.columns.index("landed_at") + 1:]
    return deliveries.redelivery_changes(raw, texts)


# --- zones ---------------------------------------------------------------------

def judged(spark: SparkSession, tables: str, on_unknown: str = "reject") -> DataFrame:
    contract = load_contract(spark, tables)
    return with_zone(conformed(spark, tables, contract), contract, on_unknown)


def _zone_schema(df: DataFrame) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != "zone"])


def cleanse(judged_rows: DataFrame, root: str, dealt: bool = False) -> DataFrame:
    """Write judged rows to both zones under ``root`` (partitioned by source file), read them back."""
    schema = _zone_schema(judged_rows)
    write_zones(judged_rows, root, dealt=dealt)
    return read_zones(judged_rows.sparkSession, root, schema)


def dealt_and_judged(spark: SparkSession, tables: str, on_unknown: str = "reject") -> DataFrame:
    """As ``judged``, with the raw lines dealt to the zones' folders before they are converted."""
    contract = load_contract(spark, tables)
    lines = deal_lines(standardized(spark, tables, contract))
    return with_zone(conform(lines, contract, keep=META), contract, on_unknown)


def cleanse_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Batch raw-to-clean job; unknown verdicts go to the reject zone, so no row is lost."""
    return cleanse(dealt_and_judged(spark, tables, "reject"), new_work_dir(spark, "cleanse"), dealt=True)


def cleanse_order_lines_parity(spark: SparkSession, tables: str) -> DataFrame:
    """The original split: unknown verdicts reach neither zone."""
    return cleanse(dealt_and_judged(spark, tables, "drop"), new_work_dir(spark, "cleanse-parity"), dealt=True)


def reload_redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Both zones after merging all deliveries: every file's latest one."""
    rows = judged(spark, tables, "reject")
    root = new_work_dir(spark, "reload")
    merge_deliveries(rows, root)
    return read_zones(spark, root, _zone_schema(rows))


def split_preview(spark: SparkSession, tables: str, accepted_rows: int = 10, rejected_rows: int = 50) -> DataFrame:
    """First accepted and rejected lines of a cleanse run in a fixed total order.

    All lines are judged to count each delivery's lines by zone.  Only the deliveries that hold a
    zone's first lines are then put in order, so that no task sorts the lines it reads.
    """
    contract = load_contract(spark, tables)
    raw = standardized(spark, tables, contract)
    rows = with_zone(conform(raw, contract, keep=META), contract)
    data = [c for c in rows.columns if c not in ("zone", *META)]
    by_delivery = [F.col(c).asc_nulls_first() for c in ("source_key", "landed_at")]
    order = [*by_delivery, *[F.col(c).asc_nulls_first() for c in ("line_no", *data)]]
    shared_root(spark)
    held = rows.groupBy("zone", "source_key", "landed_at").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    before = F.sum("n").over(Window.partitionBy("zone").orderBy(*by_delivery)) - F.col("n")
    first = []
    for zone, top in ((ACCEPTED, accepted_rows), (REJECTED, rejected_rows)):
        # each delivery here has a line in the zone, so no more than ``top`` of them are needed
        needed = held.where(F.col("zone") == zone).orderBy(*by_delivery).limit(top)
        needed = needed.withColumn("_before", before).where(F.col("_before") < top).select(
            F.col("source_key").alias("_key"), F.col("landed_at").alias("_at"))
        lines = raw.join(F.broadcast(needed), F.col("source_key").eqNullSafe(F.col("_key"))
                         & F.col("landed_at").eqNullSafe(F.col("_at")), "left_semi")
        judged_lines = fence(with_zone(conform(lines, contract, keep=META), contract))
        first.append(judged_lines.where(F.col("zone") == zone).orderBy(*order).limit(top))
    w = Window.partitionBy("zone").orderBy(*order)
    return first[0].unionByName(first[1]).select("zone", F.row_number().over(w).alias("pos"), *META, *data)
