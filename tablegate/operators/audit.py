"""Data-quality audits of raw and judged rows.

Each audit is one map-side-combined aggregation: per-rule or per-column
counters are summed in a single ``agg`` (or ``groupBy`` on a small key) and
then turned into rows with ``inline``, so the shuffle carries partial counts,
never rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegate.contract import Contract, Rule
from tablegate.functions.conversions import convert
from tablegate.functions.stats import round_half_even
from tablegate.operators.judge import rule_checks, verdict_column

# Texts that a typed CSV reader treats as missing (pandas' default NA tokens), exactly as written.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def rule_counts(df: DataFrame, contract: Contract, rules: Sequence[Rule] | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """passed / failed / unknown per rule (optionally per ``by`` group), one row per rule."""
    checks = rule_checks(contract, rules)
    aggs = []
    for i, (_, c) in enumerate(checks):
        aggs += [F.count_if(c).alias(f"_p{i}"), F.count_if(~c).alias(f"_f{i}"),
                 F.count_if(c.isNull()).alias(f"_u{i}")]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per_rule = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.seq).alias("seq"),
                                  F.lit(r.column).alias("column_name"), F.col(f"_p{i}").alias("passed"),
                                  F.col(f"_f{i}").alias("failed"), F.col(f"_u{i}").alias("unknown"))
                         for i, (r, _) in enumerate(checks)])
    return grouped.select(*by, F.inline(per_rule))


def verdict_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Exactly three rows: TRUE, FALSE and UNKNOWN with their row counts."""
    v = verdict_column(contract)
    counts = df.agg(F.count_if(v).alias("t"), F.count_if(~v).alias("f"), F.count_if(v.isNull()).alias("u"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("TRUE").alias("verdict"), F.col("t").alias("n")),
        F.struct(F.lit("FALSE").alias("verdict"), F.col("f").alias("n")),
        F.struct(F.lit("UNKNOWN").alias("verdict"), F.col("u").alias("n")))))


def zone_counts(df: DataFrame, contract: Contract, by: Sequence[str]) -> DataFrame:
    """rows, accepted (TRUE), rejected (FALSE) and lost (unknown) per ``by`` group."""
    v = verdict_column(contract)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(v).alias("accepted"),
                               F.count_if(~v).alias("rejected"), F.count_if(v.isNull()).alias("lost"))


def scorecard(df: DataFrame, contract: Contract, by: Sequence[str]) -> DataFrame:
    """Per group: rows, accepted, accept_rate (4 decimals) and the enforced rule failing most often."""
    checks = rule_checks(contract)
    v = verdict_column(contract)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(v).alias("accepted")]
    aggs += [F.count_if(~c).alias(f"_f{i}") for i, (_, c) in enumerate(checks)]
    g = df.groupBy(*by).agg(*aggs)
    # Most failures first; among ties the lowest seq (largest -seq).
    worst = F.array_max(F.array(*[F.struct(F.col(f"_f{i}").alias("n"), F.lit(-r.seq).alias("neg_seq"),
                                           F.lit(r.rule_id).alias("rule_id"))
                                  for i, (r, _) in enumerate(checks)]))
    g = g.withColumn("_worst", worst)
    return g.select(*by, "rows", "accepted",
                    round_half_even(F.col("accepted") / F.col("rows"), 4).alias("accept_rate"),
                    F.when(F.col("_worst.n") > 0, F.col("_worst.rule_id")).alias("worst_rule"),
                    F.coalesce(F.col("_worst.n"), F.lit(0)).cast("bigint").alias("worst_failed"))


def cast_failures(raw: DataFrame, contract: Contract) -> DataFrame:
    """Distinct raw texts (not NULL, not empty) of typed columns that convert to NULL, with counts."""
    typed = [f for f in contract.fields if f.data_type in ("int", "bigint", "double", "date")]
    items = [F.when(_q(f.name).isNotNull() & (_q(f.name) != F.lit(""))
                    & convert(_q(f.name), f.data_type, f.date_format).isNull(),
                    F.struct(F.lit(f.name).alias("column_name"), _q(f.name).alias("raw_value")))
             for f in typed]
    exploded = raw.select(F.explode(F.array_compact(F.array(*items))).alias("_x")).select("_x.*")
    return exploded.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))


def domain_violations(conformed: DataFrame, contract: Contract) -> DataFrame:
    """Values outside each enforced domain, with counts and the allowed value they likely meant."""
    rules = [r for r in contract.enforced if r.kind == "domain"]
    items = [F.when(_q(r.column).isNotNull() & ~_q(r.column).isin(list(r.allowed)),
                    F.struct(F.lit(r.column).alias("column_name"), _q(r.column).alias("value")))
             for r in rules]
    exploded = conformed.select(F.explode(F.array_compact(F.array(*items))).alias("_x")).select("_x.*")
    counts = exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    near = F.lit(None).cast("string")
    for r in rules:
        lookup: dict[str, str] = {}
        for a in r.allowed:
            lookup.setdefault(a.strip(" ").lower(), a)
        m = F.create_map(*[F.lit(x) for kv in lookup.items() for x in kv])
        near = F.when(F.col("column_name") == F.lit(r.column),
                      F.try_element_at(m, F.lower(F.trim(F.col("value"))))).otherwise(near)
    return counts.withColumn("near", near)


def null_token_counts(raw: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per column, rows holding NULL (token NULL) or one of the missing-value texts exactly."""
    items = [F.when(_q(c).isNull() | _q(c).isin(list(tokens)),
                    F.struct(F.lit(c).alias("column_name"), _q(c).alias("token")))
             for c in columns]
    exploded = raw.select(F.explode(F.array_compact(F.array(*items))).alias("_x")).select("_x.*")
    return exploded.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n"))


def null_summary(raw: DataFrame) -> DataFrame:
    """rows, NULLs, empty texts and NULL share (2 decimals) of every column, in column order."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(raw.schema.fields):
        aggs.append(F.count_if(_q(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(_q(f.name) == F.lit("")).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_e{i}"))
    row = raw.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("pos"),
                               F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"),
                               F.col(f"_e{i}").alias("empty"),
                               round_half_even(F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_rows")), 2)
                               .alias("null_pct"))
                      for i, f in enumerate(raw.schema.fields)])
    return row.select(F.inline(items))
