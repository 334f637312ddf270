"""Exploration jobs: describe the analyst's typed extract and the clean zone.

The extract (``store_extract``) is the order-line CSV as a typed reader inferred
it: numbers are bigint or double, dates stay text.  These jobs give the
statistics, frequencies and chart data that were used to choose the contract's
domains and limits; the ``*_accepted`` / ``accepted_zone_*`` jobs run the same
operators over the accepted order lines to check the limits after cleansing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import correlation, dependencies, distribution, frequency, profile, sketches
from tablegate.operators.columns import categorical_columns, column_kinds as kinds_of, numeric_columns, present, q
from tablegate.plans import order_lines
from tablegate.session import new_work_dir
from tablegate.sources.tables import read_table

# The categorical columns examined in the exploration notebook, in its order.
EXAMINED = ("order_id", "order_date", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
            "state", "region", "product_id", "category", "sub_category", "product_name")
# The extract's unique row key, which also gives its row order.
ROW_KEY = "row_id"
# Numeric columns of the clean zone.
ZONE_NUMERIC = ("row_id", "sales", "quantity", "discount", "profit")
HISTOGRAM_BINS = 50
ZONE_HISTOGRAM_BINS = 30
CORRELATION_THRESHOLD = 0.3
SCATTER_TARGET = "profit"


def extract(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "store_extract")


def accepted_rows(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Accepted conformed order lines restricted to ``columns``, by default the 21 contract columns.

    The clean zone is written once to the shared folder and profiled from there, so the
    several passes of a profile read columnar Parquet instead of conforming again.
    """
    rows = order_lines.accepted_order_lines(spark, tables).drop(*order_lines.META)
    rows = rows.select(*columns) if columns else rows
    path = new_work_dir(spark, "clean-zone")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# --- extract ---------------------------------------------------------------------

def column_kinds(spark: SparkSession, tables: str) -> DataFrame:
    return kinds_of(extract(spark, tables))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    return profile.profile(extract(spark, tables))


def exact_medians(spark: SparkSession, tables: str) -> DataFrame:
    return profile.exact_medians(extract(spark, tables))


def column_modes(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_modes(extract(spark, tables))


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.distinct_counts(extract(spark, tables))


def correlation_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.correlation_pairs(extract(spark, tables))


def correlation_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.correlation_pairs(extract(spark, tables), threshold=CORRELATION_THRESHOLD)


def correlation_matrix_square(spark: SparkSession, tables: str) -> DataFrame:
    return correlation.correlation_matrix(extract(spark, tables))


def value_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.value_frequencies(extract(spark, tables))


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.top_values(extract(spark, tables), EXAMINED, 5)


def bottom_values(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.bottom_values(extract(spark, tables), EXAMINED, 5)


def first_distinct_values(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.first_values(extract(spark, tables), EXAMINED, ROW_KEY, 20)


def category_bars(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.category_bars(extract(spark, tables), 10)


def categorical_report(spark: SparkSession, tables: str) -> DataFrame:
    return frequency.categorical_report(extract(spark, tables), EXAMINED, ROW_KEY)


def equal_width_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return distribution.histograms(extract(spark, tables), bins=HISTOGRAM_BINS)


def index_series(spark: SparkSession, tables: str) -> DataFrame:
    return distribution.index_series(extract(spark, tables), ROW_KEY)


def target_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return distribution.target_pairs(extract(spark, tables), SCATTER_TARGET, key=ROW_KEY)


def approx_medians(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_medians(extract(spark, tables))


def approx_quantile_summary(spark: SparkSession, tables: str) -> DataFrame:
    qs = sketches.approx_quantiles(extract(spark, tables), sketches.DECILES)
    return qs.where(F.col("n") > 0).select("column_name", "q", "value")


def suggest_contract_rules(spark: SparkSession, tables: str, max_domain: int = 20) -> DataFrame:
    """Propose domain, range and required rules from the extract, as the exploration did by hand.

    Domains: text columns with 1..``max_domain`` distinct values (the values, code-point
    sorted).  Ranges: min and max of finite values of numeric columns.  Required: columns
    with no missing value.  Value lists are collected per column only after the distinct
    count is known to be small.
    """
    df = extract(spark, tables)
    text = categorical_columns(df)
    freq = frequency.value_frequencies(df, text)
    sizes = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("_k"))
    small = sizes.where((F.col("_k") >= 1) & (F.col("_k") <= max_domain))
    domains = (freq.join(F.broadcast(small), "column_name", "left_semi").groupBy("column_name")
               .agg(F.array_sort(F.collect_list("value")).alias("allowed"))
               .select("column_name", F.lit("domain").alias("check_kind"), "allowed",
                       F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
    nums = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(nums):
        v = present(df, c).cast("double")
        fin = F.when(F.abs(v) != F.lit(float("inf")), v)
        aggs += [F.min(fin).alias(f"_lo{i}"), F.max(fin).alias(f"_hi{i}")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(present(df, c)).alias(f"_p{i}"))
    row = df.agg(*aggs)
    items = [F.when(F.col(f"_lo{i}").isNotNull(),
                    F.struct(F.lit(c).alias("column_name"), F.lit("range").alias("check_kind"),
                             F.lit(None).cast("array<string>").alias("allowed"), F.col(f"_lo{i}").alias("lower"),
                             F.col(f"_hi{i}").alias("upper")))
             for i, c in enumerate(nums)]
    items += [F.when(F.col(f"_p{i}") == F.col("_rows"),
                     F.struct(F.lit(c).alias("column_name"), F.lit("required").alias("check_kind"),
                              F.lit(None).cast("array<string>").alias("allowed"),
                              F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper")))
              for i, c in enumerate(df.columns)]
    others = row.select(F.explode(F.array_compact(F.array(*items))).alias("_r")).select("_r.*")
    return domains.unionByName(others)


# --- clean zone ----------------------------------------------------------------------

def column_profile_rejected(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the reject zone (rejected and unknown-verdict lines): which columns drive rejections."""
    rows = order_lines.rejected_order_lines(spark, tables).drop(*order_lines.META)
    path = new_work_dir(spark, "reject-zone")
    rows.write.parquet(path)
    return profile.profile(spark.read.schema(rows.schema).parquet(path))


def column_profile_accepted(spark: SparkSession, tables: str) -> DataFrame:
    return profile.profile(accepted_rows(spark, tables))


def accepted_zone_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return distribution.histograms(accepted_rows(spark, tables, ZONE_NUMERIC), ZONE_NUMERIC, bins=ZONE_HISTOGRAM_BINS)


def accepted_zone_correlations(spark: SparkSession, tables: str) -> DataFrame:
    rows = order_lines.accepted_order_lines(spark, tables).select(*ZONE_NUMERIC)
    return correlation.correlation_pairs(rows, ZONE_NUMERIC)


def functional_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """How far each column of the extract determines each other one: keys, hierarchies and
    consistency rules worth enforcing have a strength of one or nearly so."""
    return dependencies.dependency_strengths(extract(spark, tables))


# --- raw order lines -------------------------------------------------------------------

HEAVY_HITTER_COLUMNS = ("customer_id", "product_id", "customer_name", "city")


def _raw_texts(spark: SparkSession, tables: str) -> DataFrame:
    raw = order_lines.raw_lines(spark, tables)
    return raw.select(*[q(c) for c in raw.columns[raw.columns.index("landed_at") + 1:]])


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_distinct(_raw_texts(spark, tables))


def approx_top_values(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.heavy_hitters(_raw_texts(spark, tables), HEAVY_HITTER_COLUMNS)
