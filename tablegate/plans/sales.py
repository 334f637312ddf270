"""Jobs over the clean sales lines: monthly summary, its revisions, and master data.

The clean sales lines are those of each file's latest delivery that pass every enforced
rule, a line loaded twice counting once.  Summaries are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablegate.contract import load_contract
from tablegate.operators import deliveries
from tablegate.operators.conform import conform
from tablegate.operators.judge import accepted
from tablegate.plans.order_lines import META, standardized
from tablegate.session import new_work_dir

TOTAL = "ALL"
MASTER_ATTRIBUTES = {"customer": ("customer_id", ("customer_name", "segment")),
                     "product": ("product_id", ("product_name", "category", "sub_category"))}


def clean_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted lines of each file's latest delivery, copies of a line counting once."""
    contract = load_contract(spark, tables)
    latest = deliveries.latest_deliveries(standardized(spark, tables, contract))
    return distinct_lines(accepted(conform(latest, contract, keep=META), contract))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Copies of a line count once.  Lines are divided first, so that only these parts are sorted, not whole scans."""
    return lines.repartition(*META).dropDuplicates(list(META))


def same_id(c: Column) -> Column:
    """Identifiers that differ only in case or a final line break are one."""
    return F.upper(F.regexp_replace(c, r"\n\z", ""))


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Lines, orders, customers and sums per month, region and category, with totals named ALL."""
    keys = ["order_month", "region", "category"]
    measures = ["lines", "quantity", "sales", "profit"]
    # One row per order and customer first, so that what follows repeats orders, not lines.
    orders = (lines.groupBy(F.trunc("order_date", "month").alias("order_month"), "region", "category",
                            same_id(F.col("order_id")).alias("order_id"),
                            same_id(F.col("customer_id")).alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
                   F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    # Each id is a row of its own; the order's first one carries its sums.
    ids = orders.select(*keys, F.inline(F.array(
        F.struct(F.lit("orders").alias("kind"), F.col("order_id").alias("id"), *measures),
        F.struct(F.lit("customers").alias("kind"), F.col("customer_id").alias("id"),
                 *[F.lit(None).cast(orders.schema[m].dataType).alias(m) for m in measures]))))
    ids = ids.groupBy(*keys, "kind", "id").agg(*[F.sum(m).alias(m) for m in measures])
    # An id counts once in each total: in the first of its rows there.
    same = Window.partitionBy("order_month", "kind", "id")
    by_region, by_category = same.orderBy("region", "category"), same.orderBy("category", "region")

    def first_of(name: str, w: WindowSpec) -> Column:
        return (F.row_number().over(w) == 1) | ~F.col(name).eqNullSafe(F.lag(name).over(w))

    firsts = {"_each": F.lit(True), "_region": first_of("region", by_region), "_category": first_of("category", by_category),
              "_month": F.row_number().over(by_region) == 1}
    counts = ids.withColumns(firsts).groupBy(*keys).agg(
        *[F.count_if((F.col("kind") == kind) & F.col("id").isNotNull() & F.col(first)).alias(kind + first)
          for kind in ("orders", "customers") for first in firsts], *[F.sum(m).alias(m) for m in measures])
    # From here on there is one row for each month, region and category.
    sets = {"_each": keys, "_region": keys[:2], "_category": [keys[0], keys[2]], "_month": keys[:1]}
    totals = counts.groupingSets([[F.col(k) for k in s] for s in sets.values()], *keys).agg(
        F.grouping("region").alias("_all_regions"), F.grouping("category").alias("_all_categories"),
        *[F.sum(c).alias(c) for c in counts.columns if c not in keys])

    def distinct(kind: str) -> Column:
        return (F.when(F.col("_all_regions") + F.col("_all_categories") == 2, F.col(f"{kind}_month"))
                .when(F.col("_all_categories") == 1, F.col(f"{kind}_region"))
                .when(F.col("_all_regions") == 1, F.col(f"{kind}_category")).otherwise(F.col(f"{kind}_each")).alias(kind))

    return totals.select(
        "order_month", F.when(F.col("_all_regions") == 1, TOTAL).otherwise(F.col("region")).alias("region"),
        F.when(F.col("_all_categories") == 1, TOTAL).otherwise(F.col("category")).alias("category"),
        "lines", distinct("orders"), distinct("customers"), "quantity", "sales", "profit")


def gold_monthly_sales(spark: SparkSession, tables: str, gold_path: str | None = None) -> DataFrame:
    """Write the monthly summary to the gold zone, in place of the one before, and read it back."""
    path = gold_path or new_work_dir(spark, "gold-monthly-sales")
    summary = monthly_summary(clean_sales(spark, tables))
    summary.write.mode("overwrite").parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def known_spans(raw: DataFrame) -> DataFrame:
    """(source_key, landed_at, known_from, known_until): the months at whose end a delivery is its
    file's latest; ``known_until`` is the first month that knows a later one, NULL if none does."""
    month = F.trunc("landed_at", "month")
    last = raw.groupBy("source_key", month.alias("known_from")).agg(F.max("landed_at").alias("landed_at"))
    pairs = deliveries.delivery_pairs(last).select(
        "source_key", F.col("previous_landed_at").alias("landed_at"), month.alias("known_until"))
    return last.join(pairs, ["source_key", "landed_at"], "left")


def monthly_sales_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Each order month's lines and sales as known at the end of every month since its first line."""
    contract = load_contract(spark, tables)
    raw = standardized(spark, tables, contract)
    lines = (distinct_lines(accepted(conform(raw, contract, keep=META), contract))
             .join(known_spans(raw), ["source_key", "landed_at"]))
    sums = (lines.groupBy(F.trunc("order_date", "month").alias("order_month"), "known_from", "known_until")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")))
    end = F.lit(raw.agg(F.trunc(F.max("landed_at"), "month")).first()[0]).cast("date")

    def months(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("as_of_month")

    # From here on there is at most a row for each combination of months.
    known = (sums.select("order_month", "lines", "sales", months(
        F.col("known_from"), F.coalesce(F.add_months("known_until", -1), end)))
        .groupBy("order_month", "as_of_month").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))
    every = (sums.groupBy("order_month").agg(F.min("known_from").alias("_first"))
             .select("order_month", months(F.col("_first"), end)))
    return every.join(known, ["order_month", "as_of_month"], "left").select(
        "order_month", "as_of_month", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"))


def master_values(lines: DataFrame) -> DataFrame:
    """Per customer and product attribute: the text most lines hold, its variants and the lines."""
    items = [F.struct(F.lit(entity).alias("entity"), same_id(F.col(key)).alias("id"), F.lit(a).alias("attribute"),
                      F.col(a).alias("value"))
             for entity, (key, attributes) in MASTER_ATTRIBUTES.items() for a in attributes]
    counts = (lines.select(F.inline(F.array(*items))).where(F.col("id").isNotNull())
              .groupBy("entity", "id", "attribute", "value").agg(F.count(F.lit(1)).alias("n")))
    order = F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))
    return counts.groupBy("entity", "id", "attribute").agg(
        F.min(order)["value"].alias("value"), F.count("value").alias("variants"), F.sum("n").alias("lines"))


def build_master_data(spark: SparkSession, tables: str, master_path: str | None = None) -> DataFrame:
    """Write ``customers`` and ``products``, one row each per id, and return every attribute's value
    with the number of variants it was chosen from."""
    root = master_path or new_work_dir(spark, "master-data")
    values = master_values(clean_sales(spark, tables))
    values.write.mode("overwrite").parquet(f"{root}/attributes")
    values = spark.read.schema(values.schema).parquet(f"{root}/attributes")
    for entity, (key, attributes) in MASTER_ATTRIBUTES.items():
        (values.where(F.col("entity") == entity).groupBy(F.col("id").alias(key))
         .agg(*[F.max(F.when(F.col("attribute") == a, F.col("value"))).alias(a) for a in attributes])
         .write.mode("overwrite").parquet(f"{root}/{entity}s"))
    return values
