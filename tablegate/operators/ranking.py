"""Running totals in a global order without funnelling rows through one task.

A window ordered over a whole table (or over one large group) runs in a
single task.  Instead, rows are range-partitioned on (group, order) into
buckets of bounded size; the small per-bucket totals give each bucket its
offset, and a window within each bucket adds the local running total.  The
bucket assignment is checkpointed so that the totals and the rows see the
same buckets, and so that a lost executor cannot reshuffle them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.session import shared_root

TARGET_ROWS_PER_BUCKET = 2_000_000


def cumulative(df: DataFrame, group: str, order: str, weight: str | None = None,
               target_rows: int | None = None) -> DataFrame:
    """Add ``rank_hi`` (running sum of ``weight``, or row count, through this row in ``order``
    within ``group``) and ``rank_lo = rank_hi - weight``.  ``order`` must be unique per group."""
    w: Column = F.col(weight) if weight else F.lit(1).cast("bigint")
    spark = df.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                  math.ceil(df.count() / (target_rows or TARGET_ROWS_PER_BUCKET)))
    shared_root(spark)
    ranged = (df.repartitionByRange(buckets, F.col(group), F.col(order))
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(group, "_bucket").agg(F.sum(w).alias("_bucket_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    # One row per bucket, and one more for every group that begins inside a bucket.
    ranked = ranged.join(F.broadcast(offsets), [group, "_bucket"])
    local = F.sum(w).over(Window.partitionBy(group, "_bucket").orderBy(order)
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranked.withColumn("rank_hi", F.col("_offset") + local)
    return out.withColumn("rank_lo", F.col("rank_hi") - w).drop("_bucket", "_offset")
