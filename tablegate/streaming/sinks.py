"""Idempotent sinks for ``foreachBatch``.

A micro-batch may run again after a failure with the same batch id.  Every
sink here writes a batch into its own ``batch_id=N`` partition with dynamic
partition overwrite, so a replayed batch replaces exactly what it wrote
before and nothing else.

``VersionedSink`` stores the updated rows of a stateful aggregation (update
output mode); readers keep, per key, the row of the greatest batch id, which
is the current value of that key's state.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.session import path_exists


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


class VersionedSink:
    """foreachBatch target for update-mode aggregations, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.keys = list(keys)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        write_batch(out, batch_id, self.path)

    def read(self, spark: SparkSession, schema_ddl: str) -> DataFrame:
        """Current value of every key: its row from the latest batch that updated it."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema_ddl)
        rows = spark.read.parquet(self.path)
        cols = [c for c in rows.columns if c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
        return latest.select("_v.*").select(*cols)
