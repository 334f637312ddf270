"""Storage notifications: routing, ignored records, duplicates, object state and path clashes.

A notification holds a list of records (event_name, event_time, bucket,
object_key, size, sequencer).  Only a notification's first record starts a
cleanse run; the other operators look at every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.functions import paths
from tablegate.operators.judge import ACCEPTED, REJECTED
from tablegate.sources.csv_text import header_width


def first_records(events: DataFrame) -> DataFrame:
    """(notification_id, received_at, record fields...) of each notification's first record."""
    return (events.select("notification_id", "received_at", F.get(F.col("records"), 0).alias("_r"))
            .where(F.col("_r").isNotNull())
            .select("notification_id", "received_at", "_r.*"))


def all_records(events: DataFrame) -> DataFrame:
    """Every record with its notification and 1-based position ``rec``."""
    return (events.select("notification_id", "received_at", F.posexplode("records").alias("_p", "_r"))
            .select("notification_id", "received_at", (F.col("_p") + 1).cast("int").alias("rec"), "_r.*"))


def routes(events: DataFrame) -> DataFrame:
    """Qualifying notifications with the input, accepted and reject paths of their run."""
    first = first_records(events)
    key, bucket = F.col("object_key"), F.col("bucket")
    return (first.where(paths.starts_run(F.col("event_name"), key))
            .select("notification_id", "received_at", "event_time", "bucket", "object_key",
                    paths.decoded_key(key).alias("file_key"),
                    paths.input_path(bucket, key).alias("input_path"),
                    paths.zone_path(bucket, key, paths.ACCEPTED_ZONE).alias("accepted_path"),
                    paths.zone_path(bucket, key, paths.REJECTED_ZONE).alias("reject_path")))


def ignored(events: DataFrame) -> DataFrame:
    """Every record that starts no run, with the first reason that applies."""
    recs = all_records(events)
    key = F.col("object_key")
    reason = (F.when(F.col("rec") > 1, F.lit("not_first"))
              .when(~F.coalesce(F.col("event_name").startswith(paths.CREATED), F.lit(False)), F.lit("not_created"))
              .when(~F.coalesce(key.startswith(paths.RAW_PREFIX), F.lit(False)), F.lit("outside_prefix"))
              .when(~F.coalesce(key.endswith(paths.CSV_SUFFIX), F.lit(False)), F.lit("not_csv")))
    return recs.select("notification_id", "rec", "object_key", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Records (event_name, bucket, object_key, sequencer) held by two or more notifications."""
    recs = all_records(events)
    return (recs.groupBy("event_name", "bucket", "object_key", "sequencer")
            .agg(F.count_distinct("notification_id").alias("deliveries"),
                 F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
            .where(F.col("deliveries") >= 2)
            .select("object_key", "sequencer", "event_name", "deliveries", "first_received_at", "last_received_at"))


def sequencer_order(seq):
    """Sort key of a hexadecimal sequencer as a number: (digits without leading zeros, text)."""
    digits = F.regexp_replace(F.upper(seq), "^0+", "")
    return F.struct(F.length(digits).alias("len"), digits.alias("hex"))


def object_state(events: DataFrame) -> DataFrame:
    """Current state of every (URL-decoded) key: the record with the greatest sequencer."""
    recs = (all_records(events)
            .select("event_name", "event_time", "bucket", "object_key", "size", "sequencer").distinct())
    keyed = recs.select(paths.decoded_key(F.col("object_key")).alias("key"), "event_name", "event_time", "size",
                        "sequencer", sequencer_order(F.col("sequencer")).alias("_order"))
    latest = keyed.groupBy("key").agg(
        F.max_by(F.struct("event_name", "event_time", "size", "sequencer"),
                 F.struct("_order", "event_time", "event_name")).alias("_s"))
    return latest.select(F.col("key").alias("object_key"),
                         F.coalesce(F.col("_s.event_name").startswith(paths.CREATED), F.lit(False)).alias("exists"),
                         F.col("_s.size").alias("size"), F.col("_s.event_time").alias("event_time"),
                         F.col("_s.sequencer").alias("sequencer"))


def path_collisions(events: DataFrame) -> DataFrame:
    """Pairs of different keys whose accepted folders are equal ('same') or nested ('nested').

    Equal paths meet in an equi-join on the path; nesting is found by joining each path's
    proper '/'-prefixes to the set of paths, so no pair of unrelated keys is ever formed.
    """
    keys = routes(events).select("object_key", "accepted_path").distinct()
    a = keys.select(F.col("object_key").alias("key_a"), F.col("accepted_path").alias("path_a"))
    b = keys.select(F.col("object_key").alias("key_b"), F.col("accepted_path").alias("path_b"))
    same = (a.join(b, F.col("path_a") == F.col("path_b"))
            .where(F.col("key_a") < F.col("key_b"))
            .select("key_a", "key_b", F.lit("same").alias("kind"), "path_a", "path_b"))
    prefixes = b.select("key_b", "path_b", F.explode(paths.proper_prefixes(F.col("path_b"))).alias("path_a"))
    nested = (prefixes.join(a, "path_a")
              .where(F.col("key_a") != F.col("key_b"))
              .select("key_a", "key_b", F.lit("nested").alias("kind"), "path_a", "path_b"))
    return same.unionByName(nested)


def file_versions(files: DataFrame, width: int) -> DataFrame:
    """(file_key, landed_at, until, good_header) of every delivery: the next delivery of its key
    replaces it at ``until``, and its header has ``width`` names or not."""
    found = files.select("file_key", "landed_at", (header_width(F.col("body")) == width).alias("good_header")).distinct()
    return found.withColumn("until", F.lead("landed_at").over(Window.partitionBy("file_key").orderBy("landed_at")))


def with_delivery(notified: DataFrame, versions: DataFrame, key: str = "file_key") -> DataFrame:
    """Each notification with landed_at and good_header of the delivery that its run reads: the
    latest of the file named by ``key`` at the event's time.  Both are NULL without one."""
    read = versions.withColumnRenamed("file_key", "_key")
    current = F.col("until").isNull() | (F.col("event_time") < F.col("until"))
    return notified.join(read, (F.col(key) == F.col("_key")) & (F.col("landed_at") <= F.col("event_time")) & current,
                         "left").drop("_key", "until")


def final_contents(runs: DataFrame) -> DataFrame:
    """Which run's output each path holds after all runs, in run order.

    ``runs`` has one row per run: order (a sortable struct), accepted_path, reject_path and
    the run's file identity.  A run clears its two paths, nested folders included, then
    writes; so a path keeps the output of its last run unless a later run cleared an
    enclosing folder.  Returns (path, zone, run fields) for every surviving path.
    """
    targets = runs.select("*", F.explode(F.array(
        F.struct(F.col("accepted_path").alias("path"), F.lit(ACCEPTED).alias("zone")),
        F.struct(F.col("reject_path").alias("path"), F.lit(REJECTED).alias("zone")))).alias("_t")
    ).select("*", "_t.path", "_t.zone").drop("_t", "accepted_path", "reject_path")
    last = targets.groupBy("path").agg(F.max_by(F.struct(*[c for c in targets.columns if c != "path"]),
                                                F.col("order")).alias("_w")).select("path", "_w.*")
    # a folder's last run is also the last one to clear it
    clears = last.select(F.col("path").alias("ancestor"), F.col("order").alias("_clear_order"))
    up = last.select("path", "order", F.explode(paths.proper_prefixes(F.col("path"))).alias("ancestor"))
    wiped = (up.join(clears, "ancestor").where(F.col("_clear_order") > F.col("order"))
             .select("path").distinct())
    return last.join(wiped, "path", "left_anti")
