"""Jobs over storage notifications (``object_events``) and the files they announce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.contract import load_contract
from tablegate.functions.paths import CSV_SUFFIX, RAW_PREFIX
from tablegate.operators import arrivals
from tablegate.operators.judge import ACCEPTED, REJECTED
from tablegate.operators.zones import write_zone
from tablegate.plans.landing import cleanse_files, judged_files, landed
from tablegate.session import new_work_dir
from tablegate.sources.tables import read_table

DELIVERY = ["file_key", "landed_at"]


def events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "object_events")


def route_object_events(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.routes(events(spark, tables)).select("notification_id", "input_path", "accepted_path",
                                                         "reject_path")


def ignored_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.ignored(events(spark, tables))


def duplicate_event_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.duplicate_deliveries(events(spark, tables))


def latest_object_state(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.object_state(events(spark, tables))


def output_path_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return arrivals.path_collisions(events(spark, tables))


def event_driven_cleanse(spark: SparkSession, tables: str) -> DataFrame:
    """Final contents of every zone path after all event-driven runs, in arrival order.

    A run reads the delivery of its file that was the latest at the event's time; it fails
    before it clears anything if the header has the wrong width.  Runs are resolved
    declaratively: each path keeps the rows of its last run unless a later run cleared an
    enclosing folder.  The contents are written once, partitioned by path.
    """
    contract = load_contract(spark, tables)
    files = landed(spark, tables)
    read = arrivals.with_delivery(arrivals.routes(events(spark, tables)),
                                  arrivals.file_versions(files, len(contract.fields)))
    runs = read.where("good_header").select(F.struct("received_at", "notification_id").alias("order"),
                                            "accepted_path", "reject_path", "file_key", "landed_at")
    survivors = arrivals.final_contents(runs).select("path", "zone", "file_key", "landed_at")
    # Only deliveries whose output survives are parsed; the survivor list has one row per path.
    needed = files.join(survivors.select("file_key", "landed_at").distinct(), DELIVERY, "left_semi")
    rows = judged_files(needed, contract)
    out = (rows.join(survivors, [*DELIVERY, "zone"])
           .select("path", *DELIVERY, *contract.names, "zone"))
    root = new_work_dir(spark, "event-runs")
    write_zone(out, root, key="path")
    return spark.read.schema(out.schema).parquet(root).select(*out.columns)


def cleanse_run_report(spark: SparkSession, tables: str) -> DataFrame:
    """One row per run that a notification started: whether it found a file with a good header,
    and how many rows it accepted and rejected."""
    contract = load_contract(spark, tables)
    files = landed(spark, tables)
    runs = arrivals.with_delivery(arrivals.routes(events(spark, tables)),
                                  arrivals.file_versions(files, len(contract.fields)))
    # However many runs read a delivery, it is parsed once.
    needed = files.join(runs.where("good_header").select(*DELIVERY).distinct(), DELIVERY, "left_semi")
    counts = judged_files(needed, contract).groupBy(*DELIVERY).agg(
        F.count_if(F.col("zone") == ACCEPTED).alias("accepted"), F.count_if(F.col("zone") == REJECTED).alias("rejected"))
    status = (F.when(F.col("landed_at").isNull(), "no_file").when(F.col("good_header"), "done").otherwise("bad_header"))
    return runs.join(counts, DELIVERY, "left").select(
        "notification_id", *DELIVERY, status.alias("status"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "rejected")])


def recover_skipped_files(spark: SparkSession, tables: str) -> DataFrame:
    """Cleanse the delivered files that no notification led to under the key exactly as it was sent.

    Keys in notifications are URL-encoded, so a trigger that does not decode them never finds
    files with blanks or accents in their names.  Only the latest delivery of a file is recovered.
    """
    contract = load_contract(spark, tables)
    files = landed(spark, tables)
    versions = arrivals.file_versions(files, len(contract.fields))
    taken = (arrivals.with_delivery(arrivals.routes(events(spark, tables)).select("object_key", "event_time"), versions,
                                    key="object_key")
             .where("landed_at IS NOT NULL").select(F.col("object_key").alias("file_key"), "landed_at"))
    key = F.col("file_key")
    skipped = (versions.where(F.col("until").isNull() & key.startswith(RAW_PREFIX) & key.endswith(CSV_SUFFIX))
               .join(taken, DELIVERY, "left_anti"))
    rows = judged_files(files.join(skipped, DELIVERY, "left_semi"), contract)
    return cleanse_files(rows, new_work_dir(spark, "recovered")).select(*DELIVERY, *contract.names, "zone")
