"""Structured Streaming jobs that keep keyed tables current from arriving pages.

Each job reads a file stream of landed rows, and ``foreachBatch`` merges every
micro-batch into tables by key (``operators.tables.UpsertTable``). The checkpoint lets a
stopped stream resume where it left off. The merge rules don't depend on the order of
batches (the newest version by its own timestamps wins; alert starts are minima), so
replayed, late or re-delivered rows never undo a newer state, and the final tables equal
the batch jobs over the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.time import month_start
from opsledger.operators import monitoring as mon
from opsledger.operators import records as rec_ops
from opsledger.operators.tables import UpsertTable
from opsledger.plans.tickets import keyed_layout
from opsledger.sources.records import ENTITIES, KEY, entity_records, ticket_records

SERIES_ORDER = ["fetched_at", "page_id"]
TICKET_ORDER = ["updated_at", "fetched_at", "page_id", "position"]


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; a later call resumes
    from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_sync(stream: DataFrame, table: UpsertTable, checkpoint: str,
                     prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep ``table`` current from a stream of change batches and return it.

    Each micro-batch is reduced by ``prepare`` (for example to the latest version per
    key within the batch) and upserted; the table's own ``order`` decides between a
    stored and an incoming version, so overlapping or late batches are harmless.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(prepare(batch) if prepare else batch)
    run_until_caught_up(stream, handle, checkpoint)
    return table.read()


# --------------------------------------------------------------------------- series


def sample_table(spark: SparkSession, path: str) -> UpsertTable:
    """Samples keyed by instance and time, partitioned by month; the latest fetch, then the
    largest page, wins."""
    return UpsertTable(spark, path, keys=["instance_id", "ts"], order=SERIES_ORDER, partition_by="month", ranged=True)


def land_series_batch(table: UpsertTable) -> Callable[[DataFrame, int], None]:
    def handle(pages: DataFrame, batch_id: int) -> None:
        # The upsert takes the latest of repeated samples, in the batch as in the table.
        samples = mon.explode_series(pages).select("instance_id", "ts", *SERIES_ORDER, "device_id", "datasource_id", *mon.READING_COLUMNS)
        table.upsert(samples.withColumn("month", month_start(F.col("ts"))))
    return handle


def series_landing(spark: SparkSession, source: str, schema: T.StructType, table_path: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the sample table up to date with the series pages under ``source``; returns it."""
    table = sample_table(spark, table_path)
    run_until_caught_up(file_stream(spark, source, schema, max_files_per_trigger),
                        land_series_batch(table), checkpoint)
    return table.read().select(*mon.SAMPLE_COLUMNS)


# --------------------------------------------------------------------------- alerts


def alert_start_table(spark: SparkSession, path: str) -> UpsertTable:
    """Earliest start, with its device and month, and highest severity per alert."""
    return UpsertTable(spark, path, keys=["alert_id"])


def merge_alert_starts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Earliest start (with its device) and highest severity per alert, over both inputs."""
    return current.unionByName(batch).groupBy("alert_id").agg(
        F.min(F.struct("started_at", "device_id")).alias("_f"), F.max("max_severity").alias("max_severity"),
    ).select("alert_id", F.col("_f.started_at").alias("started_at"), F.col("_f.device_id").alias("device_id"),
             month_start(F.col("_f.started_at")).alias("month"), "max_severity")


def alert_counting(spark: SparkSession, source: str, schema: T.StructType, devices: DataFrame,
                   folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-alert starts current from alert sightings, and count them anew once caught up.

    The starts are one short row per alert, however often it was seen, and hold all that the
    counts need. So the count table is always written from them: an alert that moves to an
    earlier month or a run that stops halfway leaves no count behind. Returns the counts for
    every device and month holding an alert start.
    """
    starts = alert_start_table(spark, f"{folder}/alert_starts")

    def handle(sightings: DataFrame, batch_id: int) -> None:
        starts.upsert(mon.alert_starts(sightings), merge=merge_alert_starts)

    run_until_caught_up(file_stream(spark, source, schema, max_files_per_trigger), handle, f"{folder}/_checkpoint")
    counts = f"{folder}/alert_counts"
    mon.counts_of_starts(starts.read()).write.mode("overwrite").parquet(counts)
    return mon.counts_of_all_devices(spark.read.parquet(counts), devices)


# --------------------------------------------------------------------------- tickets


def ticket_state_table(spark: SparkSession, path: str) -> UpsertTable:
    """Latest record per entity and key."""
    return UpsertTable(spark, path, keys=["entity", KEY], order=TICKET_ORDER)


def cleaned_table(spark: SparkSession, path: str) -> UpsertTable:
    """One entity's cleaned rows by ``sys_id``."""
    return UpsertTable(spark, path, keys=[KEY], order=TICKET_ORDER)


def sync_tickets_batch(state: UpsertTable, cleaned: dict[str, UpsertTable]) -> Callable[[DataFrame, int], None]:
    def handle(pages: DataFrame, batch_id: int) -> None:
        pages = pages.persist()
        state.upsert(rec_ops.latest_version(ticket_records(pages), keys=["entity", KEY], order=TICKET_ORDER))
        for name, table in cleaned.items():
            entity = ENTITIES[name]
            latest = rec_ops.latest_version(entity_records(pages, entity), order=TICKET_ORDER)
            rows = latest.select(*TICKET_ORDER, *rec_ops.normalized_columns(entity))
            table.upsert(rows, keyed_layout(entity, rows.schema))
        pages.unpersist()
    return handle


def ticket_sync(spark: SparkSession, source: str, schema: T.StructType, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-entity cleaned tables and the latest-record table current from
    arriving ticket pages; returns the latest record per entity and key."""
    state = ticket_state_table(spark, f"{folder}/records")
    cleaned = {name: cleaned_table(spark, f"{folder}/{name}") for name in ENTITIES}
    checkpoint = f"{folder}/_checkpoint"
    run_until_caught_up(file_stream(spark, source, schema, max_files_per_trigger),
                        sync_tickets_batch(state, cleaned), checkpoint)
    return state.read().select("entity", KEY, "updated_at", "fetched_at", "page_id", "record")
