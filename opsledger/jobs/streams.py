"""Streaming jobs over landed tables: each takes ``(spark, root)``.

The stream source is ``<root>/<table>.parquet*`` (in production, the landing
folder the pages arrive in). Each call runs until caught up. Tables and checkpoint lie in ``target``, where a
later call resumes, or else in a new folder below the session's shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsledger.session import run_dir, use_utc
from opsledger.sources.tables import read_table
from opsledger.streaming import sync


def _source(spark: SparkSession, root: str, name: str):
    use_utc(spark)
    return f"{root.rstrip('/')}/{name}.parquet*", read_table(spark, root, name).schema


def series_stream_landing(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the sample table (partitioned by month) current from arriving series pages;
    returns the table once the stream has caught up."""
    source, schema = _source(spark, root, "series_pages")
    folder = target or run_dir(spark, "series_stream")
    return sync.series_landing(spark, source, schema, f"{folder}/samples", f"{folder}/_checkpoint")


def alert_stream_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep per-alert starts and monthly alert counts current from arriving sightings;
    returns the counts for every device and month holding an alert start."""
    source, schema = _source(spark, root, "device_alerts")
    devices = read_table(spark, root, "devices")
    return sync.alert_counting(spark, source, schema, devices, target or run_dir(spark, "alert_stream"))


def ticket_stream_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the cleaned task, SLA and user tables and the latest-record table current
    from arriving poll pages; returns the latest record per entity and key."""
    source, schema = _source(spark, root, "ticket_pages")
    return sync.ticket_sync(spark, source, schema, target or run_dir(spark, "ticket_stream"))
