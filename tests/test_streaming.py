"""Streams equal their batch jobs across micro-batches, restarts and replays."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsledger.operators import monitoring as mon
from opsledger.operators import records as rec_ops
from opsledger.plans import tickets as ticket_plans
from opsledger.sources.records import TASK, ticket_records
from opsledger.sources.tables import read_table
from opsledger.streaming import sync


def land_in_parts(df, folder, order, parts=3):
    """Split a table by fetch time into numbered files (staged, not yet landed)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(spark, staged, landing):
    """Copy one staged part into the landing folder, as a new file arriving."""
    spark.read.parquet(staged).coalesce(1).write.parquet(os.path.join(landing, os.path.basename(staged)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_series_stream_equals_batch_after_restart_and_replay(spark, tables_root, scratch):
    pages = read_table(spark, os.path.join(tables_root, "sf0.001"), "series_pages")
    staged = land_in_parts(pages, f"{scratch}/staged", "page_id")
    landing, table_path, checkpoint = f"{scratch}/landing", f"{scratch}/samples", f"{scratch}/ck"
    for part in staged[:2]:
        arrive(spark, part, landing)
    first = sync.series_landing(spark, f"{landing}/*", pages.schema, table_path, checkpoint,
                                max_files_per_trigger=1)
    assert 0 < first.count() <= mon.series_samples(pages).count()
    # The stream stopped; a new file lands and the same stream resumes from its checkpoint.
    arrive(spark, staged[2], landing)
    final = sync.series_landing(spark, f"{landing}/*", pages.schema, table_path, checkpoint,
                                max_files_per_trigger=1)
    assert rows(final) == rows(mon.series_samples(pages))
    # A replayed micro-batch changes nothing.
    table = sync.sample_table(spark, table_path)
    before = rows(table.read())
    sync.land_series_batch(table)(spark.read.parquet(staged[0]), 0)
    assert rows(table.read()) == before


def test_alert_stream_equals_batch_and_resumes(spark, tables_root, scratch):
    root = os.path.join(tables_root, "sf0.001")
    alerts = read_table(spark, root, "device_alerts")
    devices = read_table(spark, root, "devices")
    staged = land_in_parts(alerts, f"{scratch}/staged", "alert_id")
    landing = f"{scratch}/landing"
    arrive(spark, staged[2], landing)
    sync.alert_counting(spark, f"{landing}/*", alerts.schema, devices, f"{scratch}/state")
    for part in staged[:2]:
        arrive(spark, part, landing)
    got = sync.alert_counting(spark, f"{landing}/*", alerts.schema, devices, f"{scratch}/state",
                              max_files_per_trigger=1)
    assert rows(got) == rows(mon.alert_counts(alerts, devices))


def test_an_alert_that_moves_to_an_earlier_month_is_recounted_after_a_crash(spark, scratch, monkeypatch):
    devices = spark.createDataFrame([(1,), (2,)], "device_id long")

    def sight(name, *sightings):
        rows = spark.createDataFrame(sightings, "alert_id string, device_id long, severity int, start string")
        rows = rows.selectExpr("alert_id", "device_id", "severity", "timestamp(start) started_at", "timestamp(start) fetched_at")
        rows.coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        return rows.schema

    def count():
        got = sync.alert_counting(spark, f"{scratch}/landing/*", schema, devices, f"{scratch}/state")
        return {(r.device_id, str(r.month)): (r.alerts, r.critical_alerts) for r in got.collect()}

    schema = sight("a", ("x", 1, 2, "2024-02-03"), ("y", 1, 4, "2024-03-01"))
    assert count() == {(1, "2024-02-01"): (1, 0), (1, "2024-03-01"): (1, 1), (2, "2024-02-01"): (0, 0), (2, "2024-03-01"): (0, 0)}
    sight("b", ("x", 1, 4, "2024-01-31"))
    with monkeypatch.context() as broken:  # stops before the counts are written, as a lost driver would
        broken.setattr(sync.mon, "counts_of_starts", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            count()
    assert count() == {(1, "2024-01-01"): (1, 1), (1, "2024-03-01"): (1, 1), (2, "2024-01-01"): (0, 0), (2, "2024-03-01"): (0, 0)}


def test_ticket_stream_equals_batch(spark, tables_root, scratch):
    pages = read_table(spark, os.path.join(tables_root, "sf0.001"), "ticket_pages")
    staged = land_in_parts(pages, f"{scratch}/staged", "page_id", parts=2)
    landing = f"{scratch}/landing"
    arrive(spark, staged[1], landing)
    sync.ticket_sync(spark, f"{landing}/*", pages.schema, f"{scratch}/state")
    arrive(spark, staged[0], landing)
    got = sync.ticket_sync(spark, f"{landing}/*", pages.schema, f"{scratch}/state", max_files_per_trigger=1)
    expected = rec_ops.latest_version(ticket_records(pages), keys=["entity", "sys_id"],
                                      order=sync.TICKET_ORDER).select(*got.columns)
    assert rows(got) == rows(expected)
    cleaned = sync.cleaned_table(spark, f"{scratch}/state/task").read()
    batch_table = ticket_plans.current_table(pages, TASK)
    assert rows(cleaned.select(*batch_table.columns)) == rows(batch_table)
