"""Monitoring jobs: each reads the landed tables under ``root`` and runs one job.

Every function takes ``(spark, root)`` where ``root`` is a folder holding
``<table>.parquet`` for each input, pins the session to UTC and returns a
DataFrame. Jobs with a sink write below the session's shared folder (see
``opsledger.session.shared_dir``) and return the rows of the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.functions.readings import payload_to_json
from opsledger.functions.time import from_epoch_millis, month_start, report_month
from opsledger.operators import monitoring as mon
from opsledger.operators.tables import UpsertTable, fixed_time
from opsledger.plans import monitoring as plans
from opsledger.session import checkpointed, run_dir, use_utc
from opsledger.sources.paged import SeriesFetch, read_series_pages
from opsledger.sources.tables import SERIES_PAGES_SCHEMA, read_table

# Settings of the scheduled monthly report for the network customer.
REPORT_CUSTOMER_CODE = "KTX"
REPORT_GROUPS = ["Customers/KTX/Network/WAN", "Customers/KTX/Network/Stores"]
REPORT_MONTH = dt.date(2024, 1, 1)
REPORT_CUSTOMER_NAME = "Kestrel Trading"
REPORT_LOADED_AT = dt.datetime(2024, 2, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
# Run date of the monthly customer review, which covers the month before.
REVIEW_RUN_DATE = dt.date(2024, 3, 1)
# Cut-off of the open-alert list.
ALERTS_AS_OF = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Datasource resolved by the instance lookup job.
LOOKUP_DATASOURCE = "ping"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def series_samples(spark: SparkSession, root: str) -> DataFrame:
    """Land series pages as the sample table (partitioned by month) and return it.

    Fails when a request's page chain has a gap. The table is written to a new
    folder; writing the same input again gives the same rows.
    """
    use_utc(spark)
    pages = read_table(spark, root, "series_pages", SERIES_PAGES_SCHEMA)
    mon.assert_no_gaps(pages)
    path = run_dir(spark, "series_samples")
    write_samples(mon.samples_by_month(pages), path, placed=True)
    return spark.read.parquet(path).select(*mon.SAMPLE_COLUMNS)


def write_samples(samples: DataFrame, path: str, placed: bool = False) -> None:
    """Write samples partitioned by UTC month, clustered by instance within each file.

    Rebalanced by month, so that the number of files follows the size of the data:
    adaptive execution splits a large month over many tasks and joins small ones.
    Samples that come ``placed`` by their column ``month`` aren't shuffled again.
    """
    monthly = samples if placed else samples.withColumn("month", month_start(F.col("ts"))).hint("rebalance", "month")
    (monthly.sortWithinPartitions("month", "instance_id", "ts")
     .write.mode("overwrite").option("compression", "zstd").partitionBy("month").parquet(path))


def series_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per series request: its pages, samples and fetch times, and whether its page
    chain is complete (pages 0..n-1 once each, only the last without a next-page pointer)."""
    (pages,) = _tables(spark, root, "series_pages")
    return mon.page_chain_audit(pages)


def load_device_listing(pages: DataFrame, target: str | None = None) -> DataFrame:
    """Load a device listing's pages into the device table at ``target`` (a new one by default), by
    device; fails on a short listing. Returns the devices listed."""
    spark = use_utc(pages.sparkSession)
    rows = checkpointed(mon.device_inventory(mon.listed_devices(pages)))
    UpsertTable(spark, target or run_dir(spark, "devices"), keys=["device_id"]).upsert(rows)
    return rows


def land_series_month(instances: DataFrame, fetch: SeriesFetch, month: dt.date, target: str | None = None) -> DataFrame:
    """Fetch a UTC month of every listed instance and append the pages to ``target`` (a new folder by
    default), where ``series_samples`` can read them; one row per page that this run received."""
    spark = use_utc(instances.sparkSession)
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(seconds=1)
    # Kept first, so that no page is asked for twice; without a target, this is where they land.
    kept = run_dir(spark, "series_pages")
    read_series_pages(instances, fetch, int(start.timestamp()), int(end.timestamp())).write.option("compression", "zstd").parquet(kept)
    pages = spark.read.schema(SERIES_PAGES_SCHEMA).parquet(kept)
    mon.assert_no_gaps(pages)
    if target:
        pages.write.mode("append").option("compression", "zstd").parquet(target)
    return pages.select(
        "instance_id", "page_no", "device_id", F.size("data.time").cast("bigint").alias("samples"),
        from_epoch_millis(F.array_max("data.time")).alias("newest_at"), from_epoch_millis(F.array_min("data.time")).alias("oldest_at"),
        F.col("next_page_params").isNull().alias("is_last"))


def host_samples(spark: SparkSession, root: str) -> DataFrame:
    """HostStatus samples with their UTC month."""
    pages, instances = _tables(spark, root, "series_pages", "device_instances")
    return mon.samples_of_kind(pages, instances, mon.HOST_STATUS)


def device_availability(spark: SparkSession, root: str) -> DataFrame:
    """Monthly availability per device: 100 minus the share of HostStatus samples that are Down
    (idle 360 s or more, or No Data), for every device and every month holding HostStatus
    samples."""
    pages, instances, devices = _tables(spark, root, "series_pages", "device_instances", "devices")
    hs = mon.samples_of_kind(pages, instances, mon.HOST_STATUS)
    host_pages = mon.pages_of(pages, mon.instances_named(instances, mon.HOST_STATUS))
    return mon.availability(hs, devices, mon.sample_months(host_pages))


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outage intervals per device and month, from the first Down sample of a run to the next Up
    sample, or to the month's last sample when still open."""
    return mon.outage_intervals(host_samples(spark, root))


def outage_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every outage with the alerts that its device raised during it; outages without any stay."""
    (alerts,) = _tables(spark, root, "device_alerts")
    return mon.outage_alerts(device_outages(spark, root), mon.alert_starts(alerts))


def interface_peak_usage(spark: SparkSession, root: str) -> DataFrame:
    """95th percentiles of traffic and utilisation per chosen interface and month."""
    pages, instances = _tables(spark, root, "series_pages", "device_instances")
    return mon.interface_peaks(pages, instances)


def outage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device and month, the outages as the report prints them (time-ordered text), with
    counts and total downtime."""
    return mon.outage_summary(device_outages(spark, root))


def status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every HostStatus sample with its Up/Down status and position within its device and month."""
    return mon.status_timeline(host_samples(spark, root))


def ping_quality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean latency and packet loss per device, missing readings skipped value by value."""
    pages, instances = _tables(spark, root, "series_pages", "device_instances")
    return mon.ping_quality(mon.samples_of_kind(pages, instances, mon.PING))


def interface_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transmitted and received mebibytes and mean utilisation per device over its
    chosen interfaces, with the port count."""
    pages, instances = _tables(spark, root, "series_pages", "device_instances")
    return mon.interface_bandwidth(pages, instances)


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts starting in each month per device, each alert counted once, for every device and
    every month holding an alert start."""
    alerts, devices = _tables(spark, root, "device_alerts", "devices")
    return mon.alert_counts(alerts, devices)


def alert_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each alert's latest sighting, with its number of distinct sightings and whether it is
    still active."""
    (alerts,) = _tables(spark, root, "device_alerts")
    return mon.alert_latest_state(alerts)


def active_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts still open at the cut-off, per device, with start, highest severity and age."""
    (alerts,) = _tables(spark, root, "device_alerts")
    return mon.active_alerts(alerts, ALERTS_AS_OF)


def customer_devices(spark: SparkSession, root: str) -> DataFrame:
    """The report customer's devices: inherited customer code and static group membership."""
    (devices,) = _tables(spark, root, "devices")
    return mon.filter_devices(devices, REPORT_CUSTOMER_CODE, REPORT_GROUPS).select(
        "device_id", "name", "display_name")


def chosen_interfaces(spark: SparkSession, root: str) -> DataFrame:
    """Per device, the interface instances the bandwidth figures use (64-bit ones, else 32-bit
    ones)."""
    (instances,) = _tables(spark, root, "device_instances")
    return mon.chosen_interfaces(instances)


def datasource_instances(spark: SparkSession, root: str) -> DataFrame:
    """Every device's instances of the looked-up datasource, name compared ignoring case."""
    (instances,) = _tables(spark, root, "device_instances")
    return mon.instances_named(instances, LOOKUP_DATASOURCE)


def device_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The report's metrics for every device and every month with data, without a customer
    filter."""
    devices, instances, pages, alerts = _tables(
        spark, root, "devices", "device_instances", "series_pages", "device_alerts")
    return plans.device_monthly_metrics(devices, instances, pages, alerts)


def network_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The monthly report rows for the configured customer and month."""
    devices, instances, pages, alerts = _tables(
        spark, root, "devices", "device_instances", "series_pages", "device_alerts")
    return plans.network_report(
        devices, instances, pages, alerts, customer_code=REPORT_CUSTOMER_CODE, groups=REPORT_GROUPS,
        month=REPORT_MONTH, customer_name=REPORT_CUSTOMER_NAME, loaded_at=REPORT_LOADED_AT)


def upsert_network_report(rows: DataFrame, table_path: str) -> UpsertTable:
    """Create the report table if absent and upsert the rows by ``report_id`` and device.

    Devices that share a name share a ``report_id``; each keeps its row. The incoming row
    replaces a stored one with the same key; a rerun with
    the same inputs rewrites identical rows, so the table does not change.
    """
    table = UpsertTable(rows.sparkSession, table_path, keys=["report_id", "device_id"])
    table.upsert(rows)
    return table


def network_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The monthly customer report, upserted into the table at ``target`` (a new one by default); returns the report rows."""
    rows = checkpointed(network_report_rows(spark, root))
    upsert_network_report(rows, target or run_dir(spark, "network_report"))
    return rows


def customer_monthly_review(spark: SparkSession, root: str, target: str | None = None,
                            run_date: dt.date = REVIEW_RUN_DATE) -> DataFrame:
    """Service review of every customer for the month before ``run_date``, upserted by customer and month
    into the table at ``target`` (a new one by default); returns the month's rows."""
    devices, instances, pages, alerts = _tables(spark, root, "devices", "device_instances", "series_pages", "device_alerts")
    rows = checkpointed(plans.customer_review(devices, instances, pages, alerts, report_month(run_date)[0]))
    table = UpsertTable(spark, target or run_dir(spark, "customer_review"), keys=["customer_code", "month"], partition_by="month")
    table.upsert(rows)
    return rows


def load_network_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append report records (metrics serialised as JSON) to ``target`` (a new table by default) in one
    commit; returns the rows of this run."""
    rows = network_report_rows(spark, root)
    payload = F.struct(*[F.col(c) for c in plans.REPORT_METRICS])
    records = checkpointed(rows.select(
        F.col("report_id"), F.col("name").alias("report_name"),
        payload_to_json(payload).alias("report_data"),
        fixed_time(REPORT_LOADED_AT).alias("timestamp"),
    ))
    records.write.mode("append").parquet(target or run_dir(spark, "report_records"))
    return records
