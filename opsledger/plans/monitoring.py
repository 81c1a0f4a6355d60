"""Monthly network report plans.

The report's metrics come from one aggregation over the tagged samples: each
sample is tagged with its instance's kind (HostStatus, Ping or chosen
interface) by one join with the small instance listing, then one
``groupBy(device_id, month)`` computes availability, ping, and bandwidth figures
together with conditional aggregates. Alerts are reduced per alert first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.readings import is_down, metric_or_zero, month_literal, month_midnight, report_id
from opsledger.operators import monitoring as mon
from opsledger.session import checkpointed

REPORT_METRICS = [
    "availability", "average_packet_loss", "average_latency", "alerts",
    "bandwidth_consumption_transmit", "bandwidth_consumption_receive",
    "bandwidth_utilization_transmit", "bandwidth_utilization_receive",
]


def monthly_metrics(pages: DataFrame, instances: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Availability, ping and bandwidth per device and month from one pass over the samples
    (optionally of one month only)."""
    tagged = mon.tag_samples(pages, instances)
    if month is not None:
        tagged = mon.filter_month(tagged, "ts", month)
    return metrics_of_tagged(tagged)


def metrics_from_landed(samples: DataFrame, instances: DataFrame, month: dt.date | None = None) -> DataFrame:
    """``monthly_metrics`` over the landed sample table; a month reads only its partition."""
    tagged = mon.tag_landed_samples(samples, instances)
    if month is not None:
        tagged = tagged.filter(F.col("month") == month_literal(month))
    return metrics_of_tagged(tagged)


def metrics_of_tagged(tagged: DataFrame) -> DataFrame:
    kind = F.col("kind")
    return tagged.groupBy("device_id", "month").agg(
        *mon.availability_aggs(is_down(F.col("idle_interval")), where=kind == "host"),
        *mon.ping_aggs(where=kind == "ping"),
        *mon.bandwidth_aggs(where=kind == "interface"),
    )


def report_rows(grid: DataFrame, metrics: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Join pre-aggregated metrics onto the device/month grid; every metric except
    availability becomes 0 when missing."""
    joined = (grid.join(metrics, ["device_id", "month"], "left")
              .join(alert_counts, ["device_id", "month"], "left"))
    return joined.select(
        "device_id",
        report_id(F.col("month"), F.col("name")).alias("report_id"),
        month_midnight(F.col("month")).alias("report_date"),
        F.col("availability").cast("double").alias("availability"),
        metric_or_zero(F.col("average_packet_loss")).alias("average_packet_loss"),
        metric_or_zero(F.col("average_latency")).alias("average_latency"),
        metric_or_zero(F.col("alerts")).alias("alerts"),
        metric_or_zero(F.col("transmit_mb")).alias("bandwidth_consumption_transmit"),
        metric_or_zero(F.col("receive_mb")).alias("bandwidth_consumption_receive"),
        metric_or_zero(F.col("transmit_utilization")).alias("bandwidth_utilization_transmit"),
        metric_or_zero(F.col("receive_utilization")).alias("bandwidth_utilization_receive"),
        "name", "display_name",
    )


def device_monthly_metrics(devices: DataFrame, instances: DataFrame, pages: DataFrame,
                           alerts: DataFrame) -> DataFrame:
    """The report's metrics for every device and every month holding any sample or
    alert start, without a customer filter."""
    metrics = monthly_metrics(pages, instances)
    starts = mon.alert_starts(alerts)
    alert_counts = starts.groupBy("device_id", "month").agg(F.count(F.lit(1)).alias("alerts"))
    months = mon.sample_months(pages).unionByName(alert_counts.select("month"))
    grid = mon.device_month_grid(devices.select("device_id", "name", "display_name"), months)
    return report_rows(grid, metrics, alert_counts)


def network_report_from_landed(devices: DataFrame, instances: DataFrame, samples: DataFrame,
                               alerts: DataFrame, *, customer_code: str, groups: list[str], month: dt.date,
                               customer_name: str, loaded_at: dt.datetime) -> DataFrame:
    """``network_report`` over the landed, month-partitioned sample table: the report
    month is one partition, read without exploding or deduplicating pages again."""
    chosen = mon.filter_devices(devices, customer_code, groups).select("device_id", "name", "display_name")
    keys = chosen.select("device_id")
    metrics = metrics_from_landed(samples.join(keys, "device_id", "left_semi"), instances, month)
    return _report(chosen, keys, metrics, alerts, month, customer_name, loaded_at)


def network_report(devices: DataFrame, instances: DataFrame, pages: DataFrame, alerts: DataFrame,
                   *, customer_code: str, groups: list[str], month: dt.date, customer_name: str,
                   loaded_at: dt.datetime) -> DataFrame:
    """Monthly report for one customer: one row per selected device, with or without data.

    Pages and alerts are narrowed to the selected devices (a semi join with the
    customer's device list), pages by their requested range and samples by their own time
    to the month before anything shuffles.
    """
    pages = mon.pages_in_month(pages, month)
    chosen = mon.filter_devices(devices, customer_code, groups).select("device_id", "name", "display_name")
    keys = chosen.select("device_id")
    own_pages = pages.join(keys, "device_id", "left_semi")
    metrics = monthly_metrics(own_pages, instances, month)
    return _report(chosen, keys, metrics, alerts, month, customer_name, loaded_at)


def _report(chosen: DataFrame, keys: DataFrame, metrics: DataFrame, alerts: DataFrame, month: dt.date,
            customer_name: str, loaded_at: dt.datetime) -> DataFrame:
    # An alert belongs to the device of its earliest sighting, so starts are found
    # over all sightings before narrowing to the customer's devices.
    starts = mon.filter_month(mon.alert_starts(alerts), "started_at", month).join(keys, "device_id", "left_semi")
    alert_counts = starts.groupBy("device_id", "month").agg(F.count(F.lit(1)).alias("alerts"))
    grid = chosen.withColumn("month", month_literal(month))
    rows = report_rows(grid, metrics, alert_counts)
    return rows.select(
        "device_id", "report_id", F.lit(customer_name).alias("customer_name"), "report_date",
        *REPORT_METRICS, "name", "display_name",
        F.lit(loaded_at).cast("timestamp").alias("data_time_stamp"),
    )


def customer_review(devices: DataFrame, instances: DataFrame, pages: DataFrame, alerts: DataFrame, month: dt.date) -> DataFrame:
    """One row per customer code: fleet availability, outages, downtime, alerts and the worst device of a month.

    Everything is summed up per device first, so a customer with very many devices costs no more
    than those. A device with several codes counts for each. The worst device is the one that was
    down longest (ties: the smallest id); without outages there is none.
    """
    # Kept, since both availability and outages need them.
    host = checkpointed(mon.filter_month(mon.samples_of_kind(mon.pages_in_month(pages, month), instances, mon.HOST_STATUS), "ts", month))
    samples = host.groupBy("device_id").agg(*mon.availability_aggs(is_down(F.col("idle_interval")))).drop("availability")
    outages = mon.outage_intervals(host).groupBy("device_id").agg(F.count("*").alias("outages"), F.sum("duration_s").alias("downtime_s"))
    raised = mon.counts_of_starts(mon.filter_month(mon.alert_starts(alerts), "started_at", month)).drop("month")
    owned = mon.device_inventory(devices).select("device_id", F.explode("customer_codes").alias("customer_code"))
    rows = owned.join(samples, "device_id", "left").join(outages, "device_id", "left").join(raised, "device_id", "left")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    worst = F.min(F.when(F.col("outages") > 0, F.struct((-F.col("downtime_s")).alias("rank"), "device_id")))
    return rows.groupBy("customer_code").agg(
        month_literal(month).alias("month"), F.count("*").alias("devices"),
        F.when(total("samples") > 0, 100 - 100 * F.sum("down_samples") / F.sum("samples")).alias("availability"),
        *(total(c).alias(c) for c in ("outages", "downtime_s", "alerts", "critical_alerts")), worst["device_id"].alias("worst_device_id"))
