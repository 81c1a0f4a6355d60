"""Monitoring operators: series pages to samples, device selection and monthly metrics.

All metrics are computed for every device and month at once: the samples are
scanned once, grouped by ``(device_id, month)`` with partial (map-side)
aggregation, and joined to the devices afterwards. Nothing loops over devices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.readings import MEBIBYTE, finite_reading, host_status, is_down
from opsledger.functions.time import format_duration, from_epoch_millis, month_start, whole_seconds_between
from opsledger.sources.records import unwrap_records

# Output column and the datapoint name it is read from, in output order.
SERIES_READINGS = [
    ("idle_interval", "idleInterval"),
    ("average", "average"),
    ("ping_loss_percent", "PingLossPercent"),
    ("in_octets", "InOctets"),
    ("out_octets", "OutOctets"),
    ("in_utilization_percent", "InUtilizationPercent"),
    ("out_utilization_percent", "OutUtilizationPercent"),
]
READING_COLUMNS = [out for out, _ in SERIES_READINGS]
SAMPLE_COLUMNS = ["device_id", "datasource_id", "instance_id", "ts", "fetched_at", *READING_COLUMNS]

HOST_STATUS = "hoststatus"
PING = "ping"
IF64 = "snmp64_if-"
IF32 = "snmpif-"


# --------------------------------------------------------------------------- samples


def explode_series(pages: DataFrame) -> DataFrame:
    """One row per (page, position): ``time[i]`` paired with ``values[i]``.

    Readings are looked up by name in the page's own ``datapoints`` (their order
    changes between pages); a missing name gives NULL. Positions are resolved once
    per page, before the explode.
    """
    positions = [
        (F.array_position(F.col("data.datapoints"), F.lit(name)) - 1).cast("int").alias(f"_p_{out}")
        for out, name in SERIES_READINGS
    ]
    per_page = pages.select(
        "page_id", "device_id", "datasource_id", "instance_id", "fetched_at",
        *positions,
        F.arrays_zip(F.col("data.time").alias("t"), F.col("data.values").alias("v")).alias("_s"),
    )
    rows = per_page.select("*", F.inline("_s")).drop("_s")
    return rows.select(
        "page_id", "device_id", "datasource_id", "instance_id", "fetched_at",
        from_epoch_millis(F.col("t")).alias("ts"),
        *[F.get(F.col("v"), F.col(f"_p_{out}")).alias(out) for out in READING_COLUMNS],
    )


def latest_samples(exploded: DataFrame) -> DataFrame:
    """One row per ``(instance_id, ts)`` taken from the latest fetch, then the largest page.

    A sample key repeats only as often as its month was re-fetched, so no key is
    hot: one shuffle on the key and one sort inside each key's partition suffice.
    (A grouped max over the text readings would run as a sort-based aggregate,
    sorting on both sides of the shuffle.)
    """
    w = Window.partitionBy("instance_id", "ts").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return exploded.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*SAMPLE_COLUMNS)


def series_samples(pages: DataFrame) -> DataFrame:
    """Landed series pages as one row per instance and sample time (readings as text)."""
    return latest_samples(explode_series(pages))


def samples_by_month(pages: DataFrame) -> DataFrame:
    """``series_samples`` with their UTC ``month``, in ranges of month, instance and time.

    The ranges bring repeated samples together and suit a table partitioned by month, so
    the samples are shuffled once for both.
    """
    keys = ["month", "instance_id", "ts"]
    exploded = explode_series(pages).withColumn("month", month_start(F.col("ts"))).repartitionByRange(*keys)
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return exploded.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*SAMPLE_COLUMNS, "month")


def pages_of(pages: DataFrame, instance_ids: DataFrame) -> DataFrame:
    """Pages of the given instances only. Samples are deduplicated per instance, so
    dropping whole instances before the explode changes no kept sample."""
    return pages.join(instance_ids.select("instance_id").distinct(), "instance_id", "left_semi")


def sample_months(pages: DataFrame) -> DataFrame:
    """UTC months holding any sample, read from the pages' time arrays alone (the
    readings are not scanned and nothing is deduplicated: a repeat adds no month)."""
    times = pages.select(F.explode("data.time").alias("t"))
    return times.select(month_start(from_epoch_millis(F.col("t"))).alias("month"))


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """One row per request: its pages, samples and whether its page chain is complete.

    Complete means page numbers 0..pages-1 each once, and ``next_page_params`` NULL
    on the last page only. Reads only the page metadata columns, not the series.
    """
    agg = pages.groupBy("request_id").agg(
        F.min("device_id").alias("device_id"),
        F.min("instance_id").alias("instance_id"),
        F.min("range_start").alias("range_start"),
        F.min("range_end").alias("range_end"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.size("data.time"), F.lit(0))).cast("long").alias("samples"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("page_no").alias("_min_no"),
        F.max("page_no").alias("_max_no"),
        F.count_distinct("page_no").alias("_distinct_no"),
        F.count_if(F.col("next_page_params").isNull()).alias("_ends"),
        F.max_by(F.col("next_page_params").isNull(), F.col("page_no")).alias("_last_ends"),
    )
    complete = (
        (F.col("_min_no") == 0)
        & (F.col("_max_no") == F.col("pages") - 1)
        & (F.col("_distinct_no") == F.col("pages"))
        & (F.col("_ends") == 1)
        & F.coalesce(F.col("_last_ends"), F.lit(False))
    )
    return agg.select(
        "request_id", "device_id", "instance_id", "range_start", "range_end", "pages", "samples",
        "first_fetched_at", "last_fetched_at", complete.alias("complete"),
    )


def chain_gaps(pages: DataFrame) -> DataFrame:
    """Requests whose page chain misses a page: a page number absent from 0..last, or a
    last page that still points to a next page. Repeated pages are not gaps."""
    per_request = pages.groupBy("request_id").agg(
        F.min("page_no").alias("_min_no"),
        F.max("page_no").alias("_max_no"),
        F.count_distinct("page_no").alias("_distinct_no"),
        F.bool_and(F.col("next_page_params").isNull()).alias("_never_points"),
        F.max_by(F.col("next_page_params").isNotNull(), F.col("page_no")).alias("_last_points"),
    )
    gap = ((F.col("_min_no") != 0) | (F.col("_distinct_no") != F.col("_max_no") + 1)
           | (F.col("_last_points") & ~F.col("_never_points")))
    return per_request.filter(gap).select("request_id")


def assert_no_gaps(pages: DataFrame, show: int = 10) -> None:
    """Fail when a request's page chain has a gap, so no month is silently cut short."""
    bad = [r.request_id for r in chain_gaps(pages).limit(show).collect()]
    if bad:
        raise ValueError(f"series page chains with a gap, e.g. request_id {bad}")


# --------------------------------------------------------------------------- devices


INSTANCE_COLUMNS = ["instance_id", "device_id", "datasource_id", "datasource_name", "instance_name"]


def distinct_instances(instances: DataFrame) -> DataFrame:
    """The instance listing with overlapping-page copies removed (rows equal in
    ``instance_id`` are copies, so a hash distinct leaves one per instance)."""
    return instances.select(*INSTANCE_COLUMNS).distinct()


def instances_named(instances: DataFrame, name: str) -> DataFrame:
    """Every device's instances of one datasource, the name compared ignoring case."""
    return (
        distinct_instances(instances)
        .filter(F.lower("datasource_name") == name.lower())
        .select("device_id", "datasource_id", "instance_id", "instance_name")
    )


def chosen_interfaces(instances: DataFrame) -> DataFrame:
    """Per device, its 64-bit interface instances, or its 32-bit ones when it has no
    64-bit instance; never a mix.

    Written as a union with an anti join on device rather than a window, so a device
    with very many interfaces does not land in one sorted partition.
    """
    return choose_interfaces(distinct_instances(instances))


def choose_interfaces(listed: DataFrame) -> DataFrame:
    """``chosen_interfaces`` over an already deduplicated instance listing."""
    ifs = listed.filter(F.lower("datasource_name").isin(IF64, IF32))
    wide = ifs.filter(F.lower("datasource_name") == IF64)
    narrow = ifs.filter(F.lower("datasource_name") == IF32)
    narrow_only = narrow.join(wide.select("device_id").distinct(), "device_id", "left_anti")
    cols = ["device_id", "instance_id", "datasource_name", "instance_name"]
    return wide.select(*cols).unionByName(narrow_only.select(*cols))


PROPERTIES = T.ArrayType(T.StructType().add("name", "string").add("value", "string"))
LISTED_DEVICE = (T.StructType().add("device_id", "long").add("name", "string").add("display_name", "string")
                 .add("system_properties", PROPERTIES).add("inherited_properties", PROPERTIES))


def listed_devices(pages: DataFrame) -> DataFrame:
    """Devices of a listing whose pages are JSON texts in ``body``: ``{"data": {"total": ..., "items": [...]}}``.

    Raises if the pages hold fewer different devices than the largest ``total`` they state.
    """
    devices = unwrap_records(pages, path="data.items", schema=LISTED_DEVICE).select("record.*").dropDuplicates(["device_id"])
    total = pages.select(F.max(F.get_json_object("body", "$.data.total").cast("bigint"))).first()[0] or 0
    found = devices.count()
    if found < total:
        raise ValueError(f"the device listing holds {found} of {total} devices")
    return devices


def device_inventory(devices: DataFrame) -> DataFrame:
    """Host name, customer codes and group paths of each device as columns.

    The host name is the first one stored. Codes are trimmed and in upper case, group paths as
    written; both lists are sorted, without blanks and repeats.
    """
    def values(properties: str, name: str) -> Column:
        return F.transform(F.filter(F.coalesce(properties, F.array()), lambda x: (x["name"] == name) & x["value"].isNotNull()), lambda x: x["value"])

    def tidy(texts: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(texts, lambda x: F.trim(x) != "")))

    groups = F.flatten(F.transform(values("system_properties", "system.staticgroups"), lambda x: F.split(x, ",")))
    codes = F.transform(values("inherited_properties", "cmdb.customer_code"), lambda x: F.upper(F.trim(x)))
    return devices.select("device_id", "name", "display_name", F.get(values("system_properties", "system.hostname"), F.lit(0)).alias("hostname"),
                          tidy(codes).alias("customer_codes"), tidy(groups).alias("group_paths"))


def filter_devices(devices: DataFrame, customer_code: str, groups: Iterable[str]) -> DataFrame:
    """Devices whose inherited ``cmdb.customer_code`` equals the code (surrounding spaces
    and case ignored) and whose ``system.staticgroups`` lists one of the groups exactly."""
    code = customer_code.strip().lower()
    group_list = F.array(*[F.lit(g) for g in groups])
    has_code = F.exists(
        "inherited_properties",
        lambda p: (p["name"] == "cmdb.customer_code") & (F.lower(F.trim(p["value"])) == code),
    )
    in_group = F.exists(
        "system_properties",
        lambda p: (p["name"] == "system.staticgroups")
        & F.exists(F.split(p["value"], ","), lambda e: F.array_contains(group_list, e)),
    )
    return devices.filter(F.coalesce(has_code, F.lit(False)) & F.coalesce(in_group, F.lit(False)))


def filter_month(df: DataFrame, ts: str, month: dt.date) -> DataFrame:
    """Rows whose instant falls in the UTC month starting at ``month``: ``[first, next)``."""
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    start = F.lit(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc))
    end = F.lit(dt.datetime(nxt.year, nxt.month, 1, tzinfo=dt.timezone.utc))
    return df.filter((F.col(ts) >= start) & (F.col(ts) < end))


def pages_in_month(pages: DataFrame, month: dt.date) -> DataFrame:
    """Pages whose requested range meets the UTC month; its end is inclusive.

    Samples lie within their page's range, so pages of other months needn't be exploded;
    the range columns let the scan skip them.
    """
    first = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    following = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return pages.filter((F.col("range_end") >= int(first.timestamp())) & (F.col("range_start") < int(following.timestamp())))


def instance_kinds(instances: DataFrame) -> DataFrame:
    """``instance_id -> kind`` for the instances the report reads: ``host``, ``ping`` or
    ``interface`` (chosen interfaces only)."""
    listed = distinct_instances(instances)
    lower = F.lower("datasource_name")
    named = listed.filter(lower.isin(HOST_STATUS, PING)).select(
        "instance_id", F.when(lower == HOST_STATUS, "host").otherwise("ping").alias("kind"))
    ifs = choose_interfaces(listed).select("instance_id", F.lit("interface").alias("kind"))
    return named.unionByName(ifs)


def tag_samples(pages: DataFrame, instances: DataFrame) -> DataFrame:
    """Samples of the report's instances with their kind and UTC month; pages of other
    instances are dropped before the explode."""
    kinds = instance_kinds(instances)
    samples = series_samples(pages_of(pages, kinds))
    # Each kept sample's instance is in ``kinds`` (the pages were narrowed to them), so
    # the tag is a plain lookup; both uses of ``kinds`` come from the same small plan.
    return samples.join(kinds, "instance_id").withColumn("month", month_start(F.col("ts")))


def tag_landed_samples(samples: DataFrame, instances: DataFrame) -> DataFrame:
    """Like ``tag_samples`` for an already landed sample table (with its ``month``
    partition column, so month filters prune whole partitions)."""
    kinds = instance_kinds(instances)
    with_month = samples if "month" in samples.columns else samples.withColumn("month", month_start(F.col("ts")))
    return with_month.join(kinds, "instance_id")


def samples_of_kind(pages: DataFrame, instances: DataFrame, datasource: str) -> DataFrame:
    """Samples of instances of the named datasource (case ignored), with their month."""
    wanted = instances_named(instances, datasource)
    return series_samples(pages_of(pages, wanted)).withColumn("month", month_start(F.col("ts")))


def device_month_grid(keys: DataFrame, months_from: DataFrame, month_col: str = "month") -> DataFrame:
    """Every key row paired with every month present in ``months_from``.

    The month list is one scalar subquery (a sorted set of calendar months, bounded
    by the time span, not the data volume) exploded per key row: no join, no
    cross product of data-sized relations.
    """
    months = months_from.select(F.array_sort(F.collect_set(month_col)))
    return keys.select("*", F.explode(months.scalar()).alias("month"))


# --------------------------------------------------------------------------- metrics


def availability_aggs(down: Column, where: Column | None = None) -> list[Column]:
    """``samples``, ``down_samples`` and ``availability`` (by sample count, not time)."""
    hit = F.lit(True) if where is None else where
    samples = F.count_if(hit)
    downs = F.count_if(hit & down)
    return [
        samples.alias("samples"),
        downs.alias("down_samples"),
        F.when(samples > 0, 100 - 100 * downs / samples).alias("availability"),
    ]


def availability(host_samples: DataFrame, devices: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Monthly availability for every device and every month holding HostStatus samples.

    ``months`` (a ``month`` column) lists those months; pass ``sample_months`` of the
    HostStatus pages to avoid deriving them from the deduplicated samples again.
    """
    stats = host_samples.groupBy("device_id", "month").agg(*availability_aggs(is_down(F.col("idle_interval"))))
    grid = device_month_grid(devices.select("device_id"), stats if months is None else months)
    return (
        grid.join(stats, ["device_id", "month"], "left")
        .select("device_id", "month",
                F.coalesce("samples", F.lit(0)).alias("samples"),
                F.coalesce("down_samples", F.lit(0)).alias("down_samples"),
                "availability")
    )


def status_timeline(host_samples: DataFrame) -> DataFrame:
    """Every HostStatus sample with its status and 1-based position within device and month.

    The window is partitioned by device and month, so one sort never exceeds one
    device's month of samples.
    """
    w = Window.partitionBy("device_id", "month").orderBy("ts", "instance_id")
    return host_samples.select(
        "device_id", "month", "ts", "idle_interval",
        host_status(F.col("idle_interval")).alias("status"),
        F.row_number().over(w).cast("long").alias("seq"),
    )


def outage_intervals(host_samples: DataFrame) -> DataFrame:
    """Outages per device and month, open ones included.

    A run of Down samples and the Up sample that ends it share the number of Up
    samples seen before them; grouping on that number gives one group per outage
    (groups without a Down sample are dropped). An outage ends at its Up sample, or,
    when the month ends Down, at the month's last sample with ``is_open`` true.
    """
    w = (Window.partitionBy("device_id", "month").orderBy("ts", "instance_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    flagged = host_samples.select("device_id", "month", "ts", "instance_id",
                                  is_down(F.col("idle_interval")).alias("down"))
    runs = flagged.withColumn("run", F.coalesce(F.count_if(~F.col("down")).over(w), F.lit(0)))
    grouped = runs.groupBy("device_id", "month", "run").agg(
        F.min(F.when(F.col("down"), F.col("ts"))).alias("down_at"),
        F.max("ts").alias("up_at"),
        F.bool_or(~F.col("down")).alias("_closed"),
    ).filter(F.col("down_at").isNotNull())
    secs = whole_seconds_between(F.col("down_at"), F.col("up_at"))
    return grouped.select(
        "device_id", "month", "down_at", "up_at",
        secs.cast("long").alias("duration_s"),
        format_duration(secs).alias("down_time"),
        (~F.col("_closed")).alias("is_open"),
    )


def open_outages(outages: DataFrame) -> DataFrame:
    """Outages still running at the last sample of their month."""
    return outages.filter("is_open")


def outage_alerts(outages: DataFrame, starts: DataFrame) -> DataFrame:
    """Outages with the number, highest severity and first of the alerts that started during them.

    An interval join by day: an outage stands in every day it touches, an alert in that of its
    start. Both meet on device and day, so a device with a long history is spread over tasks.
    """
    day = lambda c: F.to_date(F.col(c))
    spans = outages.select("device_id", "down_at", "up_at", F.explode(F.sequence(day("down_at"), day("up_at"))).alias("day"))
    raised = starts.select(F.col("device_id").alias("of"), day("started_at").alias("on"), "alert_id", "started_at", "max_severity")
    met = spans.join(raised, (F.col("device_id") == F.col("of")) & (F.col("day") == F.col("on")) & F.col("started_at").between(F.col("down_at"), F.col("up_at")))
    found = met.groupBy("device_id", "down_at").agg(
        F.count("*").alias("alerts"), F.max("max_severity").alias("max_severity"), F.min(F.struct("started_at", "alert_id")).alias("first"))
    return outages.join(found, ["device_id", "down_at"], "left").select(
        "device_id", "down_at", "up_at", "duration_s", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), "max_severity",
        F.col("first.alert_id").alias("first_alert_id"), whole_seconds_between(F.col("down_at"), F.col("first.started_at")).cast("bigint").alias("alerted_after_s"))


PEAK_PERCENT = 95
PEAK_READINGS = {"out_octets": "p95_out_octets", "in_octets": "p95_in_octets", "out_utilization_percent": "p95_out_utilization", "in_utilization_percent": "p95_in_utilization"}


def interface_peaks(pages: DataFrame, instances: DataFrame) -> DataFrame:
    """Exact 95th percentile of each reading per chosen interface and UTC month.

    Equal readings are counted first; the percentile is the smallest reading whose rank, with
    repeats, reaches 95 of 100 parts of all readings. Ranks are whole numbers, so no rounding
    moves them. Only finite numbers count; without any the percentile is NULL.
    """
    chosen = chosen_interfaces(instances).select("instance_id", F.col("device_id").alias("device"))
    samples = series_samples(pages_of(pages, chosen)).join(chosen, "instance_id").withColumn("month", month_start(F.col("ts")))
    readings = F.explode(F.array(*(F.struct(F.lit(out).alias("reading"), finite_reading(F.col(c)).alias("value")) for c, out in PEAK_READINGS.items())))
    key = ["device", "instance_id", "month"]
    counted = samples.select(*key, readings.alias("r")).groupBy(*key, "r.reading", "r.value").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*key, "reading")
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    ranked = counted.withColumn("rank", F.sum(known).over(group.orderBy(F.col("value").asc_nulls_first()))).withColumn("of", F.sum(known).over(group))
    peak = lambda out: F.min(F.when((F.col("reading") == out) & (F.col("rank") * 100 >= F.col("of") * PEAK_PERCENT), F.col("value"))).alias(out)
    peaks = ranked.groupBy(*key).agg((F.sum("n") / len(PEAK_READINGS)).cast("bigint").alias("samples"), *map(peak, PEAK_READINGS.values()))
    return peaks.withColumnRenamed("device", "device_id")


def outage_summary(outages: DataFrame) -> DataFrame:
    """Per device and month, the outages as time-ordered text, with counts and downtime."""
    fmt = "MM/dd/yyyy HH:mm:ss"
    text = F.concat(F.date_format("down_at", fmt), F.lit(" - "), F.date_format("up_at", fmt),
                    F.lit(" "), F.col("down_time"))
    grouped = outages.groupBy("device_id", "month").agg(
        F.array_sort(F.collect_list(F.struct(F.col("down_at").alias("k"), text.alias("t")))).alias("_o"),
        F.count(F.lit(1)).alias("outage_count"),
        F.count_if("is_open").alias("open_outages"),
        F.sum("duration_s").cast("long").alias("downtime_s"),
    )
    return grouped.select("device_id", "month", F.transform("_o", lambda o: o["t"]).alias("outages"),
                          "outage_count", "open_outages", "downtime_s")


def ping_aggs(where: Column | None = None) -> list[Column]:
    hit = F.lit(True) if where is None else where
    latency = F.when(hit, finite_reading(F.col("average")))
    loss = F.when(hit, finite_reading(F.col("ping_loss_percent")))
    return [F.avg(latency).alias("average_latency"), F.avg(loss).alias("average_packet_loss"),
            F.count(latency).alias("latency_readings"), F.count(loss).alias("loss_readings")]


def ping_quality(ping_samples: DataFrame) -> DataFrame:
    """Mean latency and packet loss per device and month, skipping missing readings per value."""
    return ping_samples.groupBy("device_id", "month").agg(*ping_aggs()).select(
        "device_id", "month", "average_latency", "average_packet_loss", "latency_readings", "loss_readings")


def bandwidth_aggs(where: Column | None = None) -> list[Column]:
    hit = F.lit(True) if where is None else where
    sent = F.sum(F.when(hit, finite_reading(F.col("out_octets"))))
    received = F.sum(F.when(hit, finite_reading(F.col("in_octets"))))
    return [
        (F.coalesce(sent, F.lit(0.0)) / MEBIBYTE).alias("transmit_mb"),
        (F.coalesce(received, F.lit(0.0)) / MEBIBYTE).alias("receive_mb"),
        F.avg(F.when(hit, finite_reading(F.col("out_utilization_percent")))).alias("transmit_utilization"),
        F.avg(F.when(hit, finite_reading(F.col("in_utilization_percent")))).alias("receive_utilization"),
    ]


def port_counts(chosen: DataFrame) -> DataFrame:
    """Chosen interfaces per device, with or without samples."""
    return chosen.groupBy("device_id").agg(F.count_distinct("instance_id").alias("ports"))


def interface_bandwidth(pages: DataFrame, instances: DataFrame) -> DataFrame:
    """Monthly bandwidth per device over its chosen interfaces.

    Octets are summed as they are (no counter deltas) and shown in mebibytes;
    utilisation is pooled over every sample of every chosen port.
    """
    chosen = chosen_interfaces(instances)
    on_ports = series_samples(pages_of(pages, chosen)).withColumn("month", month_start(F.col("ts")))
    stats = on_ports.groupBy("device_id", "month").agg(*bandwidth_aggs())
    grid = device_month_grid(port_counts(chosen), sample_months(pages))
    return grid.join(stats, ["device_id", "month"], "left").select(
        "device_id", "month", "ports",
        F.coalesce("transmit_mb", F.lit(0.0)).alias("transmit_mb"),
        F.coalesce("receive_mb", F.lit(0.0)).alias("receive_mb"),
        "transmit_utilization", "receive_utilization",
    )


# --------------------------------------------------------------------------- alerts


def alert_starts(alerts: DataFrame) -> DataFrame:
    """One row per alert: start (earliest sighting), its device, month and highest severity."""
    first = F.min(F.struct("started_at", "device_id")).alias("_first")
    return alerts.groupBy("alert_id").agg(first, F.max("severity").alias("max_severity")).select(
        "alert_id", F.col("_first.started_at").alias("started_at"),
        F.col("_first.device_id").alias("device_id"),
        month_start(F.col("_first.started_at")).alias("month"), "max_severity",
    )


def alert_counts(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Alerts starting per device and month, each alert counted once however often seen."""
    return counts_of_all_devices(counts_of_starts(alert_starts(alerts)), devices)


def counts_of_starts(starts: DataFrame) -> DataFrame:
    """Alerts and critical alerts per device and month of their start."""
    return starts.groupBy("device_id", "month").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("max_severity") == 4).alias("critical_alerts"),
    )


def counts_of_all_devices(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """``counts`` with a row for every device and every month that has one, 0 where none started."""
    grid = device_month_grid(devices.select("device_id"), counts)
    return grid.join(counts, ["device_id", "month"], "left").select(
        "device_id", "month",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("critical_alerts", F.lit(0)).cast("long").alias("critical_alerts"),
    )


ALERT_COLUMNS = ["alert_id", "device_id", "instance_id", "datasource_name", "severity",
                 "started_at", "cleared_at", "message", "fetched_at"]


def alert_latest_state(alerts: DataFrame) -> DataFrame:
    """Each alert's latest sighting; at equal fetch times a cleared sighting wins, then the
    later clearance. ``sightings`` counts distinct sightings (copies count once)."""
    rest = [c for c in ALERT_COLUMNS if c not in ("alert_id", "fetched_at", "cleared_at")]
    latest = F.max(F.struct(
        "fetched_at", F.col("cleared_at").isNotNull().alias("_cleared"), "cleared_at", *rest,
    )).alias("_l")
    # Distinct sightings are counted in two hash aggregations: whole rows first, spread
    # over all their columns, then per alert. A single count-distinct would send every
    # sighting of a much-repeated alert to one task.
    sightings = alerts.select(*ALERT_COLUMNS).distinct().groupBy("alert_id").agg(
        F.count(F.lit(1)).alias("sightings"))
    grouped = alerts.groupBy("alert_id").agg(latest).join(sightings, "alert_id")
    return grouped.select(
        *[F.col(f"_l.{c}").alias(c) if c != "alert_id" else F.col(c) for c in ALERT_COLUMNS],
        "sightings", F.col("_l.cleared_at").isNull().alias("active"),
    )


def active_alerts(alerts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alerts still open at ``as_of``: the latest sighting fetched by then has no
    clearance. With the alert's start (earliest sighting), highest severity and age."""
    seen = alerts.filter(F.col("fetched_at") <= F.lit(as_of))
    latest = F.max(F.struct("fetched_at", F.col("cleared_at").isNotNull().alias("_cleared"), "cleared_at",
                            "device_id", "datasource_name", "severity")).alias("_l")
    per_alert = seen.groupBy("alert_id").agg(latest, F.min("started_at").alias("started_at"),
                                             F.max("severity").alias("max_severity"))
    open_hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("started_at")) / 3.6e9
    return per_alert.filter(F.col("_l.cleared_at").isNull()).select(
        F.col("_l.device_id").alias("device_id"), "alert_id", F.col("_l.datasource_name").alias("datasource_name"),
        F.col("_l.severity").alias("severity"), "max_severity", "started_at",
        F.col("_l.fetched_at").alias("last_seen_at"), open_hours.alias("open_hours"),
    )
