"""Monitoring operators on small hand-built series, plus properties."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from opsledger.jobs import monitoring as jobs
from opsledger.operators import monitoring as mon
from opsledger.operators.tables import UpsertTable
from opsledger.plans import monitoring as plans

T0 = dt.datetime(2024, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
PAGE_SCHEMA = ("page_id long, request_id long, device_id long, datasource_id long, instance_id long, "
               "range_start long, range_end long, page_no int, fetched_at timestamp, "
               "data struct<datapoints: array<string>, time: array<long>, values: array<array<string>>>, "
               "next_page_params string")
INSTANCE_SCHEMA = "instance_id long, device_id long, datasource_id long, datasource_name string, instance_name string"


def millis(minutes):
    return int((T0 + dt.timedelta(minutes=minutes)).timestamp() * 1000)


def pages_for(spark, series, datapoints=("hostAlive", "idleInterval"), column=1, page_size=None,
              instance=11, device=1, fetched=T0, first_page_id=1):
    """Pages (newest sample first, as the API returns them) for ``[(minute, reading)]``."""
    samples = sorted(series, key=lambda s: -s[0])
    size = page_size or max(len(samples), 1)
    chunks = [samples[i:i + size] for i in range(0, len(samples), size)] or [[]]
    rows = []
    for no, chunk in enumerate(chunks):
        values = []
        for _, reading in chunk:
            v = ["1"] * len(datapoints)
            v[column] = reading
            values.append(v)
        rows.append((first_page_id + no, 1, device, 10, instance, 0, 0, no, fetched,
                     (list(datapoints), [millis(m) for m, _ in chunk], values),
                     None if no == len(chunks) - 1 else "next"))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def host_samples(spark, series, **kw):
    pages = pages_for(spark, series, **kw)
    inst = spark.createDataFrame([(11, 1, 10, "HostStatus", "HostStatus")], INSTANCE_SCHEMA)
    return mon.samples_of_kind(pages, inst, "HostStatus")


def test_availability_and_outages_on_five_readings(spark):
    hs = host_samples(spark, [(0, "10"), (1, "360"), (2, "500"), (3, "359"), (4, "400")])
    devices = spark.createDataFrame([(1,), (2,)], "device_id long")
    avail = {r.device_id: r for r in mon.availability(hs, devices).collect()}
    assert avail[1].availability == 40.0 and avail[1].samples == 5 and avail[1].down_samples == 3
    assert avail[2].availability is None and avail[2].samples == 0
    out = sorted(mon.outage_intervals(hs).collect(), key=lambda r: r.down_at)
    assert [(r.duration_s, r.down_time, r.is_open) for r in out] == [(120, "0d 0h 2m 0s", False),
                                                                     (0, "0d 0h 0m 0s", True)]
    summary = mon.outage_summary(mon.outage_intervals(hs)).first()
    assert summary.outages[0] == "01/10/2024 00:01:00 - 01/10/2024 00:03:00 0d 0h 2m 0s"
    assert (summary.outage_count, summary.open_outages, summary.downtime_s) == (2, 1, 120)


def test_no_data_counts_down_and_null_counts_up(spark):
    hs = host_samples(spark, [(0, "No Data"), (1, None)])
    row = mon.availability(hs, spark.createDataFrame([(1,)], "device_id long")).first()
    assert (row.samples, row.down_samples) == (2, 1)


def rle_outages(statuses):
    """Brute force: (start index, end index, open) per outage of a Down/Up list."""
    out, i, n = [], 0, len(statuses)
    while i < n:
        if statuses[i]:
            j = i
            while j < n and statuses[j]:
                j += 1
            out.append((i, j if j < n else n - 1, j >= n))
            i = j
        else:
            i += 1
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.booleans(), min_size=1, max_size=12))
def test_outages_equal_run_length_encoding(spark, downs):
    series = [(m, "500" if d else "5") for m, d in enumerate(downs)]
    got = sorted((int((r.down_at - T0.replace(tzinfo=None)).total_seconds() // 60),
                  int((r.up_at - T0.replace(tzinfo=None)).total_seconds() // 60), r.is_open)
                 for r in mon.outage_intervals(host_samples(spark, series)).collect())
    assert got == rle_outages(downs)


def test_samples_do_not_depend_on_page_size_or_refetch_order(spark):
    series = [(m, str(m * 7 % 500)) for m in range(23)]
    one_page = mon.series_samples(pages_for(spark, series)).drop("fetched_at")
    small = mon.series_samples(pages_for(spark, series, page_size=4)).drop("fetched_at")
    assert sorted(one_page.collect()) == sorted(small.collect())


def test_refetch_wins_and_names_resolve_per_page(spark):
    old = pages_for(spark, [(0, "No Data")], datapoints=("average", "PingLossPercent"), column=0)
    new = pages_for(spark, [(0, "12")], datapoints=("PingLossPercent", "average"), column=1,
                    fetched=T0 + dt.timedelta(days=1), first_page_id=50)
    row = mon.series_samples(new.unionByName(old)).first()
    assert (row.average, row.ping_loss_percent) == ("12", "1")


def test_ping_and_bandwidth_pooling(spark):
    samples = spark.createDataFrame([
        Row(device_id=1, instance_id=1, month=dt.date(2024, 1, 1), average="10", ping_loss_percent="0"),
        Row(device_id=1, instance_id=1, month=dt.date(2024, 1, 1), average="No Data", ping_loss_percent="100"),
        Row(device_id=1, instance_id=1, month=dt.date(2024, 1, 1), average="30", ping_loss_percent="No Data"),
    ])
    row = mon.ping_quality(samples).first()
    assert (row.average_latency, row.average_packet_loss, row.latency_readings, row.loss_readings) == \
        (20.0, 50.0, 2, 2)


def test_interface_choice_and_pooled_utilisation(spark):
    inst = spark.createDataFrame(
        [(101, 1, 5, "snmp64_If-", "a"), (102, 1, 5, "snmp64_If-", "b"), (103, 1, 6, "snmpIf-", "c"),
         (104, 1, 6, "snmpIf-", "d"), (105, 1, 6, "snmpIf-", "e"), (201, 2, 7, "SNMPIF-", "f"),
         (202, 2, 7, "snmpIf-", "g"), (203, 2, 7, "snmpIf-", "h"), (203, 2, 7, "snmpIf-", "h")],
        INSTANCE_SCHEMA)
    chosen = {r.device_id: r.ports for r in mon.port_counts(mon.chosen_interfaces(inst)).collect()}
    assert chosen == {1: 2, 2: 3}
    names = ["OutOctets", "InOctets", "OutUtilizationPercent", "InUtilizationPercent"]

    def page(page_id, instance, device, readings):
        times = [millis(m) for m, _ in readings]
        values = [[r.get(n) for n in names] for _, r in readings]
        return (page_id, page_id, device, 5, instance, 0, 0, 0, T0, (names, times, values), None)

    pages = spark.createDataFrame([
        page(1, 101, 1, [(0, {"OutOctets": "1048576", "OutUtilizationPercent": "10"}),
                         (1, {"OutOctets": "No Data", "OutUtilizationPercent": "20"}),
                         (2, {"OutOctets": "524288", "OutUtilizationPercent": "Infinity"})]),
        page(2, 102, 1, [(0, {"OutUtilizationPercent": "60"})]),
    ], PAGE_SCHEMA)
    row = {r.device_id: r for r in mon.interface_bandwidth(pages, inst).collect()}
    assert row[1].transmit_mb == 1.5 and row[1].transmit_utilization == 30.0
    assert row[1].receive_utilization is None and row[2].transmit_mb == 0.0 and row[2].ports == 3


def test_customer_filter(spark):
    schema = ("device_id long, name string, display_name string, "
              "system_properties array<struct<name: string, value: string>>, "
              "inherited_properties array<struct<name: string, value: string>>")
    groups = [("system.staticgroups", "Customers/KTX/Network/WAN,Other")]
    devices = spark.createDataFrame([
        (1, "a", "A", groups, [("cmdb.customer_code", " ktx ")]),
        (2, "b", "B", groups, [("cmdb.customer_code", None)]),
        (3, "c", "C", [("system.staticgroups", "customers/ktx/network/wan")], [("cmdb.customer_code", "KTX")]),
        (4, "d", "D", groups, [("cmdb.customer_code", "OTHER"), ("cmdb.customer_code", "KTX")]),
        (5, "e", "E", None, [("cmdb.customer_code", "KTX")]),
    ], schema)
    got = {r.device_id for r in mon.filter_devices(devices, "KTX", ["Customers/KTX/Network/WAN"]).collect()}
    assert got == {1, 4}


def test_report_keeps_devices_without_data(spark):
    schema = ("device_id long, name string, display_name string, "
              "system_properties array<struct<name: string, value: string>>, "
              "inherited_properties array<struct<name: string, value: string>>")
    devices = spark.createDataFrame([(1, "r1", "R1", [("system.staticgroups", "G")],
                                      [("cmdb.customer_code", "C")])], schema)
    inst = spark.createDataFrame([(11, 1, 10, "HostStatus", "HostStatus")], INSTANCE_SCHEMA)
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    alerts = spark.createDataFrame([], "alert_id string, device_id long, severity int, started_at timestamp")
    row = plans.network_report(devices, inst, pages, alerts, customer_code="C", groups=["G"],
                               month=dt.date(2024, 1, 1), customer_name="N",
                               loaded_at=dt.datetime(2024, 2, 1)).first()
    assert row.availability is None and row.alerts == 0.0 and row.average_latency == 0.0
    assert row.report_id == "01_01_2024_r1"


def test_alerts_count_once_in_their_start_month(spark):
    schema = "alert_id string, device_id long, severity int, started_at timestamp, fetched_at timestamp"
    jan = dt.datetime(2024, 1, 31, 23, 0, tzinfo=dt.timezone.utc)
    feb = dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc)
    alerts = spark.createDataFrame([("A", 1, 2, feb, feb), ("A", 1, 4, jan, feb), ("A", 1, 2, jan, feb),
                                    ("B", 1, 3, feb, feb)], schema)
    devices = spark.createDataFrame([(1,), (2,)], "device_id long")
    got = {(r.device_id, r.month): (r.alerts, r.critical_alerts)
           for r in mon.alert_counts(alerts, devices).collect()}
    assert got == {(1, dt.date(2024, 1, 1)): (1, 1), (1, dt.date(2024, 2, 1)): (1, 0),
                   (2, dt.date(2024, 1, 1)): (0, 0), (2, dt.date(2024, 2, 1)): (0, 0)}


def test_page_audit_and_gaps(spark):
    rows = [(1, 1, 0, None), (2, 2, 0, "n"), (3, 2, 2, None), (4, 3, 0, "n"), (5, 3, 1, None), (6, 3, 1, None),
            (7, 4, 0, None), (8, 4, 1, None)]
    pages = spark.createDataFrame(
        [(pid, req, 1, 10, 11, 0, 0, no, T0, (["a"], [1], [["1"]]), nxt) for pid, req, no, nxt in rows],
        PAGE_SCHEMA)
    audit = {r.request_id: r.complete for r in mon.page_chain_audit(pages).collect()}
    assert audit == {1: True, 2: False, 3: False, 4: False}
    assert {r.request_id for r in mon.chain_gaps(pages).collect()} == {2}


def test_report_from_landed_samples_equals_report_from_pages(spark, tables_root, scratch):
    import os

    from opsledger.jobs import monitoring as jobs
    from opsledger.sources.tables import read_table
    root = os.path.join(tables_root, "sf0.01")
    devices, instances, pages, alerts = (read_table(spark, root, n) for n in
                                         ("devices", "device_instances", "series_pages", "device_alerts"))
    jobs.write_samples(mon.series_samples(pages), f"{scratch}/samples")
    landed = spark.read.parquet(f"{scratch}/samples")
    settings = dict(customer_code="KTX", groups=jobs.REPORT_GROUPS, month=dt.date(2024, 1, 1),
                    customer_name="N", loaded_at=dt.datetime(2024, 2, 1))
    from_landed = plans.network_report_from_landed(devices, instances, landed, alerts, **settings)
    from_pages = plans.network_report(devices, instances, pages, alerts, **settings)
    rounded = [c for c, t in from_pages.dtypes if t == "double"]

    def rows(df):
        return sorted(tuple(round(v, 6) if k in rounded and v is not None else v
                            for k, v in r.asDict().items()) for r in df.collect())
    assert rows(from_landed) == rows(from_pages)
    import contextlib
    import io
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        from_landed.explain()
    assert "PartitionFilters: [isnotnull(month" in printed.getvalue()


def test_report_upsert_rerun_leaves_table_unchanged(spark, tables_root, scratch):
    import os

    from opsledger.jobs import monitoring as jobs
    from opsledger.operators.tables import UpsertTable
    rows = jobs.network_report_rows(spark, os.path.join(tables_root, "sf0.001")).checkpoint()
    path = f"{scratch}/report"
    jobs.upsert_network_report(rows, path)
    first = sorted(tuple(r) for r in UpsertTable(spark, path, keys=["report_id", "device_id"]).read().collect())
    jobs.upsert_network_report(rows, path)
    table = UpsertTable(spark, path, keys=["report_id", "device_id"])
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert "data_time_stamp" in table.schema().names


def test_review_keeps_other_months_and_reruns_change_nothing(spark, tables_root, scratch):
    folder, target = f"{tables_root}/sf0.001", f"{scratch}/review"
    february = jobs.customer_monthly_review(spark, folder, target, dt.date(2024, 3, 15)).collect()
    january = jobs.customer_monthly_review(spark, folder, target, dt.date(2024, 2, 1)).collect()
    jobs.customer_monthly_review(spark, folder, target, dt.date(2024, 3, 1))
    assert {r.month for r in january} == {dt.date(2024, 1, 1)} and {r.month for r in february} == {dt.date(2024, 2, 1)}
    stored = UpsertTable(spark, target, keys=["customer_code", "month"], partition_by="month").read().collect()
    assert sorted(stored) == sorted(february + january)


def test_samples_by_month_are_shuffled_once(spark):
    old = pages_for(spark, [(m * 1440, "1") for m in range(60)], page_size=7)
    new = pages_for(spark, [(m * 1440, "2") for m in range(20, 40)], fetched=T0 + dt.timedelta(days=1), first_page_id=50)
    pages = old.unionByName(new)
    by_month = mon.samples_by_month(pages)
    assert by_month.sortWithinPartitions("month", "instance_id", "ts")._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    want = mon.series_samples(pages)
    assert by_month.count() == want.count() == 60 and by_month.drop("month").exceptAll(want).count() == 0
