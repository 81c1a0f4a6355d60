"""Service-desk record handling on made-up pages (the records below are invented for the tests)."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from opsledger.jobs import tickets as jobs
from opsledger.operators import records as rec_ops
from opsledger.plans import tickets as plans
from opsledger.sources.records import SLA, TASK, ticket_records

PAGES = ("page_id long, instance string, entity string, fetched_at timestamp, page_offset int, "
         "page_size int, body string")


def field(value, display=None, link=None):
    out = {"display_value": value if display is None else display, "value": value}
    if link:
        out["link"] = link
    return out


def task(sys_id, updated, **extra):
    rec = {"sys_id": field(sys_id), "number": field("INC1"), "sys_updated_on": field(updated, "x"),
           "sys_created_on": field("2024-04-06 15:30:00", "07-04-2024 02:30:00"), "closed_at": field("")}
    rec.update(extra)
    return rec


def page(page_id, entity, fetched, records, offset=0, size=300):
    return (page_id, "desk.example", entity, fetched, offset, size, json.dumps({"result": records}))


def at(day, hour=0):
    return dt.datetime(2024, 2, day, hour, tzinfo=dt.timezone.utc)


def test_latest_version_wins_regardless_of_page_order(spark):
    pages = spark.createDataFrame([
        page(1, "task", at(1), [task("a", "2024-02-01 00:00:00", short_description=field("old"))]),
        page(2, "task", at(2), [task("a", "2024-02-01 05:00:00", short_description=field("new"))]),
        page(3, "task", at(9), [task("a", "2024-02-01 01:00:00", short_description=field("replayed"))]),
        page(4, "task", at(2), []),
    ], PAGES)
    rows = plans.current_table(pages, TASK).collect()
    assert len(rows) == 1 and rows[0].short_description_value == "new"
    assert rows[0].sys_created_on_AEST == dt.datetime(2024, 4, 7, 2, 30)
    assert rows[0].closed_at_AEST is None and rows[0].closed_at_value == ""
    assert rows[0].u_shared_work_notes_value is None
    assert ticket_records(pages).count() == 3


def test_long_text_is_cut_later_than_plain_text(spark):
    text = "é" + "a" * 3500
    pages = spark.createDataFrame([page(1, "task", at(1), [task("a", "2024-02-01 00:00:00",
                                                                description=field(text),
                                                                short_description=field(text))])], PAGES)
    row = plans.current_table(pages, TASK).first()
    assert len(row.description_value) == 2999 and len(row.short_description_value) == 189


def test_sla_sync_keeps_open_and_recent(spark):
    def sla(sys_id, stage, updated):
        return {"sys_id": field(sys_id), "stage": field(stage), "sys_updated_on": field(updated)}
    pages = spark.createDataFrame([page(1, "task_sla", at(1), [
        sla("cut", "completed", "2024-02-14 22:00:00"), sla("open", "in_progress", "2024-01-01 00:00:00"),
        sla("old", "completed", "2024-02-14 21:59:59"), sla("future", "completed", "2024-02-15 00:00:01"),
    ])], PAGES)
    got = {r.sys_id for r in plans.sync_records(pages, SLA, at(15)).collect()}
    assert got == {"cut", "open"}


def test_insert_outcomes(spark):
    target = spark.createDataFrame([("a",)], "sys_id string")
    versions = spark.createDataFrame([
        ("a", "t1", at(2), 5, 0), ("b", "t1", at(2), 5, 1), ("b", "t2", at(3), 1, 0), ("", "t1", at(2), 6, 0),
    ], "sys_id string, updated_on string, fetched_at timestamp, page_id long, position int")
    got = {(r.sys_id, r.updated_on): r.outcome for r in plans.insert_outcomes(target, versions).collect()}
    assert got == {("a", "t1"): "duplicate_key", ("b", "t1"): "accepted", ("b", "t2"): "duplicate_key",
                   ("", "t1"): "null_key"}


def test_flatten_and_snapshot_path(spark):
    df = spark.createDataFrame([({"value": "1", "display_value": ""}, "  ")],
                               "a struct<value: string, display_value: string>, b string")
    flat = rec_ops.flatten_nested(df)
    assert flat.columns == ["a_value", "a_display_value", "b"]
    assert plans.snapshot_path("/s", TASK, dt.datetime(2024, 1, 31, 14, tzinfo=dt.timezone.utc)) == \
        "/s/2024/02/01/20240201_servicedesk_task.json"


def test_snapshot_refuses_a_poll_with_a_missing_page(spark):
    good = [page(1, "task", at(1), [task("a", "2024-02-01 00:00:00")] * 2, offset=0, size=2),
            page(2, "task", at(1), [task("b", "2024-02-01 00:00:00")], offset=2, size=2)]
    plans.assert_complete_polls(spark.createDataFrame(good, PAGES))
    gap = [good[0], page(3, "task", at(1), [task("b", "2024-02-01 00:00:00")], offset=4, size=2)]
    with pytest.raises(ValueError):
        plans.assert_complete_polls(spark.createDataFrame(gap, PAGES))
    full_last = [good[0]]
    with pytest.raises(ValueError):
        plans.assert_complete_polls(spark.createDataFrame(full_last, PAGES))


def test_snapshot_round_trip_keeps_nulls(spark, scratch):
    pages = spark.createDataFrame([page(1, "task", at(1), [task("a", "2024-02-01 00:00:00")])], PAGES)
    rows = plans.snapshot_rows(pages, TASK)
    path = plans.snapshot_path(scratch, TASK, at(1))
    plans.write_snapshot(rows, path)
    plans.write_snapshot(rows, path)
    back = spark.read.schema(rows.schema).json(path)
    assert back.count() == 1
    assert sorted(back.columns) == sorted(rows.columns)
    line = spark.read.text(path).first().value
    assert '"closed_at_value":null' in line and list(json.loads(line)) == sorted(rows.columns)
    assert back.filter(F.col("sys_id_value") == "a").count() == 1


def test_ordered_page_positions(spark):
    df = spark.createDataFrame([(None if i % 5 == 0 else i % 7, f"k{i:02d}") for i in range(30)],
                               "created int, sys_id string")
    page_rows = rec_ops.ordered_page(df.withColumn("_n", F.col("created").isNull()),
                                     [F.col("_n"), F.col("created"), F.col("sys_id")], 10, 10,
                                     ["sys_id", "created"]).collect()
    everything = sorted(df.collect(), key=lambda r: (r.created is None, r.created or 0, r.sys_id))
    assert [(r.position, r.sys_id) for r in page_rows] == [(i + 11, r.sys_id) for i, r in enumerate(everything[10:20])]


def test_sync_rerun_changes_nothing_and_newer_version_wins(spark, scratch):
    first = spark.createDataFrame([page(1, "task", at(14, 23), [task("a", "2024-02-14 23:30:00"),
                                                              task("b", "2024-02-14 23:10:00")])], PAGES)
    table = plans.keyed_table(spark, TASK, f"{scratch}/task")
    batch = plans.stored_rows(plans.sync_records(first, TASK, at(15)), TASK)
    plans.sync_into(table, batch, TASK, dt.datetime(2024, 2, 15, 0, 5))
    stored = sorted(tuple(r) for r in table.read().collect())
    plans.sync_into(table, batch, TASK, dt.datetime(2024, 2, 15, 1, 5))
    assert sorted(tuple(r) for r in plans.keyed_table(spark, TASK, f"{scratch}/task").read().collect()) == stored
    newer = spark.createDataFrame([page(2, "task", at(15, 1), [task("a", "2024-02-15 00:45:00",
                                                                  short_description=field("changed"))])], PAGES)
    plans.sync_into(table, plans.stored_rows(plans.sync_records(newer, TASK, at(15, 1)), TASK), TASK, dt.datetime(2024, 2, 15, 1, 5))
    rows = {r.sys_id: r for r in table.read().collect()}
    assert rows["a"].short_description_value == "changed" and rows["b"].sys_updated_on_value == "2024-02-14 23:10:00"
    assert dict(table.schema()["sys_id"].metadata)["max_length"] == 190


def test_requested_date_fields_come_from_the_display_value(spark):
    from dataclasses import replace
    pages = spark.createDataFrame([page(1, "task", at(1), [task("a", "2024-02-01 00:00:00",
                                                                due_date=field("2024-02-03 13:00:00",
                                                                               "04-02-2024 00:00:00"))])], PAGES)
    with_dates = replace(TASK, date_fields=("due_date",))
    row = plans.current_table(pages, with_dates).first()
    assert row.due_date_date == dt.date(2024, 2, 4) and plans.current_table(pages, TASK).columns[-1] == "sys_id"


def test_sync_rejects_rows_that_break_the_stored_limits(spark, scratch):
    pages = spark.createDataFrame([page(1, "task", at(14, 23), [task("a" * 191, "2024-02-14 23:30:00"),
                                                              task("", "2024-02-14 23:20:00"),
                                                              task("ok", "2024-02-14 23:10:00")])], PAGES)
    table = plans.keyed_table(spark, TASK, f"{scratch}/task")
    plans.sync_into(table, plans.stored_rows(plans.sync_records(pages, TASK, at(15)), TASK), TASK, dt.datetime(2024, 2, 15))
    assert [r.sys_id for r in table.read().collect()] == ["ok"]
    rejects = {r.reason for r in spark.read.parquet(f"{scratch}/task_rejects").collect()}
    assert rejects == {"too_long", "null_key"}


def test_syncs_and_full_loads_can_be_repeated_on_one_table(spark, tables_root, scratch):
    """A sync over a time with changes: reruns change neither rows nor rejects; a full load replaces the table."""
    import datetime as dt

    from opsledger.jobs import tickets as jobs
    from opsledger.plans import tickets as plans
    from opsledger.sources.records import USER
    root, path = f"{tables_root}/sf0.01", f"{scratch}/users"
    newest = jobs.user_current(spark, root).agg({"sys_updated_on_value": "max"}).first()[0]
    at = dt.datetime.strptime(newest, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    loaded = jobs.sync_users(spark, root, path, at).count()
    assert loaded > 0
    read = lambda: plans.keyed_table(spark, USER, path).read()
    rows = read().count()
    assert 0 < rows <= loaded
    jobs.sync_users(spark, root, path, at)
    assert read().count() == rows
    everything = jobs.user_current(spark, root, path).count()
    jobs.user_current(spark, root, path)
    assert rows <= read().count() <= everything
    assert read().select("sys_id").distinct().count() == read().count()


def test_task_table_is_loaded_and_its_layout_read_back(spark, tables_root, scratch):
    from opsledger.jobs import tickets as jobs
    layout = {r.column_name: r for r in jobs.task_table_schema(spark, f"{tables_root}/sf0.001", f"{scratch}/task").collect()}
    assert plans.keyed_table(spark, TASK, f"{scratch}/task").read().count() > 0
    assert (layout["sys_id"].role, layout["sys_id"].max_length, layout["sys_id"].nullable) == ("key", 190, False)
    assert layout["DataTimeStamp"].data_type == "TIMESTAMP_NTZ" and layout["number_value"].max_length is None
    assert not {"fetched_at", "bucket"} & set(layout)


def test_loads_keep_earlier_runs_and_snapshots_replace_the_day(spark, tables_root, scratch):
    from opsledger.jobs import monitoring
    from opsledger.jobs import tickets as jobs
    root = f"{tables_root}/sf0.001"
    for job in (jobs.load_sla_records, monitoring.load_network_reports):
        once = job(spark, root, f"{scratch}/{job.__name__}").count()
        assert job(spark, root, f"{scratch}/{job.__name__}").count() == once
        assert spark.read.parquet(f"{scratch}/{job.__name__}").count() == 2 * once
    days = [jobs.SNAPSHOT_RUN_AT, jobs.SNAPSHOT_RUN_AT, jobs.SNAPSHOT_RUN_AT - dt.timedelta(days=1)]
    counts = {jobs.export_snapshot(spark, root, f"{scratch}/snapshots", day).count() for day in days}
    assert len(counts) == 1
    assert spark.read.json(f"{scratch}/snapshots/*/*/*/*").count() == 2 * counts.pop()


def test_a_poll_may_take_minutes(spark):
    pages = [page(1, "task", at(1), [task("a", "2024-02-01 00:00:00")] * 2, offset=0, size=2),
             page(2, "task", at(1) + dt.timedelta(minutes=3), [task("b", "2024-02-01 00:00:00")], offset=2, size=2)]
    (row,) = plans.poll_audit(spark.createDataFrame(pages, PAGES)).collect()
    assert (row.first_page_id, row.pages, row.records, row.complete) == (1, 2, 3, True)


def test_history_of_a_busy_task_equals_a_plain_loop(spark):
    rng = random.Random(7)
    versions = [(f"2024-02-01 {i // 60:02}:{i % 60:02}:00", rng.choice("12"), rng.choice(["g", ""])) for i in range(600)]
    records = [task("busy", when, state=field(state), assignment_group=field(group)) for when, state, group in versions]
    records += [task(" ", "2024-02-01 00:00:00"), task("odd", "never"), task("calm", "2024-02-01 00:00:00", state=field(None))]
    rng.shuffle(records)
    pages = [page(n, "task", at(2, n % 5), records[n::9]) for n in range(9)]
    # Without coalescing, the busy task lies in several ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = plans.state_history(spark.createDataFrame(pages, PAGES), TASK, ("state", "assignment_group")).collect()
        replayed = [(90 + p[0], *p[1:3], at(9), *p[4:]) for p in reversed(pages[:4])]
        again = plans.state_history(spark.createDataFrame(replayed + pages, PAGES), TASK, ("state", "assignment_group")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    periods = []
    for when, *held in versions:
        if periods and periods[-1][1] == held:
            periods[-1][2] += 1
        else:
            periods.append([when, held, 1])
    ends = [p[0] for p in periods[1:]] + [None]
    expected = [("busy", start, end, *held, n) for (start, held, n), end in zip(periods, ends)]
    plain = lambda rows: sorted((r.sys_id, str(r.valid_from), r.valid_to and str(r.valid_to), r.state, r.assignment_group, r.versions) for r in rows)
    assert plain(found) == sorted(expected + [("calm", "2024-02-01 00:00:00", None, "", "", 1)])
    assert plain(again) == plain(found)


def test_one_bad_value_rejects_one_row(spark, scratch):
    def sla(key, **values):
        return {"sys_id": field(key), "sys_updated_on": field("2024-02-01 00:00:00"), **{k: field(v) for k, v in values.items()}}

    records = [
        sla("good", start_time=" 2024-02-01 10:00:00 ", has_breached="TRUE", business_percentage="-12.50", end_time="  "),
        sla("bad", start_time="2024-02-30 10:00:00", has_breached="yes", business_percentage="1e3", end_time="2024-02-01 10:00:00"),
        sla("bare"),
    ]
    spark.createDataFrame([page(1, "task_sla", at(1), records)], PAGES).write.parquet(f"{scratch}/ticket_pages.parquet")
    for _ in range(2):
        rows = {r.sys_id: r for r in jobs.sla_typed_load(spark, scratch, f"{scratch}/slas").collect()}
    good, bad = rows["good"], rows["bad"]
    assert (good.start_time, good.end_time, good.has_breached, good.business_percentage) == (dt.datetime(2024, 2, 1, 10), None, True, -12.5)
    assert bad.bad_fields == ["business_percentage", "has_breached", "start_time"] and bad.start_time is None and bad.end_time is not None
    assert rows["bare"].accepted and rows["bare"].bad_fields == []
    loaded, rejected = spark.read.parquet(f"{scratch}/slas"), spark.read.parquet(f"{scratch}/slas_rejects")
    assert loaded.count() == 4 and loaded.select("DataTimeStamp").distinct().count() == 2
    assert [r.original.business_percentage for r in rejected.collect()] == ["1e3", "1e3"]
