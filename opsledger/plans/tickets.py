"""Service-desk plans: current versions, incremental syncs, loads and snapshots."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.text import blanks_to_null, parse_boolean, parse_decimal
from opsledger.functions.time import LOCAL_ZONE, utc_text_to_instant
from opsledger.operators import records as rec_ops
from opsledger.operators import tables
from opsledger.session import checkpointed
from opsledger.sources.records import KEY, UPDATED, Entity, entity_records, value_of
from opsledger.sources.staged import write_staged_batches

# Warehouse snapshot settings.
SNAPSHOT_SYSTEM = "servicedesk"
SNAPSHOT_BATCH_ROWS = 20000


def current_records(pages: DataFrame, entity: Entity, as_of: dt.datetime | None = None) -> DataFrame:
    """The latest version of every record of ``entity`` (typed ``rec`` struct kept).

    With ``as_of``, only versions updated at or before it count.
    """
    occ = entity_records(pages, entity)
    if as_of is not None:
        occ = occ.filter(F.col("updated_at") <= F.lit(as_of))
    return rec_ops.latest_version(occ)


def current_table(pages: DataFrame, entity: Entity) -> DataFrame:
    """Current state of every record, cleaned as the warehouse stores it."""
    return rec_ops.normalize_entity(current_records(pages, entity), entity)


def sync_records(pages: DataFrame, entity: Entity, as_of: dt.datetime) -> DataFrame:
    """What one scheduled sync loads: latest versions up to ``as_of`` that changed in the
    entity's look-back window or, for SLAs, are still in progress.

    A record whose latest version lies in the look-back window has it there, so versions
    are filtered before the latest is chosen, unless older open records count as well.
    """
    if entity.open_stage is not None:
        return rec_ops.open_or_updated_since(current_records(pages, entity, as_of), "updated_at", value_of("stage"),
                                             entity.open_stage, as_of, entity.lookback_hours)
    seen = entity_records(pages, entity).filter(F.col("updated_at") <= F.lit(as_of))
    return rec_ops.latest_version(rec_ops.updated_since(seen, "updated_at", as_of, entity.lookback_hours))


def stored_rows(latest: DataFrame, entity: Entity) -> DataFrame:
    """Cleaned rows with where and when they were fetched, which ranks versions of equal update time."""
    return latest.select(*rec_ops.normalized_columns(entity), *FETCHED)


def keyed_layout(entity: Entity, schema: T.StructType) -> T.StructType:
    """``schema`` with ``sys_id`` as key and the local-time fields' value and display columns indexed."""
    return tables.role_schema(schema, [KEY], [f"{f}_{part}" for f in entity.local_time_fields for part in ("value", "display_value")])


def table_layout(entity: Entity, cleaned_schema: T.StructType) -> T.StructType:
    """The layout of the entity's warehouse table, with a load-time column at the end."""
    data = T.StructType([f for f in cleaned_schema.fields if f.name != tables.LOAD_COLUMN])
    return tables.with_load_column(keyed_layout(entity, data))


FETCHED = ["fetched_at", "page_id", "position"]


def keyed_table(spark, entity: Entity, path: str) -> tables.UpsertTable:
    """The entity's warehouse table, upserted by ``sys_id``; the newer ``sys_updated_on`` wins, then the later fetch."""
    return tables.UpsertTable(spark, path, keys=[KEY], order=[f"{UPDATED}_value", *FETCHED])


def sync_into(table: tables.UpsertTable, batch: DataFrame, entity: Entity, loaded_at: dt.datetime,
              replace: bool = False) -> None:
    """Create the table if absent and upsert ``stored_rows`` stamped with one load time.

    Rows that break the table's stored limits (an over-long key or indexed value, a
    NULL or empty key) are not loaded; they are kept, with their reason, in the table
    ``<table>_rejects``, where a rerun finds them again. ``replace`` makes the batch the
    whole table.
    """
    stamped = batch.withColumn(tables.LOAD_COLUMN, F.lit(loaded_at.replace(tzinfo=None)).cast("timestamp_ntz"))
    layout = table_layout(entity, stamped.schema)
    valid, rejected = tables.reject_invalid_rows(stamped, table.schema() if table.exists() else layout)
    rejects = tables.UpsertTable(table.spark, f"{table.path}_rejects", keys=[KEY, f"{UPDATED}_value", "reason"], order=[tables.LOAD_COLUMN])
    rejects.upsert(rejected)
    (table.overwrite if replace else table.upsert)(valid, layout)


# --------------------------------------------------------------------------- insert/update loads


def batch_versions(pages: DataFrame, entity: Entity) -> DataFrame:
    """One row per ``(sys_id, sys_updated_on value)``: its earliest occurrence (fetch
    time, page, position), with the occurrence's ordering columns kept."""
    occ = entity_records(pages, entity).withColumn("updated_on", value_of(UPDATED))
    return rec_ops.earliest_occurrence(occ, [KEY, "updated_on"], ["fetched_at", "page_id", "position"])


def insert_outcomes(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Per batch version: ``null_key`` for an empty key, ``duplicate_key`` when the target
    holds it or an earlier batch row with it was accepted, else ``accepted``."""
    order = ["fetched_at", "page_id", "position"]
    blank = F.col(KEY).isNull() | (F.col(KEY) == "")
    keyed = versions.filter(~blank)
    tagged = tables.reject_duplicate_keys(keyed, target.select(KEY), [KEY], order)
    empty = versions.filter(blank).withColumn("outcome", F.lit("null_key"))
    return tagged.unionByName(empty)


def update_target(target: DataFrame, versions: DataFrame, entity: Entity, loaded_at: dt.datetime,
                  load_column: str = "loaded_at") -> DataFrame:
    """The target after an update-only load: each key's newest batch version (update
    time, then fetch, then page) replaces every column, NULLs included."""
    cleaned = versions.select("updated_at", "fetched_at", "page_id", *rec_ops.normalized_columns(entity))
    stamp = F.lit(loaded_at).cast("timestamp")
    return tables.update_by_key(target, cleaned, [KEY], ["updated_at", "fetched_at", "page_id"], stamp, load_column)


# --------------------------------------------------------------------------- snapshot


POLL_ORDER = ("instance", "entity", "fetched_at", "page_offset", "page_id")


def page_records(body: str = "body") -> Column:
    """Number of records on a page; NULL unless it is a JSON object whose ``result`` is an array."""
    return F.size(F.try_variant_get(F.try_parse_json(body), "$.result", "array<variant>"))


def numbered_polls(pages: DataFrame) -> DataFrame:
    """Page columns without the body, ``records`` on each page and the number of its ``poll``.

    A poll begins at a desk's first page and at each page with offset 0, and its pages may be
    fetched minutes apart, so only their order tells polls apart. All pages of a desk share one
    key; they are dealt out by ranges, starts are counted within each range, and every range
    goes on from the sum of those before it.
    """
    seen = pages.select(*POLL_ORDER, "page_size", F.when(page_records() >= 0, page_records()).alias("records"))
    ranged = checkpointed(seen.repartitionByRange(*POLL_ORDER).withColumn("range", F.spark_partition_id()))
    starts = F.count_if(F.col("page_offset") == 0)
    earlier = Window.partitionBy("instance", "entity").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("instance", "entity", "range").agg(starts.alias("starts")).select(
        "instance", "entity", "range", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range", "instance", "entity").orderBy("fetched_at", "page_offset", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.withColumn("own", starts.over(within))
    return counted.join(before, ["instance", "entity", "range"]).withColumn("poll", F.col("before") + F.col("own")).drop("range", "before", "own")


def poll_audit(pages: DataFrame) -> DataFrame:
    """One row per poll: its first page, desk, entity, start, pages, unreadable pages, records and
    whether it is complete.

    Offsets advance by the records a page returned, so a poll is complete when every page is
    readable and starts where the earlier ones ended, and the last one is short: a full last
    page means that more were due.
    """
    poll = ["instance", "entity", "poll"]
    order = Window.partitionBy(*poll).orderBy("fetched_at", "page_offset", "page_id")
    due = F.coalesce(F.sum("records").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    checked = numbered_polls(pages).withColumn("in_place", F.col("page_offset") == due)
    place = F.struct("fetched_at", "page_offset", "page_id")
    polls = checked.groupBy(*poll).agg(
        F.min(place).alias("first"), F.count("*").alias("pages"), F.count_if(F.col("records").isNull()).alias("unreadable_pages"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.bool_and("in_place").alias("in_place"),
        F.max_by(F.col("records") < F.col("page_size"), place).alias("short"))
    complete = (F.col("unreadable_pages") == 0) & F.col("in_place") & F.coalesce("short", F.lit(False))
    return polls.select(F.col("first.page_id").alias("first_page_id"), "instance", "entity", F.col("first.fetched_at").alias("started_at"),
                        "pages", "unreadable_pages", "records", complete.alias("complete"))


def assert_complete_polls(pages: DataFrame, show: int = 10) -> None:
    """Fail on a poll with a failed or missing page, rather than writing a shorter snapshot."""
    bad = poll_audit(pages).filter(~F.col("complete")).limit(show).collect()
    if bad:
        raise ValueError(f"incomplete service-desk polls, e.g. {[(r.instance, r.entity, r.started_at) for r in bad]}")


def task_backlog(tasks: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Tasks opened, closed, open and overdue at the end of each UTC day, per assignment group.

    ``tasks`` has ``assignment_group``, ``opened_at``, ``closed_at`` and ``due_date``. A task is
    two events, one more open and one fewer, and two for being overdue; a day's balance is the
    sum of all events up to it. So no row is made for each task and day. Events before ``first``
    only count towards the balance it starts with.
    """
    day = lambda c: F.greatest(F.to_date(c), F.lit(first - dt.timedelta(days=1)))
    valid = tasks.where(F.col("opened_at").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("opened_at"))))
    late = F.greatest("opened_at", "due_date")
    was_late = F.col("due_date").isNotNull() & (F.col("closed_at").isNull() | (F.to_date("closed_at") >= F.to_date(late)))
    event = lambda at, opened, closed, overdue: F.struct(at.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"), F.lit(overdue).alias("overdue"))
    events = F.array(event(day("opened_at"), 1, 0, 0), F.when(F.col("closed_at").isNotNull(), event(day("closed_at"), 0, 1, 0)),
                     F.when(was_late, event(day(late), 0, 0, 1)), F.when(was_late & F.col("closed_at").isNotNull(), event(day("closed_at"), 0, 0, -1)))
    daily = valid.select("assignment_group", F.inline(F.filter(events, lambda x: x.isNotNull()))).where(F.col("day") <= F.lit(last)).groupBy("assignment_group", "day").agg(
        *(F.sum(c).alias(c) for c in ("opened", "closed", "overdue")))
    days = F.explode(F.sequence(F.lit(first - dt.timedelta(days=1)), F.lit(last))).alias("day")
    grid = valid.select("assignment_group").distinct().select("assignment_group", days)
    filled = grid.join(daily, ["assignment_group", "day"], "left").na.fill(0, ["opened", "closed", "overdue"])
    so_far = Window.partitionBy("assignment_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day", "assignment_group", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"),
        F.sum("overdue").over(so_far).alias("overdue_at_end")).where(F.col("day") >= F.lit(first))


def state_history(pages: DataFrame, entity: Entity, fields: tuple[str, ...]) -> DataFrame:
    """Periods during which a record's ``fields`` kept their values, with the versions seen in each.

    A version is one update time of a record; of its sightings the latest fetch counts, so
    repeated and reordered pages change nothing. Records without a key or an update time are left
    out, missing values count as empty text.

    Versions are dealt out by ranges of key and time, so a record updated very often is spread over
    tasks. Periods are found within each range; what came before it and what follows is read from
    one summary row per record and range.
    """
    seen = entity_records(pages, entity.only(*fields)).where((F.trim(KEY) != "") & F.col("updated_at").isNotNull())
    held = F.struct(*(F.coalesce(value_of(f), F.lit("")).alias(f) for f in fields)).alias("held")
    versions = rec_ops.latest_version(seen.select(KEY, *rec_ops.VERSION_ORDER, held), [KEY, "updated_at"], FETCHED)
    ranged = checkpointed(versions.select(KEY, "updated_at", "held").repartitionByRange(KEY, "updated_at").withColumn("range", F.spark_partition_id()))

    ranges = Window.partitionBy(KEY).orderBy("range")
    within = Window.partitionBy(KEY, "range").orderBy("updated_at")
    summary = ranged.groupBy(KEY, "range").agg(F.count("*").alias("n"), F.max_by("held", "updated_at").alias("last"))
    before = summary.select(
        KEY, "range", F.lag("last").over(ranges).alias("held_before"), F.sum("n").over(Window.partitionBy(KEY)).alias("total"),
        (F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("passed"))
    placed = ranged.withColumn("place", F.row_number().over(within)).withColumn("previous", F.lag("held").over(within)).join(before, [KEY, "range"])
    starts = placed.where(~F.col("held").eqNullSafe(F.coalesce("previous", "held_before"))).select(
        KEY, "range", "held", "total", "updated_at", F.struct("updated_at", (F.col("passed") + F.col("place")).alias("place")).alias("start"))

    later = starts.groupBy(KEY, "range").agg(F.min("start").alias("first")).select(KEY, "range", F.lead("first").over(ranges).alias("first_later"))
    ended = starts.withColumn("next", F.lead("start").over(within)).join(later, [KEY, "range"]).withColumn("next", F.coalesce("next", "first_later"))
    return ended.select(KEY, F.col("start.updated_at").alias("valid_from"), F.col("next.updated_at").alias("valid_to"), "held.*",
                        (F.coalesce("next.place", F.col("total") + 1) - F.col("start.place")).alias("versions"))


def snapshot_rows(pages: DataFrame, entity: Entity) -> DataFrame:
    """Current version of every record, flattened (``parent_member`` columns), uncut,
    with empty strings as NULL (whitespace kept)."""
    flat = rec_ops.flatten_nested(current_records(pages, entity).select("rec"))
    return blanks_to_null(flat.select(*[F.col(c).alias(c.removeprefix("rec_")) for c in flat.columns]))


def snapshot_path(root: str, entity: Entity, run_at: dt.datetime, zone: str = LOCAL_ZONE,
                  system: str = SNAPSHOT_SYSTEM) -> str:
    """``<root>/yyyy/MM/dd/yyyyMMdd_<system>_<entity>.json`` for the run's local date."""
    local = run_at.astimezone(ZoneInfo(zone))
    return f"{root.rstrip('/')}/{local:%Y/%m/%d}/{local:%Y%m%d}_{system}_{entity.name}.json"


def write_snapshot(rows: DataFrame, path: str, batch_rows: int = SNAPSHOT_BATCH_ROWS) -> None:
    """JSON Lines with keys in sorted order and NULL fields kept, at most ``batch_rows``
    rows per file; a rerun overwrites that day's snapshot."""
    write_staged_batches(rows, path, batch_rows)


def sla_records(pages: DataFrame, entity: Entity) -> DataFrame:
    """SLA rows for the record-load endpoint: task id, start, end and status."""
    latest = current_records(pages, entity.only("task", "start_time", "end_time", "stage"))
    return latest.select(
        value_of("task").alias("task_id"),
        utc_text_to_instant(value_of("start_time")).alias("start_time"),
        utc_text_to_instant(value_of("end_time")).alias("end_time"),
        value_of("stage").alias("status"),
    )


def typed_slas(pages: DataFrame, entity: Entity) -> DataFrame:
    """Current SLAs with real times, numbers and booleans; see ``tables.convert_columns`` for values that fail."""
    converters = {"start_time": utc_text_to_instant, "end_time": utc_text_to_instant, "planned_end_time": utc_text_to_instant,
                  "has_breached": parse_boolean, "business_percentage": parse_decimal}
    latest = current_records(pages, entity.only("task", "stage", *converters))
    return tables.convert_columns(latest.select(KEY, value_of("task").alias("task_id"), *(value_of(c).alias(c) for c in ("stage", *converters))), converters)


def sla_breach_rates(pages: DataFrame, entity: Entity) -> DataFrame:
    """Per UTC month of SLA start and SLA definition: current SLAs, breached ones and
    the breach rate in percent."""
    latest = current_records(pages, entity.only("start_time", "sla", "has_breached"))
    started = utc_text_to_instant(value_of("start_time"))
    rows = latest.select(F.trunc(F.to_date(started), "month").alias("month"),
                         F.col("rec")["sla"]["display_value"].alias("sla"),
                         (value_of("has_breached") == "true").alias("breached"))
    return rows.groupBy("month", "sla").agg(
        F.count(F.lit(1)).alias("slas"), F.count_if("breached").alias("breached"),
    ).withColumn("breach_rate", 100 * F.col("breached") / F.col("slas"))


def sla_breaches_by_group(pages: DataFrame, sla: Entity, task: Entity) -> DataFrame:
    """Per UTC month of SLA start and assignment group of the SLA's task: current SLAs,
    breached ones and the breach rate in percent. SLAs whose task is unknown fall in a
    NULL group. One shuffle join of the two current tables on the task key."""
    slas = current_records(pages, sla.only("task", "start_time", "has_breached")).select(
        value_of("task").alias("task_id"),
        F.trunc(F.to_date(utc_text_to_instant(value_of("start_time"))), "month").alias("month"),
        (value_of("has_breached") == "true").alias("breached"))
    tasks = current_records(pages, task.only("assignment_group")).select(
        F.col(KEY).alias("task_id"), F.col("rec")["assignment_group"]["display_value"].alias("assignment_group"))
    joined = slas.join(tasks.filter(F.col("task_id").isNotNull()), "task_id", "left")
    return joined.groupBy("month", "assignment_group").agg(
        F.count(F.lit(1)).alias("slas"), F.count_if("breached").alias("breached"),
    ).withColumn("breach_rate", 100 * F.col("breached") / F.col("slas"))
