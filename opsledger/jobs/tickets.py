"""Service-desk jobs over landed ``ticket_pages``: each takes ``(spark, root)``.

Jobs with a sink write below the session's shared folder and return the rows
of the run (read back from the sink where the sink is the point of the job).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.time import utc_text_to_instant
from opsledger.operators import records as rec_ops
from opsledger.operators import tables
from opsledger.plans import tickets as plans
from opsledger.session import checkpointed, run_dir, use_utc
from opsledger.sources.records import KEY, SLA, TASK, USER, Entity, value_of
from opsledger.sources.records import ticket_records as unwrap_ticket_pages
from opsledger.sources.tables import read_table
from opsledger.sources.warehouse import read_query

UTC = dt.timezone.utc
# Scheduled sync run time.
SYNC_AS_OF = dt.datetime(2024, 2, 15, 0, 0, 0, tzinfo=UTC)
# Cut between the task table's initial load and the batch loaded into it afterwards.
LOAD_CUT = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=UTC)
TARGET_LOADED_AT = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=UTC)
BATCH_LOADED_AT = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=UTC)
# Daily snapshot run time.
SNAPSHOT_RUN_AT = dt.datetime(2024, 2, 29, 14, 0, 0, tzinfo=UTC)
# First and last day of the backlog report.
BACKLOG_DAYS = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
# Offset paging over the task table.
PAGE_OFFSET = 300
PAGE_LIMIT = 300
# Field-to-column mapping of the task record load.
TASK_RECORD_MAPPING = {
    "task_id": "rec.sys_id.value",
    "number": "rec.number.value",
    "short_description": "rec.short_description.value",
    "state": "rec.state.display_value",
    "priority": "rec.priority.value",
    "assignment_group": "rec.assignment_group.display_value",
    "opened_at": "rec.opened_at.value",
    "closed_at": "rec.closed_at.value",
}
# Example question for the warehouse-query job: landed pages per desk and entity.
PAGES_PER_DESK_SQL = """
SELECT instance, entity, count(*) AS pages, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM ticket_pages
GROUP BY instance, entity
"""


def _pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ticket_pages")


def ticket_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record occurrence on every landed page, repeats kept, with its key, update time and
    JSON text."""
    return unwrap_ticket_pages(_pages(spark, root))


def task_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every task as the warehouse stores it (value and display columns, local
    times, cut and ASCII-only text)."""
    return plans.current_table(_pages(spark, root), TASK)


def _full_load(spark: SparkSession, root: str, entity: Entity, target: str | None) -> tuple[tables.UpsertTable, DataFrame]:
    """Create the keyed table and overwrite it with every current record; the table and the records."""
    rows = checkpointed(plans.stored_rows(plans.current_records(_pages(spark, root), entity), entity))
    table = plans.keyed_table(spark, entity, target or run_dir(spark, entity.name))
    plans.sync_into(table, rows, entity, dt.datetime.now(UTC), replace=True)
    return table, rows.drop(*plans.FETCHED)


def sla_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Initial full load of the SLA table: every SLA's current version, cleaned, replaces the
    keyed table at ``target`` (a new one by default)."""
    return _full_load(spark, root, SLA, target)[1]


def user_current(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Initial full load of the user table: every user's current version, cleaned, replaces the
    keyed table at ``target`` (a new one by default)."""
    return _full_load(spark, root, USER, target)[1]


def _sync(spark: SparkSession, root: str, entity: Entity, target: str | None, as_of: dt.datetime) -> DataFrame:
    """One scheduled sync run: the batch, upserted into the entity's keyed table."""
    batch = checkpointed(plans.stored_rows(plans.sync_records(_pages(spark, root), entity, as_of), entity))
    table = plans.keyed_table(spark, entity, target or run_dir(spark, entity.name))
    plans.sync_into(table, batch, entity, dt.datetime.now(UTC))
    return batch.drop(*plans.FETCHED)


def sync_tasks(spark: SparkSession, root: str, target: str | None = None,
               as_of: dt.datetime = SYNC_AS_OF) -> DataFrame:
    """Hourly task sync: tasks changed in the hour before the run, upserted into the task table."""
    return _sync(spark, root, TASK, target, as_of)


def sync_slas(spark: SparkSession, root: str, target: str | None = None,
              as_of: dt.datetime = SYNC_AS_OF) -> DataFrame:
    """SLA sync: SLAs in progress or changed in the two hours before the run, upserted into the
    SLA table."""
    return _sync(spark, root, SLA, target, as_of)


def sync_users(spark: SparkSession, root: str, target: str | None = None,
               as_of: dt.datetime = SYNC_AS_OF) -> DataFrame:
    """User sync: users changed in the two hours before the run, upserted into the user table."""
    return _sync(spark, root, USER, target, as_of)


def ticket_poll_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Whether every poll landed whole; pages that can't be read go, unchanged, to the folder ``quarantine``
    (a new one by default), which a rerun replaces."""
    pages = _pages(spark, root)
    pages.where(plans.page_records().isNull() | (plans.page_records() < 0)).write.mode("overwrite").parquet(quarantine or run_dir(spark, "ticket_page_quarantine"))
    return plans.poll_audit(pages)


def task_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Daily backlog per assignment group: tasks opened, closed, still open and overdue."""
    latest = plans.current_records(_pages(spark, root), TASK.only("assignment_group", "opened_at", "closed_at", "due_date"))
    tasks = latest.select(F.coalesce(F.col("rec.assignment_group.display_value"), F.lit("")).alias("assignment_group"),
                          *(utc_text_to_instant(value_of(c)).alias(c) for c in ("opened_at", "closed_at", "due_date")))
    return plans.task_backlog(tasks, *BACKLOG_DAYS)


def task_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every task's history as periods of unchanged state, assignment group and assignee."""
    return plans.state_history(_pages(spark, root), TASK, ("state", "assignment_group", "assigned_to"))


def sla_typed_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append current SLAs with typed columns to ``target`` (a new table by default), with one load time.

    Rows with a value that can't be converted go, with their original text, to ``<target>_rejects``.
    Returns all rows of this run and the fields that failed in each.
    """
    rows = checkpointed(plans.typed_slas(_pages(spark, root), SLA))
    path = (target or run_dir(spark, "typed_slas")).rstrip("/")
    loaded_at = tables.fixed_time(dt.datetime.now(UTC))
    rows.where(~F.col("accepted")).withColumn(tables.LOAD_COLUMN, loaded_at).write.mode("append").parquet(f"{path}_rejects")
    tables.append_rows(rows.where("accepted").drop("bad_fields", "accepted", "original"), path, loaded_at)
    return rows.select(KEY, "task_id", "stage", "start_time", "end_time", "planned_end_time", "has_breached",
                       "business_percentage", "bad_fields", "accepted")


def sla_breach_rates(spark: SparkSession, root: str) -> DataFrame:
    """Breach rate of current SLAs per start month and SLA definition."""
    return plans.sla_breach_rates(_pages(spark, root), SLA)


def sla_breaches_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Breach rate of current SLAs per start month and assignment group of their task."""
    return plans.sla_breaches_by_group(_pages(spark, root), SLA, TASK)


def task_creation_page(spark: SparkSession, root: str) -> DataFrame:
    """One page of current tasks in creation order (NULL times last, then ``sys_id``)."""
    latest = plans.current_records(_pages(spark, root), TASK.only("sys_created_on", "number"))
    created = utc_text_to_instant(value_of("sys_created_on"))
    rows = latest.select(created.isNull().alias("_no_time"), created.alias("created_at"), KEY,
                         value_of("number").alias("number"))
    page = rec_ops.ordered_page(rows, [F.col("_no_time"), F.col("created_at"), F.col(KEY)],
                                PAGE_OFFSET, PAGE_LIMIT, [KEY, "number", "created_at"])
    return page


def _split_at_cut(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pages = _pages(spark, root)
    cut = F.lit(LOAD_CUT)
    return pages.filter(F.col("fetched_at") < cut), pages.filter(F.col("fetched_at") >= cut)


def task_insert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome (accepted, duplicate_key, null_key) of every later task version loaded insert-
    only into the earlier task table."""
    before, after = _split_at_cut(spark, root)
    target = plans.current_table(before, TASK)
    return plans.insert_outcomes(target, plans.batch_versions(after, TASK))


def task_insert_load(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only load of the later task versions into the task table built from the
    earlier pages: accepted rows are appended, rejected rows kept with their reason."""
    before, after = _split_at_cut(spark, root)
    target = plans.current_table(before, TASK)
    versions = plans.batch_versions(after, TASK)
    outcomes = checkpointed(plans.insert_outcomes(target, versions))
    folder = run_dir(spark, "task_insert")
    table_path, reject_path = f"{folder}/task", f"{folder}/task_rejects"
    tables.append_rows(target, table_path, tables.fixed_time(TARGET_LOADED_AT))
    cleaned = outcomes.select("outcome", *rec_ops.normalized_columns(TASK))
    tables.append_rows(cleaned.filter(F.col("outcome") == "accepted").drop("outcome"), table_path,
                       tables.fixed_time(BATCH_LOADED_AT))
    cleaned.filter(F.col("outcome") != "accepted").withColumnRenamed("outcome", "reason") \
        .write.mode("append").parquet(reject_path)
    return outcomes.select(KEY, "updated_on", "outcome")


def task_update_load(spark: SparkSession, root: str) -> DataFrame:
    """Update-only load: the earlier task table with the later versions written over it."""
    before, after = _split_at_cut(spark, root)
    target = plans.current_table(before, TASK).withColumn("loaded_at", tables.fixed_time(TARGET_LOADED_AT))
    return plans.update_target(target, plans.batch_versions(after, TASK), TASK, BATCH_LOADED_AT)


def load_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of the insert-only task load by reason, with counts and the smallest key."""
    return tables.load_error_summary(task_insert_outcomes(spark, root), TASK.name, KEY)


def task_table_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the keyed task table, leaving out rows that break its limits, and return the column
    layout stored with it (without the columns that only serve to rank versions)."""
    table, _ = _full_load(spark, root, TASK, target)
    stored = T.StructType([f for f in table.schema().fields if f.name not in plans.FETCHED])
    layout = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("max_length", T.IntegerType()), T.StructField("role", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
    ])
    rows = [(n, t, m, r, r != "key") for n, t, m, r, _ in tables.describe_layout(stored)]
    return spark.createDataFrame(rows, layout)


def warehouse_query(spark: SparkSession, root: str, sql: str = PAGES_PER_DESK_SQL) -> DataFrame:
    """Run a caller's SQL against the warehouse tables; errors raise."""
    return read_query(spark, sql, {"ticket_pages": _pages(spark, root)})


def export_snapshot(spark: SparkSession, root: str, target: str | None = None, run_at: dt.datetime = SNAPSHOT_RUN_AT) -> DataFrame:
    """Daily full snapshot of the task table as dated JSON Lines below ``target`` (a new folder by
    default); a rerun overwrites that day's. Returns what was written."""
    pages = _pages(spark, root).filter(F.col("entity") == TASK.name)
    plans.assert_complete_polls(pages)
    rows = plans.snapshot_rows(pages, TASK)
    path = plans.snapshot_path(target or run_dir(spark, "snapshots"), TASK, run_at)
    plans.write_snapshot(rows, path)
    return spark.read.schema(rows.schema).json(path).select(*rows.columns)


def load_sla_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append SLA records (task id, start, end, status) to ``target`` (a new table by default) in one
    commit; returns the rows of this run."""
    rows = checkpointed(plans.sla_records(_pages(spark, root), SLA))
    rows.write.mode("append").parquet(target or run_dir(spark, "sla_records"))
    return rows


def load_task_records(spark: SparkSession, root: str) -> DataFrame:
    """Load current task records through the configured field-to-column mapping."""
    fields = [source.split(".")[1] for source in TASK_RECORD_MAPPING.values()]
    latest = plans.current_records(_pages(spark, root), TASK.only(*fields))
    path = run_dir(spark, "task_records")
    tables.load_records(latest, path, TASK_RECORD_MAPPING)
    return spark.read.parquet(path)
