"""Reference SQL (DuckDB dialect) for the service-desk jobs, used to check them.

Records are read by JSON path from each page body and versions are ranked with
``row_number``; the Spark plans parse bodies against declared schemas and pick
versions with a grouped maximum. Column lists follow the entity definitions.
"""

from __future__ import annotations

from opsledger.sources.records import SLA, TASK, USER, Entity

UTC_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

RECORDS_CTE = """
page_arrays AS (
    SELECT page_id, instance, entity, timezone('UTC', fetched_at) AS fetched_at,
           from_json(json_extract(body, '$.result'), '["JSON"]') AS recs
    FROM ticket_pages
),
records AS (
    SELECT page_id, instance, entity, fetched_at,
           CAST(unnest(range(len(recs))) AS INTEGER) AS position, unnest(recs) AS record
    FROM page_arrays
),
occurrences AS (
    SELECT *, record->>'$.sys_id.value' AS sys_id,
           record->>'$.sys_updated_on.value' AS updated_text,
           CASE WHEN regexp_full_match(record->>'$.sys_updated_on.value', '""" + UTC_TEXT + """')
                THEN try_strptime(record->>'$.sys_updated_on.value', '%Y-%m-%d %H:%M:%S') END AS updated_at
    FROM records
)
"""

TICKET_RECORDS_SQL = "WITH " + RECORDS_CTE + """
SELECT page_id, entity, fetched_at, position, sys_id, updated_at, CAST(record AS VARCHAR) AS record
FROM occurrences
"""

LATEST_ORDER = "updated_at DESC NULLS LAST, fetched_at DESC, page_id DESC, position DESC"

TICKET_STREAM_SYNC_SQL = "WITH " + RECORDS_CTE + f"""
SELECT entity, sys_id, updated_at, fetched_at, page_id, CAST(record AS VARCHAR) AS record
FROM occurrences
QUALIFY row_number() OVER (PARTITION BY entity, sys_id ORDER BY {LATEST_ORDER}) = 1
"""


def _text(path: str) -> str:
    return f"(record->>'{path}')"


def _clean(path: str, limit: int) -> str:
    return f"regexp_replace(substr({_text(path)}, 1, {limit}), '[^\\x20-\\x7F]', '', 'g')"


def _local(path: str) -> str:
    value = _text(path)
    return (f"CASE WHEN regexp_full_match({value}, '{UTC_TEXT}') THEN timezone('Australia/Sydney', "
            f"timezone('UTC', try_strptime({value}, '%Y-%m-%d %H:%M:%S'))) END")


def cleaned_columns(entity: Entity) -> str:
    cols = []
    for f in entity.fields:
        limit = 3000 if f in entity.long_text_fields else 190
        cols.append(f"{_clean(f'$.{f}.value', limit)} AS {f}_value")
        cols.append(f"{_clean(f'$.{f}.display_value', limit)} AS {f}_display_value")
    for f in entity.local_time_fields:
        cols.append(f"{_local(f'$.{f}.value')} AS {f}_AEST")
    cols.append(f"{_text('$.sys_id.value')} AS sys_id")
    return ",\n       ".join(cols)


def current_sql(entity: Entity, as_of: str | None = None, keep: str | None = None) -> str:
    """Latest version per sys_id (counting versions up to ``as_of``), optionally filtered by ``keep``."""
    counted = f"AND updated_at <= TIMESTAMP '{as_of}'" if as_of else ""
    return "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = '{entity.name}' {counted}
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
)
SELECT {cleaned_columns(entity)}
FROM latest
{('WHERE ' + keep) if keep else ''}
"""


TASK_CURRENT_SQL = current_sql(TASK)
SLA_CURRENT_SQL = current_sql(SLA)
USER_CURRENT_SQL = current_sql(USER)
SYNC_TASKS_SQL = current_sql(TASK, "2024-02-15 00:00:00", "updated_at >= TIMESTAMP '2024-02-14 23:00:00'")
SYNC_SLAS_SQL = current_sql(SLA, "2024-02-15 00:00:00",
                            "record->>'$.stage.value' = 'in_progress' "
                            "OR updated_at >= TIMESTAMP '2024-02-14 22:00:00'")
SYNC_USERS_SQL = current_sql(USER, "2024-02-15 00:00:00", "updated_at >= TIMESTAMP '2024-02-14 22:00:00'")

LOAD_SLA_RECORDS_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task_sla'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
)
SELECT record->>'$.task.value' AS task_id,
       CASE WHEN regexp_full_match(record->>'$.start_time.value', '{UTC_TEXT}')
            THEN try_strptime(record->>'$.start_time.value', '%Y-%m-%d %H:%M:%S') END AS start_time,
       CASE WHEN regexp_full_match(record->>'$.end_time.value', '{UTC_TEXT}')
            THEN try_strptime(record->>'$.end_time.value', '%Y-%m-%d %H:%M:%S') END AS end_time,
       record->>'$.stage.value' AS status
FROM latest
"""

LOAD_TASK_RECORDS_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
)
SELECT record->>'$.sys_id.value' AS task_id, record->>'$.number.value' AS number,
       record->>'$.short_description.value' AS short_description,
       record->>'$.state.display_value' AS state, record->>'$.priority.value' AS priority,
       record->>'$.assignment_group.display_value' AS assignment_group,
       record->>'$.opened_at.value' AS opened_at, record->>'$.closed_at.value' AS closed_at
FROM latest
"""

TASK_CREATION_PAGE_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
),
ordered AS (
    SELECT sys_id, record->>'$.number.value' AS number,
           CASE WHEN regexp_full_match(record->>'$.sys_created_on.value', '{UTC_TEXT}')
                THEN try_strptime(record->>'$.sys_created_on.value', '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM latest
),
numbered AS (
    SELECT row_number() OVER (ORDER BY created_at ASC NULLS LAST, sys_id ASC) AS position, * FROM ordered
)
SELECT position, sys_id, number, created_at FROM numbered WHERE position BETWEEN 301 AND 600
"""

# Batch versions after the load cut: one per (sys_id, update text), earliest occurrence.
LOAD_CTE = RECORDS_CTE + f""",
target AS (
    SELECT * FROM occurrences WHERE entity = 'task' AND fetched_at < TIMESTAMP '2024-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
),
batch AS (
    SELECT * FROM occurrences WHERE entity = 'task' AND fetched_at >= TIMESTAMP '2024-02-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY sys_id, updated_text ORDER BY fetched_at, page_id, position) = 1
),
outcomes AS (
    SELECT b.*,
           CASE WHEN b.sys_id IS NULL OR b.sys_id = '' THEN 'null_key'
                WHEN EXISTS (SELECT 1 FROM target t WHERE t.sys_id = b.sys_id) THEN 'duplicate_key'
                WHEN row_number() OVER (PARTITION BY b.sys_id ORDER BY b.fetched_at, b.page_id, b.position) > 1
                     THEN 'duplicate_key'
                ELSE 'accepted' END AS outcome
    FROM batch b
)
"""

TASK_INSERT_LOAD_SQL = "WITH " + LOAD_CTE + """
SELECT sys_id, updated_text AS updated_on, outcome FROM outcomes
"""

LOAD_ERROR_SUMMARY_SQL = "WITH " + LOAD_CTE + """
SELECT 'task' AS table_name, outcome AS reason, count(*) AS rejected, min(sys_id) AS first_key
FROM outcomes WHERE outcome <> 'accepted' GROUP BY outcome
"""

TASK_UPDATE_LOAD_SQL = "WITH " + LOAD_CTE + """,
updates AS (
    SELECT * FROM batch
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY updated_at DESC NULLS LAST, fetched_at DESC,
                                                            page_id DESC, position DESC) = 1
),
merged AS (
    SELECT coalesce(u.record, t.record) AS record,
           CASE WHEN u.sys_id IS NULL THEN TIMESTAMP '2024-02-01 00:00:00'
                ELSE TIMESTAMP '2024-03-01 00:00:00' END AS loaded_at
    FROM target t LEFT JOIN updates u ON u.sys_id = t.sys_id
)
SELECT """ + cleaned_columns(TASK) + """,
       loaded_at
FROM merged
"""


def _flat_columns(entity: Entity) -> str:
    cols = []
    for f in ("sys_id", *entity.fields):
        parts = ["display_value", "value"] + (["link"] if f in entity.reference_fields else [])
        for p in parts:
            cols.append(f"nullif(record->>'$.{f}.{p}', '') AS {f}_{p}")
    return ",\n       ".join(cols)


EXPORT_SNAPSHOT_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
)
SELECT {_flat_columns(TASK)}
FROM latest
"""

WAREHOUSE_QUERY_SQL = """
SELECT instance, entity, count(*) AS pages, min(timezone('UTC', fetched_at)) AS first_fetched_at,
       max(timezone('UTC', fetched_at)) AS last_fetched_at
FROM ticket_pages
GROUP BY instance, entity
"""

SLA_BREACH_RATES_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task_sla'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
),
rows AS (
    SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(record->>'$.start_time.value', '{UTC_TEXT}')
                THEN try_strptime(record->>'$.start_time.value', '%Y-%m-%d %H:%M:%S') END) AS DATE) AS month,
           record->>'$.sla.display_value' AS sla,
           coalesce(record->>'$.has_breached.value' = 'true', false) AS breached
    FROM latest
)
SELECT month, sla, count(*) AS slas, count(*) FILTER (WHERE breached) AS breached,
       100 * count(*) FILTER (WHERE breached) / count(*) AS breach_rate
FROM rows GROUP BY month, sla
"""

SLA_BREACHES_BY_GROUP_SQL = "WITH " + RECORDS_CTE + f""",
latest_slas AS (
    SELECT * FROM occurrences WHERE entity = 'task_sla'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
),
latest_tasks AS (
    SELECT * FROM occurrences WHERE entity = 'task' AND sys_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
),
rows AS (
    SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(s.record->>'$.start_time.value', '{UTC_TEXT}')
                THEN try_strptime(s.record->>'$.start_time.value', '%Y-%m-%d %H:%M:%S') END) AS DATE) AS month,
           t.record->>'$.assignment_group.display_value' AS assignment_group,
           coalesce(s.record->>'$.has_breached.value' = 'true', false) AS breached
    FROM latest_slas s LEFT JOIN latest_tasks t ON t.sys_id = s.record->>'$.task.value'
)
SELECT month, assignment_group, count(*) AS slas, count(*) FILTER (WHERE breached) AS breached,
       100 * count(*) FILTER (WHERE breached) / count(*) AS breach_rate
FROM rows GROUP BY month, assignment_group
"""

TICKET_POLL_AUDIT_SQL = """
WITH pages AS (
    SELECT *, timezone('UTC', fetched_at) AS seen_at, row_number() OVER (PARTITION BY instance, entity ORDER BY fetched_at, page_offset, page_id) AS place,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_array_length(body, '$.result')::BIGINT END END AS n
    FROM ticket_pages
), polls AS (
    SELECT *, max(CASE WHEN page_offset = 0 OR place = 1 THEN place END) OVER (PARTITION BY instance, entity ORDER BY place) AS poll FROM pages
), checked AS (
    SELECT *, page_offset = coalesce(sum(n) OVER (PARTITION BY instance, entity, poll ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fits FROM polls
)
SELECT arg_min(page_id, place) AS first_page_id, instance, entity, arg_min(seen_at, place) AS started_at, count(*) AS pages,
       count(*) FILTER (n IS NULL) AS unreadable_pages, coalesce(sum(n), 0)::BIGINT AS records,
       bool_and(fits AND n IS NOT NULL) AND coalesce(max_by(coalesce(n, page_size) < page_size, place), false) AS complete
FROM checked GROUP BY instance, entity, poll
"""


def _instant(field: str) -> str:
    text = f"record->>'$.{field}.value'"
    return f"CASE WHEN regexp_full_match({text}, '{UTC_TEXT}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


TASK_BACKLOG_SQL = "WITH " + RECORDS_CTE + f""",
tasks AS (
    SELECT coalesce(record->>'$.assignment_group.display_value', '') AS assignment_group,
           {_instant('opened_at')} AS opened_at, {_instant('closed_at')} AS closed_at, {_instant('due_date')} AS due_date
    FROM occurrences WHERE entity = 'task'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
), valid AS (
    SELECT * FROM tasks WHERE opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= opened_at)
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-02-29', INTERVAL 1 DAY)) AS DATE) AS day
), grid AS (
    SELECT * FROM days, (SELECT DISTINCT assignment_group FROM valid)
)
SELECT day, assignment_group, count(*) FILTER (CAST(opened_at AS DATE) = day) AS opened, count(*) FILTER (CAST(closed_at AS DATE) = day) AS closed,
       count(*) FILTER (opened_at < day + 1 AND (closed_at IS NULL OR closed_at >= day + 1)) AS open_at_end,
       count(*) FILTER (opened_at < day + 1 AND (closed_at IS NULL OR closed_at >= day + 1) AND due_date < day + 1) AS overdue_at_end
FROM grid JOIN valid USING (assignment_group) GROUP BY ALL
"""


TASK_STATE_HISTORY_SQL = "WITH " + RECORDS_CTE + """,
versions AS (
    SELECT sys_id, updated_at, coalesce(record->>'$.state.value', '') AS state, coalesce(record->>'$.assignment_group.value', '') AS assignment_group,
           coalesce(record->>'$.assigned_to.value', '') AS assigned_to
    FROM occurrences WHERE entity = 'task' AND trim(sys_id) <> '' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sys_id, updated_at ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
), compared AS (
    SELECT *, (state, assignment_group, assigned_to) IS DISTINCT FROM lag((state, assignment_group, assigned_to)) OVER (PARTITION BY sys_id ORDER BY updated_at) AS starts FROM versions
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sys_id ORDER BY updated_at) AS period FROM compared
), periods AS (
    SELECT sys_id, period, min(updated_at) AS valid_from, any_value(state) AS state, any_value(assignment_group) AS assignment_group,
           any_value(assigned_to) AS assigned_to, count(*) AS versions
    FROM numbered GROUP BY sys_id, period
)
SELECT sys_id, valid_from, lead(valid_from) OVER (PARTITION BY sys_id ORDER BY period) AS valid_to, state, assignment_group, assigned_to, versions
FROM periods
"""

SLA_TIMES = ("start_time", "end_time", "planned_end_time")

SLA_TYPED_LOAD_SQL = "WITH " + RECORDS_CTE + f""",
latest AS (
    SELECT * FROM occurrences WHERE entity = 'task_sla'
    QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY {LATEST_ORDER}) = 1
), texts AS (
    SELECT sys_id, record->>'$.task.value' AS task_id, record->>'$.stage.value' AS stage,
           {', '.join(f"nullif(trim(record->>'$.{c}.value'), '') AS {c}_text" for c in (*SLA_TIMES, 'has_breached', 'business_percentage'))}
    FROM latest
), typed AS (
    SELECT *, {', '.join(f"CASE WHEN regexp_full_match({c}_text, '{UTC_TEXT}') THEN try_strptime({c}_text, '%Y-%m-%d %H:%M:%S') END AS {c}" for c in SLA_TIMES)},
           CASE lower(has_breached_text) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_breached,
           CASE WHEN regexp_full_match(business_percentage_text, '[+-]?[0-9]+([.][0-9]+)?') THEN business_percentage_text::DOUBLE END AS business_percentage
    FROM texts
), judged AS (
    SELECT *, list_filter([{', '.join(f"CASE WHEN {c}_text IS NOT NULL AND {c} IS NULL THEN '{c}' END" for c in sorted((*SLA_TIMES, 'has_breached', 'business_percentage')))}],
                          lambda x: x IS NOT NULL) AS bad_fields
    FROM typed
)
SELECT sys_id, task_id, stage, start_time, end_time, planned_end_time, has_breached, business_percentage, bad_fields, len(bad_fields) = 0 AS accepted
FROM judged
"""


REFERENCE_SQL = {
    "task_state_history": TASK_STATE_HISTORY_SQL,
    "sla_typed_load": SLA_TYPED_LOAD_SQL,
    "ticket_poll_audit": TICKET_POLL_AUDIT_SQL,
    "task_backlog": TASK_BACKLOG_SQL,
    "sla_breaches_by_group": SLA_BREACHES_BY_GROUP_SQL,
    "sla_breach_rates": SLA_BREACH_RATES_SQL,
    "ticket_records": TICKET_RECORDS_SQL,
    "ticket_stream_sync": TICKET_STREAM_SYNC_SQL,
    "task_current": TASK_CURRENT_SQL,
    "sla_current": SLA_CURRENT_SQL,
    "user_current": USER_CURRENT_SQL,
    "sync_tasks": SYNC_TASKS_SQL,
    "sync_slas": SYNC_SLAS_SQL,
    "sync_users": SYNC_USERS_SQL,
    "load_sla_records": LOAD_SLA_RECORDS_SQL,
    "load_task_records": LOAD_TASK_RECORDS_SQL,
    "task_creation_page": TASK_CREATION_PAGE_SQL,
    "task_insert_load": TASK_INSERT_LOAD_SQL,
    "load_error_summary": LOAD_ERROR_SUMMARY_SQL,
    "task_update_load": TASK_UPDATE_LOAD_SQL,
    "export_snapshot": EXPORT_SNAPSHOT_SQL,
    "warehouse_query": WAREHOUSE_QUERY_SQL,
}
