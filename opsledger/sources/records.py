"""Unwrap landed API pages into records, with explicit schemas.

A service-desk page is ``{"result": [record, ...]}``; every record field is an
object ``{"display_value": ..., "value": ...}`` and reference fields add ``link``.
Bodies are parsed with ``from_json`` against a declared schema (no inference, so
a page's shape never changes the table's), then exploded with their positions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.time import utc_text_to_instant

KEY = "sys_id"
UPDATED = "sys_updated_on"


@dataclass(frozen=True)
class Entity:
    """One service-desk table: its fields and how the warehouse stores them."""

    name: str
    fields: tuple[str, ...]
    local_time_fields: tuple[str, ...]
    long_text_fields: tuple[str, ...] = ()
    reference_fields: tuple[str, ...] = ()
    date_fields: tuple[str, ...] = ()
    lookback_hours: int = 2
    open_stage: str | None = None

    def record_schema(self) -> T.StructType:
        """``sys_id`` and every field as ``struct<display_value, value[, link]>``."""
        def part(name: str) -> T.StructType:
            parts = [T.StructField("display_value", T.StringType()), T.StructField("value", T.StringType())]
            if name in self.reference_fields:
                parts.append(T.StructField("link", T.StringType()))
            return T.StructType(parts)
        return T.StructType([T.StructField(f, part(f)) for f in (KEY, *self.fields)])

    def only(self, *fields: str) -> Entity:
        """This entity with no other fields than these and the update time, so that the rest isn't parsed or shuffled."""
        return replace(self, fields=tuple(f for f in self.fields if f in (*fields, UPDATED)))

    def page_schema(self) -> T.StructType:
        return T.StructType([T.StructField("result", T.ArrayType(self.record_schema()))])


TASK = Entity(
    name="task",
    fields=("number", "sys_class_name", "short_description", "state", "priority", "assignment_group",
            "assigned_to", "sys_created_on", "sys_updated_on", "opened_at", "closed_at", "due_date",
            "description", "comments", "work_notes", "comments_and_work_notes", "close_notes",
            "approval_history", "u_shared_work_notes"),
    local_time_fields=("sys_created_on", "sys_updated_on", "closed_at", "opened_at"),
    long_text_fields=("comments", "description", "work_notes", "comments_and_work_notes",
                      "u_shared_work_notes", "close_notes", "approval_history"),
    reference_fields=("assignment_group", "assigned_to"),
    lookback_hours=1,
)

SLA = Entity(
    name="task_sla",
    fields=("task", "sla", "stage", "has_breached", "active", "start_time", "end_time",
            "planned_end_time", "business_percentage", "sys_created_on", "sys_updated_on"),
    local_time_fields=("sys_created_on", "sys_updated_on", "planned_end_time"),
    reference_fields=("task",),
    lookback_hours=2,
    open_stage="in_progress",
)

USER = Entity(
    name="sys_user",
    fields=("user_name", "name", "first_name", "last_name", "email", "department", "active",
            "sys_created_on", "sys_updated_on", "last_login_time"),
    local_time_fields=("sys_created_on", "sys_updated_on", "last_login_time"),
    lookback_hours=2,
)

ENTITIES = {e.name: e for e in (TASK, SLA, USER)}

HEADER_SCHEMA = T.StructType([
    T.StructField(KEY, T.StructType([T.StructField("value", T.StringType())])),
    T.StructField(UPDATED, T.StructType([T.StructField("value", T.StringType())])),
])


def unwrap_records(pages: DataFrame, body: str = "body", path: str = "result",
                   schema: T.DataType = T.StringType(), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the array at ``path`` in each page body, with its 0-based
    ``position``. ``path`` may lead through objects (``data.items``); an empty one means that the
    body is the array. ``schema`` is the element type (a string keeps each element as JSON text).
    A page that can't be read, or has no such array, raises: none is lost silently."""
    page_schema: T.DataType = T.ArrayType(schema)
    for name in reversed(path.split(".") if path else []):
        page_schema = T.StructType([T.StructField(name, page_schema)])
    unreadable = F.raise_error(F.concat(F.lit(f"page without a readable {path}: "), F.coalesce(F.substring(body, 1, 200), F.lit("NULL"))))
    found = F.from_json(F.col(body), page_schema)
    for name in path.split(".") if path else []:
        found = found[name]
    parsed = F.coalesce(found, unreadable)
    return pages.select(*keep, F.posexplode(parsed).alias("position", "record"))


def ticket_records(pages: DataFrame) -> DataFrame:
    """Every record occurrence on every page, repeats kept: page, position, key, update
    time (UTC) and the record as JSON text."""
    rows = unwrap_records(pages, keep=("page_id", "entity", "fetched_at"))
    header = F.from_json(F.col("record"), HEADER_SCHEMA)
    return rows.select(
        "page_id", "entity", "fetched_at", "position",
        header[KEY]["value"].alias("sys_id"),
        utc_text_to_instant(header[UPDATED]["value"]).alias("updated_at"),
        "record",
    )


def entity_records(pages: DataFrame, entity: Entity) -> DataFrame:
    """Typed record occurrences of one entity: page columns, position, ``sys_id``,
    ``updated_at`` and the record struct ``rec``."""
    rows = unwrap_records(pages.filter(F.col("entity") == entity.name), schema=entity.record_schema(),
                          keep=("page_id", "instance", "fetched_at"))
    return rows.select(
        "page_id", "instance", "fetched_at", "position",
        F.col("record")[KEY]["value"].alias("sys_id"),
        utc_text_to_instant(F.col("record")[UPDATED]["value"]).alias("updated_at"),
        F.col("record").alias("rec"),
    )


def value_of(field_name: str) -> Column:
    return F.col("rec")[field_name]["value"]
