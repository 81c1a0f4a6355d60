"""Monitoring readings: text readings to numbers, host status and report fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A host is Down once it has been idle for this many seconds.
DOWN_THRESHOLD_S = 360
MEBIBYTE = 1048576


def datapoint(values: Column, names: Column, name: str) -> Column:
    """The reading at ``name``'s position in ``names``; NULL when the name is missing."""
    return F.get(values, (F.array_position(names, F.lit(name)) - 1).cast("int"))


def finite_reading(col: Column) -> Column:
    """A text reading as a double when it is a finite number; NULL for ``No Data``,
    ``Infinity``, NaN, other text and NULL."""
    x = col.try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_down(idle: Column, threshold: int = DOWN_THRESHOLD_S, no_data: str = "down") -> Column:
    """Down when the idle reading is ``No Data`` or text, or a number at or above the
    threshold; Up when it is a number below it or NULL. Never NULL.

    With ``no_data="skip"`` a ``No Data`` reading counts as Up instead, as if the
    sample carried no reading.
    """
    x = idle.try_cast("double")
    up = idle.isNull() | (x.isNotNull() & ~F.isnan(x) & (x < threshold))
    if no_data == "skip":
        up = up | (idle == "No Data")
    return ~up


def host_status(idle: Column, threshold: int = DOWN_THRESHOLD_S) -> Column:
    """``Up`` or ``Down`` for an idle-interval reading."""
    return F.when(is_down(idle, threshold), F.lit("Down")).otherwise(F.lit("Up"))


def metric_or_zero(col: Column) -> Column:
    """A report metric as a double with NULL as 0."""
    return F.coalesce(col.cast("double"), F.lit(0.0))


def report_id(month: Column, name: Column) -> Column:
    """``dd_MM_yyyy_<name>`` for the report month's first day."""
    return F.concat(F.date_format(month, "dd_MM_yyyy"), F.lit("_"), F.coalesce(name, F.lit("")))


def month_midnight(month: Column) -> Column:
    """A month's first day at midnight UTC as a TIMESTAMP."""
    return F.to_timestamp(month)


def payload_to_json(col: Column) -> Column:
    """A nested report payload as JSON text, NULL fields kept."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def month_literal(month: dt.date) -> Column:
    return F.lit(month).cast("date")
