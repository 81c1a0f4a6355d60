"""Time parsing and formatting helpers (Column -> Column).

Jobs run with the session time zone pinned to UTC (see ``session.use_utc``), so
TIMESTAMP values are UTC instants and dates are UTC calendar dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Australia/Sydney"
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MODIFIED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{7}$"
SHORT_MODIFIED_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,7})?Z?$"


def utc_text_to_ntz(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a zone-less timestamp; blank or malformed gives NULL."""
    return F.when(col.rlike(UTC_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def utc_text_to_instant(col: Column) -> Column:
    """Parse UTC ``yyyy-MM-dd HH:mm:ss`` text into a TIMESTAMP instant; else NULL."""
    return F.when(
        col.rlike(UTC_TEXT_PATTERN),
        F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def utc_to_local(col: Column, zone: str = LOCAL_ZONE) -> Column:
    """UTC text as a wall clock in ``zone`` (daylight saving applied); blank gives NULL."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_text_to_ntz(col))


def parse_display_date(col: Column) -> Column:
    """Date part of a ``dd-MM-yyyy HH:mm:ss`` display value; malformed gives NULL."""
    return F.to_date(F.try_to_timestamp(col, F.lit("dd-MM-yyyy HH:mm:ss")))


def parse_modified_at(col: Column) -> Column:
    """First 27 characters (``yyyy-MM-ddTHH:mm:ss.fffffff``) rounded half up to the microsecond.

    The offset that follows is ignored. NULL when NULL or not of that form.
    """
    head = F.substring(col, 1, 27)
    micros = F.substring(head, 1, 26).try_cast("timestamp_ntz")
    round_up = F.substring(head, 27, 1) >= F.lit("5")
    rounded = F.when(round_up, micros + F.expr("INTERVAL '0.000001' SECOND")).otherwise(micros)
    return F.when(head.rlike(MODIFIED_PATTERN), rounded)


def parse_any_modified_at(col: Column) -> Column:
    """As ``parse_modified_at``, but the fraction may have fewer digits or be absent, and a Z may follow."""
    head = F.substring(col, 1, 27)
    fraction = F.rpad(F.regexp_extract(head, r"\.(\d+)", 1), 7, "0")
    return F.when(head.rlike(SHORT_MODIFIED_PATTERN), parse_modified_at(F.concat(F.substring(head, 1, 19), F.lit("."), fraction)))


def utc_offset_text(col: Column) -> Column:
    """Text from character 28 on: ``''`` for a shorter string, NULL for NULL."""
    return F.substring(col, 28, 34)


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(F.to_date(ts), "month")


def from_epoch_millis(col: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant."""
    return F.timestamp_millis(col)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("SECOND", start, end)


def format_duration(seconds: Column) -> Column:
    """``Dd Hh Mm Ss``, unpadded: 90061 gives ``1d 1h 1m 1s``."""
    s = seconds.cast("long")
    return F.format_string(
        "%dd %dh %dm %ds",
        F.floor(s / 86400), F.floor((s % 86400) / 3600), F.floor((s % 3600) / 60), s % 60,
    )


def report_month(as_of: dt.date, months_ago: int = 1) -> tuple[dt.date, int, int]:
    """First day of the month ``months_ago`` before ``as_of`` and its epoch-second bounds.

    The bounds are half-open: ``[start, end)``.
    """
    year, month = as_of.year, as_of.month - months_ago
    while month < 1:
        year, month = year - 1, month + 12
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    epoch = dt.date(1970, 1, 1)
    return first, (first - epoch).days * 86400, (nxt - epoch).days * 86400


def snapshot_date(ts: Column, zone: str = LOCAL_ZONE) -> tuple[Column, Column]:
    """Calendar date of an instant in ``zone`` as ``yyyy/MM/dd`` and ``yyyyMMdd``."""
    local = F.from_utc_timestamp(ts, zone)
    return F.date_format(local, "yyyy/MM/dd"), F.date_format(local, "yyyyMMdd")


def load_timestamp(at: dt.datetime | None = None) -> Column:
    """One audit timestamp per load: a fixed instant for reproducible runs, else now."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
