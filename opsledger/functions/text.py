"""Text cleaning and default values (Column -> Column, all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column widths of the warehouse tables: indexed and key columns, and long text.
INDEXED_LENGTH = 190
LONG_TEXT_LENGTH = 3000

NOT_AVAILABLE = "Not Available"
FAR_FUTURE = "9999-01-01"


def truncate_text(col: Column, long_text: bool = False) -> Column:
    """First 190 characters, or 3000 for long-text fields; NULL stays NULL."""
    return F.substring(col, 1, LONG_TEXT_LENGTH if long_text else INDEXED_LENGTH)


def strip_non_ascii(col: Column) -> Column:
    """Delete every character outside U+0020..U+007F, tabs and newlines included."""
    return F.regexp_replace(col, r"[^\x20-\x7F]", "")


def clean_text(col: Column, limit: int = INDEXED_LENGTH) -> Column:
    """Cut to ``limit`` characters, then drop non-ASCII characters (in that order)."""
    return strip_non_ascii(F.substring(col, 1, limit))


def null_if_blank(col: Column) -> Column:
    """NULL for an empty or all-space string, as a trailing-space-blind comparison does."""
    return F.when(F.rtrim(col) != "", col)


def null_if_empty(col: Column) -> Column:
    """NULL for the empty string only; whitespace stays."""
    return F.nullif(col, F.lit(""))


def parse_boolean(col: Column) -> Column:
    """``true`` or ``false`` in any case as a boolean; any other text gives NULL."""
    return F.when(F.lower(col) == "true", True).when(F.lower(col) == "false", False)


def parse_decimal(col: Column) -> Column:
    """A plain decimal number (sign, digits, perhaps a point and more digits); any other text gives NULL."""
    return F.when(col.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), col.try_cast("double"))


def fill_default(col: Column, default: str = NOT_AVAILABLE, blank_is_null: bool = False) -> Column:
    """Replace NULL (and, optionally, blank text) by a default."""
    return F.coalesce(null_if_blank(col) if blank_is_null else col, F.lit(default))


def blanks_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Empty strings and NaN become NULL in the given (default: all) columns.

    Whitespace-only text is kept. One projection, so it stays in one codegen stage.
    """
    wanted = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if wanted is None or field.name in wanted:
            if isinstance(field.dataType, T.StringType):
                c = null_if_empty(c)
            elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(*out)
