"""Record reshaping: display-value flattening, nested flattening, version choice and paging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.text import INDEXED_LENGTH, LONG_TEXT_LENGTH, clean_text
from opsledger.functions.time import parse_display_date, utc_to_local
from opsledger.sources.records import KEY, Entity

VERSION_ORDER = ("updated_at", "fetched_at", "page_id", "position")


def select_fields(df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the requested columns (none requested means all), then drop excluded ones."""
    kept = df.select(*include) if include else df
    return kept.drop(*exclude)


def latest_version(records: DataFrame, keys: Sequence[str] = (KEY,),
                   order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the occurrence with the largest ``order`` (latest update, then
    latest fetch, then largest page and position).

    A grouped max over a struct rather than a sorted window: partial aggregation
    keeps a key updated thousands of times from piling into one task.
    """
    return _pick(records, keys, order, F.max)


def earliest_occurrence(records: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the occurrence with the smallest ``order``."""
    return _pick(records, keys, order, F.min)


def _pick(records: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys, order = list(keys), list(order)
    others = [c for c in records.columns if c not in keys and c not in order]
    best = agg(F.struct(*order, *others)).alias("_v")
    return records.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_v.`{c}`").alias(c) for c in order + others]).select(*records.columns)


def updated_since(df: DataFrame, ts: str, as_of: dt.datetime, hours: int) -> DataFrame:
    """Rows updated at or after ``as_of - hours``."""
    return df.filter(F.col(ts) >= F.lit(as_of - dt.timedelta(hours=hours)))


def open_or_updated_since(df: DataFrame, ts: str, stage: Column, open_stage: str,
                          as_of: dt.datetime, hours: int) -> DataFrame:
    """Rows in the open stage, or updated at or after ``as_of - hours``."""
    cut = F.lit(as_of - dt.timedelta(hours=hours))
    return df.filter((stage == open_stage) | (F.col(ts) >= cut))


def normalized_columns(entity: Entity, rec: str = "rec") -> list[Column]:
    """The warehouse projection of a record (one ``select``, one codegen stage).

    Every field ``f`` but the key gives ``f_value`` and ``f_display_value``, cut to 190
    characters (3000 for long-text fields) and then stripped to printable ASCII;
    local-time fields give ``f_AEST``, the UTC value as a Sydney wall clock; date fields
    give ``f_date``, the date of the local display value; the key comes last, raw and uncut.
    """
    cols = []
    for f in entity.fields:
        limit = LONG_TEXT_LENGTH if f in entity.long_text_fields else INDEXED_LENGTH
        cols.append(clean_text(F.col(rec)[f]["value"], limit).alias(f"{f}_value"))
        cols.append(clean_text(F.col(rec)[f]["display_value"], limit).alias(f"{f}_display_value"))
    for f in entity.local_time_fields:
        cols.append(utc_to_local(F.col(rec)[f]["value"]).alias(f"{f}_AEST"))
    for f in entity.date_fields:
        cols.append(parse_display_date(F.col(rec)[f]["display_value"]).alias(f"{f}_date"))
    cols.append(F.col(rec)[KEY]["value"].alias(KEY))
    return cols


def normalize_entity(records: DataFrame, entity: Entity, rec: str = "rec") -> DataFrame:
    return records.select(*normalized_columns(entity, rec))


def flatten_display_values(df: DataFrame, key: str = KEY, sep: str = ".") -> DataFrame:
    """Each ``{value, display_value}`` struct column ``f`` as ``f.value`` and
    ``f.display_value`` (names as given by ``sep``); the key becomes its raw value.
    Generated from the schema as one projection; other columns are kept."""
    cols = []
    for f in df.schema.fields:
        ref = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StructType) and {"value", "display_value"} <= set(f.dataType.names):
            if f.name == key:
                cols.append(ref["value"].alias(key))
            else:
                cols.append(ref["value"].alias(f"{f.name}{sep}value"))
                cols.append(ref["display_value"].alias(f"{f.name}{sep}display_value"))
        else:
            cols.append(ref)
    return df.select(*cols)


def select_load_columns(df: DataFrame, key: str = KEY, sep: str = ".") -> DataFrame:
    """The columns a load stores: display values, values and local times, without the
    key's own value/display pair, and the key last."""
    own = {f"{key}{sep}value", f"{key}{sep}display_value"}
    keep = [c for c in df.columns
            if c not in own and c != key
            and (c.endswith("display_value") or c.endswith(f"{sep}value") or c.endswith("_AEST"))]
    return df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{key}`"))


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested structs recursively into ``parent<sep>member`` columns; arrays and
    maps stay whole. Generated from the schema as one projection."""
    def walk(dtype: T.DataType, path: list[str]) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out.extend(walk(f.dataType, [*path, f.name]))
            return out
        ref = F.col(".".join(f"`{p}`" for p in path))
        return [ref.alias(sep.join(path))]
    return df.select(*walk(df.schema, []))


def ordered_page(df: DataFrame, order: Sequence[Column], offset: int, limit: int,
                 columns: Sequence[str]) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of a total order, with their 1-based position.

    Spark keeps only the top ``offset + limit`` rows per partition before merging, so
    the sort never holds more than one page window; the positions are then assigned
    inside that bounded window.
    """
    top = df.orderBy(*order).limit(offset + limit).offset(offset)
    packed = top.select(F.struct(*[F.struct(*order).alias("_k")], *columns).alias("_r"))
    window = packed.agg(F.array_sort(F.collect_list("_r")).alias("_rows"))
    return window.select(F.posexplode("_rows").alias("_i", "_r")).select(
        (F.col("_i") + offset + 1).cast("long").alias("position"), *[F.col(f"_r.{c}").alias(c) for c in columns])


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """``UNION`` of branches by name, duplicates removed once after the union."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct()


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate pages or batches, duplicates kept, missing columns as NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
