"""Warehouse table operators on Parquet: typed table creation, validated loads and keyed upserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.functions.text import INDEXED_LENGTH, null_if_empty

LOAD_COLUMN = "DataTimeStamp"
MAX_LENGTH = "max_length"
ROLE = "role"


# --------------------------------------------------------------------------- schema


def role_schema(schema: T.StructType, keys: Sequence[str], indexed: Sequence[str] = (),
                date_keys: Sequence[str] = ()) -> T.StructType:
    """The table layout for a data schema: key and indexed string columns get a 190
    character limit in their field metadata; keys are not nullable; keys listed in
    ``date_keys`` become dates."""
    fields = []
    for f in schema.fields:
        role = "key" if f.name in keys else "indexed" if f.name in indexed else "plain"
        dtype = T.DateType() if f.name in date_keys else f.dataType
        meta = dict(f.metadata or {})
        meta[ROLE] = role
        if role != "plain" and isinstance(dtype, T.StringType):
            meta[MAX_LENGTH] = INDEXED_LENGTH
        fields.append(T.StructField(f.name, dtype, role != "key", meta))
    return T.StructType(fields)


def with_load_column(schema: T.StructType, name: str = LOAD_COLUMN) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, T.TimestampNTZType(), True, {ROLE: "plain"})])


def describe_layout(schema: T.StructType) -> list[tuple[str, str, int | None, str, bool]]:
    """``(column, type, max length, role, nullable)`` per column of a table schema."""
    out = []
    for f in schema.fields:
        meta = f.metadata or {}
        out.append((f.name, f.dataType.simpleString().upper(), meta.get(MAX_LENGTH),
                    meta.get(ROLE, "plain"), f.nullable))
    return out


def create_table(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Create an empty table with ``schema`` (field metadata kept); an existing one is left alone."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def create_keyed_table(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                       indexed: Sequence[str] = (), date_keys: Sequence[str] = (),
                       load_column: str = LOAD_COLUMN) -> T.StructType:
    """Create (if absent) an empty table laid out for ``df``: typed by role, with the
    limits in field metadata and a load-time column; returns the layout. Rows are then
    checked with ``reject_invalid_rows`` before each write."""
    layout = with_load_column(role_schema(df.schema, keys, indexed, date_keys), load_column)
    create_table(spark, layout, path)
    return layout


def reject_invalid_rows(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejected)`` by the limits stored in ``schema``: a value
    longer than its column's ``max_length`` or a NULL key is rejected with a reason."""
    checks: list[tuple[Column, str]] = []
    for f in schema.fields:
        if f.name not in df.columns:
            continue
        meta = f.metadata or {}
        col = F.col(f"`{f.name}`")
        if meta.get(ROLE) == "key":
            checks.append((col.isNull() | (col.cast("string") == ""), "null_key"))
        if meta.get(MAX_LENGTH) is not None:
            checks.append((F.length(col) > meta[MAX_LENGTH], "too_long"))
    reason: Column = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    tagged = df.withColumn("_reason", reason)
    return (tagged.filter(F.col("_reason").isNull()).drop("_reason"),
            tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))


def convert_columns(df: DataFrame, converters: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Convert text columns one by one, so that a bad value costs its own row and no other.

    Each converter turns text without surrounding spaces into a value, or NULL when it can't. Blank
    text is NULL and no fault. ``bad_fields`` names the failing columns in ascending order (empty:
    none), ``accepted`` says that there are none, and ``original`` keeps the texts as they came.
    """
    def failed(c: str) -> Column:
        return (F.trim(c) != "") & converters[c](F.trim(c)).isNull()

    bad = F.array_compact(F.array(*(F.when(failed(c), F.lit(c)) for c in sorted(converters))))
    return df.select(*(converters[c](F.trim(c)).alias(c) if c in converters else F.col(f"`{c}`") for c in df.columns),
                     bad.alias("bad_fields"), (F.size(bad) == 0).alias("accepted"), F.struct(*converters).alias("original"))


# --------------------------------------------------------------------------- row loads


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order``; a hash aggregation, not a sort."""
    order = list(order)
    others = [c for c in df.columns if c not in keys and c not in order]
    pick = (F.max if last else F.min)(F.struct(*order, *others)).alias("_w")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_w.`{c}`").alias(c) for c in order + others]) \
        .select(*df.columns)


def reject_duplicate_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
                          order: Sequence[str]) -> DataFrame:
    """Tag each batch row ``accepted`` or ``duplicate_key``: a key already in ``existing``
    is rejected, and within the batch the first row by ``order`` wins.

    The first row per key is found with a grouped min (partial aggregation copes
    with a key repeated very often) and joined back, instead of a window per key.
    """
    first = batch.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    known = existing.select(*keys).distinct().withColumn("_known", F.lit(True))
    tagged = batch.join(first, list(keys), "left").join(known, list(keys), "left")
    accepted = F.col("_known").isNull() & (F.struct(*order) == F.col("_first"))
    return tagged.withColumn("outcome", F.when(accepted, "accepted").otherwise("duplicate_key")) \
        .drop("_first", "_known")


def update_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str],
                  loaded_at: Column, load_column: str) -> DataFrame:
    """Overwrite every supplied column of matching target rows, NULLs included, and
    restamp them; the last update per key wins; updates without a target row do nothing."""
    last = first_per_key(updates, keys, order, last=True)
    cols = [c for c in target.columns if c not in keys and c != load_column]
    supplied = [c for c in cols if c in last.columns]
    u = last.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in supplied]).withColumn("_hit", F.lit(True))
    joined = target.join(u, list(keys), "left")
    hit = F.col("_hit").isNotNull()
    out = [F.col(k) for k in keys]
    for c in cols:
        out.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in supplied else F.col(c))
    out.append(F.when(hit, loaded_at).otherwise(F.col(load_column)).alias(load_column))
    return joined.select(*out).select(*target.columns)


def append_rows(df: DataFrame, path: str, loaded_at: Column | None = None,
                load_column: str = LOAD_COLUMN) -> None:
    """Append rows with empty strings as NULL and one load time for the whole batch.

    A Spark write commits its files at job commit, so all rows land or none do.
    """
    out = df.select(*[null_if_empty(F.col(f"`{f.name}`")).alias(f.name)
                      if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                      for f in df.schema.fields])
    if loaded_at is not None:
        out = out.withColumn(load_column, loaded_at)
    out.write.mode("append").parquet(path)


def load_records(df: DataFrame, path: str, mapping: dict[str, str]) -> DataFrame:
    """Map record fields to fixed columns (``{column: field path}``) and append them in
    one commit; returns the mapped rows."""
    mapped = df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
    mapped.write.mode("append").parquet(path)
    return mapped


def insert_select(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Append a result to an integration table (a rerun appends again), or replace it."""
    df.write.mode("overwrite" if overwrite else "append").parquet(path)


def load_error_summary(outcomes: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rejected rows by reason: how many, and the smallest key among them."""
    return (outcomes.filter(F.col("outcome") != "accepted")
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("rejected"), F.min(key).alias("first_key"))
            .select(F.lit(table_name).alias("table_name"), F.col("outcome").alias("reason"),
                    "rejected", "first_key"))


# --------------------------------------------------------------------------- keyed table


class UpsertTable:
    """Rows by key in plain Parquet, kept current by rewriting only the partitions a batch touches.

    Rows lie in partitions by a hash of their key, so a key never moves; ``partition_by`` names
    a column to use instead, which must follow from the key. An upsert reads the partitions of
    its batch, takes one row per key and writes them back by dynamic partition overwrite.
    ``order`` names the columns that rank versions of a key: the largest wins, ties keep the
    stored row, so replayed and late batches change nothing. Without it the incoming row wins.
    Any reader of Parquet can use the folder. One writer at a time is assumed.

    Files are sorted by key, and key and indexed columns get Parquet bloom filters, so lookups
    by them skip most files. A ``ranged`` table, which needs an ``order``, brings versions of a key
    together by ranges of partition and key, which are written as they are: one shuffle instead
    of two, for large batches in which keys hardly repeat. ``_layout``, which readers of the folder pass over, holds no rows,
    only the current columns with their limits and roles; an empty table has that alone.
    """

    BUCKET = "bucket"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] | None = None,
                 partition_by: str | None = None, buckets: int = 16, ranged: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order) if order else None
        self.partition_by = partition_by
        self.buckets = buckets
        self.ranged = ranged
        self._layout = f"{self.path}/_layout"

    def exists(self) -> bool:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._layout)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(where)

    def schema(self) -> T.StructType:
        """The table's columns with their metadata."""
        return self.spark.read.parquet(self._layout).schema

    def read(self) -> DataFrame:
        """All rows, in the columns' stored order."""
        return self._partitioned().select(*(F.col(f"`{f.name}`") for f in self.schema()))

    def _partitioned(self) -> DataFrame:
        stored = self.schema()
        return self.spark.read.schema(stored if self.partition_by else stored.add(self.BUCKET, T.IntegerType())).parquet(self.path)

    def upsert(self, batch: DataFrame, schema: T.StructType | None = None,
               merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Merge a batch by key, or by ``merge(current, batch)``, and create the table if absent.

        ``schema`` gives the columns' metadata. Columns that the batch adds are NULL in stored
        rows, columns that it lacks are NULL in its own.
        """
        target = self._remember_layout(schema or batch.schema)
        part = self.partition_by or self.BUCKET
        # The list of partitions and the merge both need the batch: compute it once.
        rows = self._placed(_fitted(batch, target)).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        if touched:
            current = self._partitioned().where(F.col(part).isin(touched)).select(*rows.columns)
            placed = self.ranged and not merge
            merged = merge(current, rows) if merge else merge_by_key(current, rows, list(dict.fromkeys([part, *self.keys])), self.order, placed)
            self._write(self._placed(_fitted(merged, target)), target, "dynamic", placed)
        rows.unpersist()

    def overwrite(self, rows: DataFrame, schema: T.StructType | None = None) -> None:
        """Replace the whole table by ``rows``, one per key."""
        target = schema or rows.schema
        self._write(self._placed(_fitted(rows, target)), target, "static")
        self.spark.createDataFrame([], target).write.mode("overwrite").parquet(self._layout)

    def _placed(self, rows: DataFrame) -> DataFrame:
        if self.partition_by:
            return rows
        return rows.withColumn(self.BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame, target: T.StructType, mode: str, placed: bool = False) -> None:
        part = self.partition_by or self.BUCKET
        # Rebalanced, so that a large partition gets several files and a small one a single file.
        writer = ((rows if placed else rows.hint("rebalance", part)).sortWithinPartitions(part, *self.keys).write.mode("overwrite")
                  .option("partitionOverwriteMode", mode).partitionBy(part))
        for f in target.fields:
            if (f.metadata or {}).get(ROLE) in ("key", "indexed"):
                writer = writer.option(f"parquet.bloom.filter.enabled#{f.name}", "true")
        writer.parquet(self.path)

    def _remember_layout(self, incoming: T.StructType) -> T.StructType:
        """Stored columns and new ones of ``incoming``, written down if that changes them."""
        stored = self.schema().fields if self.exists() else []
        names = {f.name for f in stored}
        target = T.StructType([*stored, *(f for f in incoming.fields if f.name not in names)])
        if len(target) > len(stored):
            self.spark.createDataFrame([], target).write.mode("overwrite").parquet(self._layout)
        return target


def _fitted(rows: DataFrame, target: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``target``, NULL where they have none."""
    def column(f: T.StructField) -> Column:
        if f.name not in rows.columns:
            return F.lit(None).cast(f.dataType)
        same = rows.schema[f.name].dataType.simpleString() == f.dataType.simpleString()  # but for whether elements may be NULL
        return F.col(f"`{f.name}`") if same else F.col(f"`{f.name}`").cast(f.dataType)
    return rows.select(*[column(f).alias(f.name, metadata=f.metadata) for f in target.fields])


def merge_by_key(current: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None, ranged: bool = False) -> DataFrame:
    """Rows of ``current`` and ``batch`` combined to one row per key, with ``order`` also in ranges of the key if ``ranged``.

    With ``order``: the row with the largest order wins, the stored row on ties.
    Without: batch rows replace stored rows; should a batch repeat a key, the row
    with the largest values (compared column by column) wins, so reruns agree.
    """
    cols = current.columns
    if order:
        others = [c for c in cols if c not in keys and c not in order]
        tagged = current.withColumn("_src", F.lit(1)).unionByName(batch.withColumn("_src", F.lit(0)))
        if ranged:
            tagged = tagged.repartitionByRange(*keys)
        best = F.max(F.struct(*order, "_src", *others)).alias("_w")
        return tagged.groupBy(*keys).agg(best).select(
            *keys, *[F.col(f"_w.`{c}`").alias(c) for c in [*order, *others]]).select(*cols)
    deduped = first_per_key(batch, keys, [c for c in cols if c not in keys], last=True)
    kept = current.join(deduped.select(*keys), list(keys), "left_anti")
    return kept.unionByName(deduped).select(*cols)


def fixed_time(at: dt.datetime) -> Column:
    """A load time given as a UTC instant, as a TIMESTAMP literal."""
    return F.lit(at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at).cast("timestamp")
