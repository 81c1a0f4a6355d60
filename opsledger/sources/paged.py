"""Paged API sources, read in parallel on executors.

The HTTP client, authentication and rate limiting stay with the caller, who passes
a ``fetch`` function; these sources only decide which pages each task reads and
how the pages become rows. A failed page raises, so Spark's bounded task retries
apply and a job never ends with a silently shorter table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# fetch(offset, limit) -> list of records (tuples in schema order, or dicts by name); an empty
# list or None ends the table (the API's "not found" for offsets past the end).
PageFetch = Callable[[int, int], list | None]
# fetch(instance row, start, end, params) -> {"data": {...}, "nextPageParams": str | None}
SeriesFetch = Callable[[dict, int, int, str | None], dict]


def read_paged(spark: SparkSession, fetch: PageFetch, schema: T.StructType | str, page_size: int,
               partitions: int = 8, name: str = "paged_api") -> DataFrame:
    """A whole API table read by offset and limit.

    Task ``i`` of ``partitions`` reads pages ``i, i + partitions, ...`` until it meets
    an empty page, so the partition count also caps the number of concurrent
    requests. Rows are not reordered; ordering, when the API's is unreliable, is the
    caller's explicit ``orderBy``.
    """
    names = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).names

    class PagedReader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return [InputPartition(i) for i in range(partitions)]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            page = partition.value
            while True:
                records = fetch(page * page_size, page_size)
                if not records:
                    return
                for record in records:
                    yield tuple(map(record.get, names)) if isinstance(record, dict) else tuple(record)
                page += partitions

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> T.StructType | str:
            return schema

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return PagedReader()

    spark.dataSource.register(PagedSource)
    return spark.read.format(name).load()


FETCHED_PAGE = "page_no int, fetched_at timestamp, data struct<datapoints: array<string>, time: array<bigint>, values: array<array<string>>>, next_page_params string"


def read_series_pages(instances: DataFrame, fetch: SeriesFetch, start: int, end: int) -> DataFrame:
    """All series pages of ``[start, end]`` (epoch seconds) for every row of ``instances``.

    ``instances`` has ``device_id``, ``datasource_id`` and ``instance_id``; ``fetch`` gets the
    whole row and may use further columns. Each task follows the chains of its instances, page
    by page, and holds one page at a time. A page that can't be fetched raises, which fails the
    job once Spark has retried the task. Returns the columns of landed series pages: ids follow
    from the instance, the range, the page and its fetch time.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for instance in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = {k: instance[k] for k in keys}
                params, page_no = None, 0
                while params is not None or not page_no:
                    page = fetch(instance, start, end, params)
                    params = page.get("nextPageParams") or None
                    data = {k: (page.get("data") or {}).get(k) or [] for k in ("datapoints", "time", "values")}
                    yield pa.RecordBatch.from_pylist([{
                        **ids, "page_no": page_no, "fetched_at": dt.datetime.now(dt.timezone.utc), "data": data, "next_page_params": params}], arrow)
                    page_no += 1

    keys = ["device_id", "datasource_id", "instance_id"]
    schema = T.StructType.fromDDL(", ".join([*(f"{k} bigint" for k in keys), FETCHED_PAGE]))
    # Waiting for the service is the slow part, so instances are spread over all tasks.
    found = instances.repartition("instance_id").mapInArrow(pages, schema)
    chain = [F.lit(start), F.lit(end), F.col("instance_id")]
    return found.select(
        F.xxhash64(*chain, "page_no", "fetched_at").alias("page_id"), F.xxhash64(*chain).alias("request_id"), *keys,
        F.lit(start).cast("bigint").alias("range_start"), F.lit(end).cast("bigint").alias("range_end"),
        "page_no", "fetched_at", "data", "next_page_params")


def record_json(record: dict) -> str:
    """A record as compact JSON text, for fetch functions that return parsed bodies."""
    return json.dumps(record, separators=(",", ":"))
