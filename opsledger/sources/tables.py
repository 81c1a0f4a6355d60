"""Read the landed Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERIES_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("datasource_id", T.LongType()),
    T.StructField("instance_id", T.LongType()),
    T.StructField("range_start", T.LongType()),
    T.StructField("range_end", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.StructType([
        T.StructField("datapoints", T.ArrayType(T.StringType())),
        T.StructField("time", T.ArrayType(T.LongType())),
        T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
    ])),
    T.StructField("next_page_params", T.StringType()),
])


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, with an explicit schema
    when one is given (a file whose columns differ then fails instead of drifting)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
