"""Run SQL against warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None,
               jdbc_url: str | None = None, jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``sql``: over the given DataFrames registered as temporary views, or, with
    ``jdbc_url``, pushed to an external database. Errors raise; nothing is swallowed."""
    if jdbc_url is not None:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("query", sql)
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
