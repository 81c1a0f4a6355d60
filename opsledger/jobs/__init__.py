"""Runnable jobs: ``job(spark, root) -> DataFrame`` over ``<root>/<table>.parquet``.

``monitoring``, ``tickets``, ``erp`` and ``streams`` hold the jobs and their settings
(report customer and month, sync time, load times); ``*_sql`` modules hold DuckDB
statements that state what each job returns, used to check the jobs.
"""
