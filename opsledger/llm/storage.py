"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.session import run_dir

_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder below the shared one and read it back.

    The result no longer depends on the plan that made it: a lost executor costs a
    reread, and repeated use doesn't repeat the work. Being Parquet, it takes less room
    than a checkpoint of rows, and later steps read only the columns they use.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _PATHS[table] = path
    return table


def stored_alone(frame: DataFrame, name: str) -> DataFrame:
    """``stored``, after which the shuffle files that led to the table are dropped, for work in many steps."""
    conf, key = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return stored(frame, name)
    finally:
        conf.set(key, before)


def remove_stored(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned in this run, once nothing needs them any more."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` is called so in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, stored with a different number for every row, and the name of the column of numbers."""
    row = unused_name(docs, "_row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row
