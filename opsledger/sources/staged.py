"""Staged JSON batches: numbered files written per page, read back as one table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ROWS = 20000


def write_staged_batches(df: DataFrame, path: str, batch_rows: int = BATCH_ROWS) -> None:
    """Stage flat records as JSON Lines, keys sorted, NULL fields kept, at most
    ``batch_rows`` rows per file. Spark numbers the part files itself."""
    (df.select(*sorted(df.columns)).write.mode("overwrite")
     .option("ignoreNullFields", "false").option("maxRecordsPerFile", batch_rows).json(path))


def batch_number(path: str) -> int | None:
    """The batch number in a staged file name (``..._<n>.json``), if any."""
    m = re.search(r"_(\d+)\.json$", path)
    return int(m.group(1)) if m else None


def read_staged_batches(spark: SparkSession, path: str, schema: T.StructType,
                        numbered: bool = True) -> DataFrame:
    """Read staged batch files - JSON arrays or JSON Lines - as one table.

    With ``numbered``, files are expected as ``<name>_<n>.json`` for ``n = 0, 1, ...``
    and a missing number raises instead of returning a shorter table. Each file is
    read whole and parsed in the task that reads it; text that isn't valid JSON raises.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    if numbered:
        numbers = sorted(n for n in (batch_number(r.file) for r in files.select("file").collect()) if n is not None)
        if numbers != list(range(len(numbers))):
            missing = sorted(set(range(max(numbers, default=-1) + 1)) - set(numbers))
            raise ValueError(f"staged batches missing: {missing[:10]}")
    text = F.trim(F.col("value"))
    as_array = F.from_json(text, T.ArrayType(schema), {"mode": "FAILFAST"})
    as_lines = F.transform(F.filter(F.split(text, r"\r?\n"), lambda line: F.trim(line) != ""),
                           lambda line: F.from_json(line, schema, {"mode": "FAILFAST"}))
    records = F.when(text.startswith("["), as_array).otherwise(as_lines)
    return files.select(F.explode(records).alias("r")).select("r.*")
