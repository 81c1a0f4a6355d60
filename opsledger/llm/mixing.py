"""Mix sources to target weights by systematic sampling.

Each source gets a target size. A document's expected number of copies is its source's
target over the source's size. Within a source the expected copies are summed up from
document to document, one random offset is added, and a document is emitted once for
every whole number that the running sum crosses. No document deviates by a whole copy
from what is expected of it. Documents are taken in order of size, so that the words
taken from a source miss its target by about one long document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.llm.storage import numbered, stored, unused_name
from opsledger.llm.text import WORD
from opsledger.sources.tables import read_table

SHARE = 1.5
MOST_COPIES = 2.0
WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of sources and their sizes.

    Sources in code-point order, NULL last, have the weights in turn and divide ``share``
    times the total size by weight. A target stops at ``most_copies`` times its source's
    size and the excess goes to the others by weight. With caps ordered by cap over
    weight, the capped sources come first, and all others get the same size for each unit
    of weight. Works on one row per source, whose order needs a single task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", most_copies * F.col("source_size"))
    ratio = F.col("cap") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").isNull(), "source")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = caps.withColumn("level", (share * F.sum("source_size").over(every) - capped) / others)
    # The first source that stays below its cap has the level of all that follow.
    level = F.min_by("level", F.when(F.col("level") <= ratio, ratio)).over(every)
    return levels.withColumn("common", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """One row per row of ``docs``: key, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words, 0 for a NULL text. A source without words has target 0
    and no copies. The same rows, keys and ``seed`` give the same copies.

    The running sum is exact over all rows of a source, but no task sees a whole one: rows
    are dealt out by ranges, counted within them, and start from the counts before them.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"))
    ranged = stored(rows.repartitionByRange("source", "size", "key").withColumn("range", F.spark_partition_id()), "ranges")
    parts = ranged.groupBy("source", "range").agg(F.count("*").alias("rows"), F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most_copies)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("of"), F.col("range").alias("in"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    place = F.row_number().over(Window.partitionBy("range", "source").orderBy("size", "key"))
    placed = ranged.withColumn("place", place).join(starts, (F.col("range") == F.col("in")) & F.col("source").eqNullSafe(F.col("of")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    last = F.col("before") + F.col("place")
    copies = F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: rows left out or repeated by their number of copies."""
    rows, row = numbered(docs)
    times = unused_name(rows, "copies")
    copies = stored(mix_sources(rows, row, **settings).where("copies > 0").select(row, F.col("copies").alias(times)), "mix")
    # About as many rows as documents, so always a merge join: the same plan at every size.
    taken = rows.join(copies.hint("merge"), row).withColumn(row, F.explode(F.sequence(F.lit(1), F.col(times))))
    return taken.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document, repeats counted."""
    taken = mix_sources(read_table(spark, root, "documents"))
    return taken.withColumn("taken", F.col("copies") * F.col("size")).drop("copies")
