"""Exact duplicates by radix partitioning, most significant bytes first.

All texts start in one group. Each pass splits every open group by the next bytes of its
texts. A group of one text is done, and so is a group whose texts have ended: all of
their bytes were equal, so no digest is compared. The other groups go on with the bytes
that follow, in steps that grow, so the number of passes grows with the logarithm of the
longest text. A pass counts groups before it shuffles them, and gives rows their group by
a join that Spark can split; a text with very many copies so never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.storage import numbered, stored
from opsledger.llm.text import SPACE
from opsledger.sources.tables import read_table

FIRST_BYTES = 32
GROWTH = 16


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are once all ASCII white space is deleted; NULL counts as
    empty, and empty texts are equal. Of a group the row with the longest original text
    stays, then the one with the smallest key (NULL last), then the earliest of repeated
    rows. ``text_sha256`` is that of the compared text; it plays no part in comparing.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.regexp_replace(whole, SPACE, "")
    rows = docs.select(
        F.col(key).alias("key"), F.length(whole).alias("length"), F.monotonically_increasing_id().alias("row"),
        F.sha2(bare.cast("binary"), 256).alias("text_sha256"), F.lit(0).cast("bigint").alias("group"),
        bare.cast("binary").alias("rest"))
    width, done = FIRST_BYTES, []
    while True:
        rows = stored(_split(rows, width), "radix")
        done.append(rows.where("ended").drop("rest", "ended").withColumn("pass", F.lit(len(done))))
        rows = rows.where("not ended").drop("ended", "size")
        if rows.isEmpty():
            break
        width *= GROWTH
    ended = done[0]
    for more in done[1:]:
        ended = ended.union(more)
    several = ended.where("size > 1")
    order = F.struct(-F.col("length"), F.col("key").isNull(), F.col("key"), F.col("row"))
    best = stored(several.groupBy("pass", "group").agg(F.min(order).alias("best")), "best")
    chosen = several.join(best, ["pass", "group"]).select(
        "key", F.col("best.key").alias("keep_id"), "size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
    alone = ended.where("size = 1").select("key", F.col("key").alias("keep_id"), "size", F.lit(True).alias("kept"), "text_sha256")
    return alone.union(chosen).toDF(key, "keep_id", "group_size", "kept", "text_sha256")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split each group by the next ``width`` bytes of ``rest``; ``size`` counts the new group."""
    rows = rows.withColumn("piece", F.substring("rest", 1, width))
    groups = rows.groupBy("group", "piece").agg(F.count("*").alias("size"), F.min("row").alias("next"))
    # Spark splits a hot key only between two shuffles, and the counts are dealt by their
    # own columns already; a key written anew makes it shuffle them for the join as well.
    groups = groups.select((-F.col("group")).alias("of"), F.col("piece").alias("bytes"), "size", "next")
    ended = (F.col("size") == 1) | (F.length("piece") < width)
    return rows.join(groups, (-F.col("group") == F.col("of")) & (F.col("piece") == F.col("bytes"))).select(
        "key", "length", "row", "text_sha256", F.col("next").alias("group"),
        F.when(~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"), "size", ended.alias("ended"))


def one_of_each_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without exact duplicates."""
    rows, row = numbered(docs)
    # Stored, so that Spark knows its size and shuffles the texts only if it can't be broadcast.
    extra = stored(exact_duplicates(rows, row, text).where("not kept").select(row), "copies")
    return rows.join(extra, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The row that stays for every document, and the size of its group of equal texts."""
    return exact_duplicates(read_table(spark, root, "documents"))
