"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.storage import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node ``u`` on the smallest node among them and ``u``."""
    if larger_only:
        seen = links.union(links.select("v", "u"))
    else:
        seen = links
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = seen.join(least, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches (``component``), for all linked nodes.

    ``links`` has two integer columns, in any order and direction, repeats allowed; rows
    with a NULL end are ignored, and nodes without a link to another don't appear.
    Alternates between hanging larger neighbours and smaller neighbours on a node's
    smallest one, until every component is a star. The number of passes grows with the
    logarithm of the longest chain, and each pass takes two grouped minima, so a node
    with very many links is summed up before it is shuffled.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
    links, before = stored(links.distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = now
        links = stored(_stars(_stars(links, True), False), "links")
