"""Near-duplicates by SimHash, found by multi-index hashing.

A text's fingerprint has a bit set where over half of its shingles' hashes have it. Two
texts are linked if their fingerprints differ in few bits. The fingerprint is cut into
segments; if two of them differ in at most ``d`` bits over ``m`` segments, then some
segment ``i`` differs in at most ``r[i]`` bits whenever the radii add up to ``d - m + 1``.
Each fingerprint therefore looks up all values within that small Hamming ball around
each of its segments, and the full distance of what it meets is checked in the join.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.components import connected_components
from opsledger.llm.storage import numbered, stored
from opsledger.llm.text import small_batches
from opsledger.sources.tables import read_table

BITS = 64
SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII spaces only
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _AT_ONCE):
        part = words[start:start + _AT_ONCE + shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the fingerprint of ``text`` as a signed 64-bit number."""
    def of_batch(batches):
        for batch in small_batches(batches, text):
            found = np.fromiter((fingerprint(x, shingle) for x in batch.column(text).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(of_batch, f"key {docs.schema[key].dataType.simpleString()}, fingerprint bigint")


def _segments(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """First bit, width and search radius of each segment."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    spare = distance - segments + 1
    radii = [spare // segments + (i < spare % segments) for i in range(segments)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii) if r >= 0]


def _probes(value: Column, width: int, radius: int) -> Column:
    """The values within ``radius`` bits of a segment that aren't above it.

    Of two segments the larger one looks up the smaller, so each pair is met once.
    """
    flips = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    near = F.transform(F.array(*map(F.lit, flips)), lambda x: value.bitwiseXOR(x.cast("bigint")))
    return F.filter(near, lambda x: x <= value)


def close_fingerprints(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs of different values of ``fingerprint`` within ``distance`` bits, at least once each."""
    tables, lookups = [], []
    for i, (first, width, radius) in enumerate(_segments(distance, segments)):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        tables.append(F.struct(F.lit(i).alias("segment"), F.array(value).alias("values")))
        lookups.append(F.struct(F.lit(i).alias("segment"), _probes(value, width, radius).alias("values")))
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*tables)))
    table = table.select("b", "segment", F.explode("values").alias("value"))
    lookup = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*lookups)))
    lookup = lookup.select("a", "segment", F.explode("values").alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return lookup.join(table, (lookup.segment == table.segment) & (lookup.value == table.value) & near & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4, segments: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest key that
    links of at most ``distance`` differing bits lead to, the row's own included. NULL and
    blank texts have fingerprint zero and are linked like any other; texts of fewer than
    ``shingle`` words are hashed whole. Rows with a NULL key keep their place in a group
    but never name it. More ``segments`` mean fewer lookups into larger table buckets.

    Equal fingerprints are one node of the graph, so copies cost no links. Two segments at least.
    """
    prints = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "fingerprint_nodes")
    groups = connected_components(close_fingerprints(nodes.select("fingerprint"), distance, segments))
    grouped = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    least = grouped.groupBy("component").agg(F.min("least").alias("least_of_group"))
    named = grouped.join(least, "component").select("fingerprint", "least_of_group")
    named = nodes.join(named, "fingerprint", "left").select(
        F.col("fingerprint").alias("node"), F.coalesce("least_of_group", "least").alias("component_id"))
    named = stored(named, "fingerprint_groups")  # read anew, so that Spark can split a fingerprint with many rows
    return prints.join(named, prints.fingerprint == named.node).select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """``docs`` without near-duplicates: the first row of each group stays."""
    rows, row = numbered(docs)
    # Stored, so that Spark knows its size and shuffles the texts only if it can't be broadcast.
    extra = near_duplicates(rows, row, text, **settings).where(f"{row} <> component_id").select(row)
    return rows.join(stored(extra, "near_copies"), row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
