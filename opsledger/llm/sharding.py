"""Place documents on shards by a permutation-filled lookup table.

Every shard orders all slots of a table of prime size by a permutation of its own. The
shards take turns claiming the first slot in their order that is still free, until the
table is full; their shares then differ by one slot at most. A document's key is hashed to
a slot, which names its shard. When a shard is added or removed, few slots change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.sources.tables import read_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards``. ``slots`` must be prime."""
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need different names, one at least and no more than slots")
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % slots
            table[start[shard]] = shard
            free -= 1
            if not free:
                return table


def place_on_shards(docs: DataFrame, shards: Sequence[str] = SHARDS, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, the name of the shard that the key falls to.

    Equal keys share a shard, NULL keys too. Columns of ``docs`` with these two names are
    replaced. The table that is broadcast has ``slots`` rows, however large ``docs`` is, so
    rows are placed where they are read, without a shuffle.
    """
    schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("shard", T.StringType())])
    table = docs.sparkSession.createDataFrame([(i, shards[x]) for i, x in enumerate(lookup_table(shards, slots))], schema)
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("slot", "shard")]
    return docs.select(*kept, slot.alias("slot")).join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own below ``path``, which must not exist yet.

    A task writes the rows it has for a shard to one file, so a large shard is never
    gathered in one place.
    """
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the shard it is placed on."""
    return place_on_shards(read_table(spark, root, "documents"))
