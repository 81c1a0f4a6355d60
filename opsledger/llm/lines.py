"""Drop lines that many documents share, such as menus, notices and footers.

Every line is known by a hash of its text. Hashes are partitioned by range and sorted, then
by document and position, so that one pass meets a line's documents one after another and
counts first occurrences, with little more than a batch in memory. A line that very many
documents share spans several ranges: each task then reports how many documents it met at its
edges, and these few counts are added up. What comes back is no text but a compressed bitmap
for each document that loses lines, saying which of them to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.storage import numbered, stored, unused_name
from opsledger.llm.text import SPACE_BYTES, small_batches
from opsledger.sources.tables import read_table

DOCUMENTS = 10
LENGTH = 1
LINE = ("high", "low", "row", "position")


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's lines begin, with the end of all, and the lines; NULL is one empty line."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = parts.offsets.to_numpy()
    return offsets - offsets[0], parts.values.slice(offsets[0], offsets[-1] - offsets[0])


def line_hashes(rows: DataFrame, row: str, text: str, length: int) -> DataFrame:
    """``high`` and ``low`` half of each line's hash, its ``row`` and its ``position`` there.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z. Those of fewer than ``length`` characters are left out.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            starts, lines = _split(batch.column(text))
            counts = np.diff(starts)
            position = np.arange(len(lines)) - np.repeat(starts[:-1], counts)
            number = np.repeat(batch.column(row).to_numpy(), counts)
            keys = pc.ascii_lower(pc.ascii_trim(lines, SPACE_BYTES.decode()))
            long = pc.greater_equal(pc.utf8_length(keys), length).to_numpy(zero_copy_only=False)
            coded = keys.filter(pa.array(long)).dictionary_encode()
            digests = b"".join(xxhash.xxh3_128_digest(x) for x in coded.dictionary.cast(pa.binary()).to_pylist())
            halves = np.frombuffer(digests, np.int64).reshape(-1, 2)[coded.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(number[long]), pa.array(position[long].astype(np.int32))], LINE)

    return rows.select(row, text).mapInArrow(of_batches, "high bigint, low bigint, row bigint, position int")


def _met_often(documents: int):
    """A pass over sorted lines that yields those of ``documents`` different rows or more.

    The first and the last line that a task meets may go on in other tasks. For these it also
    yields the number of rows met, and the occurrences if that number alone doesn't decide.
    """
    def rows_of(high=None, low=None, count=None, row=None, position=None) -> pa.RecordBatch:
        given = {"high": high, "low": low, "documents": count, "row": row, "position": position}
        size = max(len(x) for x in given.values() if x is not None)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.nulls(size, kind) if x is None else pa.array(x, kind) for x, kind in zip(given.values(), kinds)], list(given))

    def edge(lines: list[np.ndarray], count: int) -> Iterator[pa.RecordBatch]:
        high, low, row, position = lines
        yield rows_of(high[:1], low[:1], count=[count])
        if count < documents:
            yield rows_of(high, low, row=row, position=position)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lines of the latest hash, which may go on: all of them while they are undecided, then
        # one for each of the last rows, enough to see that it was met often.
        held, told, at_front = [np.zeros(0, np.int64)] * 4, 0, True
        for batch in chain(batches, [None]):
            lines = held if batch is None else [np.concatenate([x, y.to_numpy()]) for x, y in zip(held, batch.columns)]
            high, low, row, position = lines
            if not len(high):
                continue
            new_hash = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
            new_row = new_hash | np.concatenate([[True], row[1:] != row[:-1]])
            starts = np.flatnonzero(new_hash)
            counts = np.add.reduceat(new_row.astype(np.int64), starts)
            often = np.repeat(counts >= documents, np.diff(starts, append=len(high)))
            often[:told] = False
            if often.any():
                yield rows_of(row=row[often], position=position[often])
            if at_front and (len(starts) > 1 or batch is None):
                yield from edge([x[:starts[1] if len(starts) > 1 else None] for x in lines], int(counts[0]))
            if batch is None:
                if len(starts) > 1 or not at_front:
                    yield from edge([x[starts[-1]:] for x in lines], int(counts[-1]))
                return
            at_front = at_front and len(starts) == 1
            last = np.arange(starts[-1], len(high))
            if counts[-1] >= documents:
                last = last[new_row[last]][-documents:]
            held, told = [x[last] for x in lines], len(last) if counts[-1] >= documents else 0

    return of_batches


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for positions in batch.column("positions"):
            dropped = positions.values.to_numpy()
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(packed, pa.binary())], ["row", "keep"])


def keep_bitmaps(rows: DataFrame, row: str, text: str = "text", documents: int = DOCUMENTS, length: int = LENGTH) -> DataFrame:
    """``row`` and ``keep`` for each row that loses lines, ``row`` being a different number for every row.

    ``keep`` has a bit for every line up to the last one dropped, lowest bit first, packed by
    zlib; lines after it stay. ``kept_lines`` reads it.
    """
    hashes = stored(line_hashes(rows, row, text, length), "line_hashes")
    ordered = hashes.repartitionByRange("high", "low", "row").sortWithinPartitions(*LINE)
    found = stored(ordered.mapInArrow(_met_often(documents), "high bigint, low bigint, documents bigint, row bigint, position int"), "shared_lines")
    # Two lines a task at most, so this join is small however large the corpus is.
    edges = found.where("documents is not null").groupBy("high", "low").agg(F.sum("documents").alias("met")).where(F.col("met") >= documents)
    undecided = found.where("high is not null and row is not null").join(edges, ["high", "low"], "left_semi")
    dropped = found.where("high is null").select("row", "position").union(undecided.select("row", "position"))
    return dropped.groupBy("row").agg(F.collect_list("position").alias("positions")).mapInArrow(_bitmaps, "row bigint, keep binary")


def kept_lines(keep: bytes | None, lines: int) -> np.ndarray:
    """Which of a text's lines stay by its bitmap; all of them without one."""
    stay = np.ones(lines, bool)
    if keep is not None:
        known = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:lines]
        stay[:len(known)] = known
    return stay


def drop_shared_lines(docs: DataFrame, text: str = "text", documents: int = DOCUMENTS, length: int = LENGTH) -> DataFrame:
    """``docs`` without lines that occur in ``documents`` rows or more, with ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``. They are equal if they are so without ASCII white space at their ends
    and with A-Z in lower case; lines of fewer than ``length`` characters by then always stay,
    so blank ones do by default. All occurrences of a shared line go, the first one too. Other
    lines are joined by ``\\n`` as they were. Each row counts as a document, repeated rows and
    rows with a NULL key too. A NULL or empty text is one empty line and comes back empty. The
    two counts replace columns of these names; all other columns are untouched. No rows give none.
    """
    rows, row = numbered(docs.drop("n_lines", "n_dropped"))
    keep = unused_name(rows, "_keep")
    bitmaps = stored(keep_bitmaps(rows, row, text, documents, length), "keep_bitmaps")
    # Always a merge join, so that the plan and its shuffle are the same at every size.
    joined = rows.join(bitmaps.hint("merge").select(F.col("row").alias(row), F.col("keep").alias(keep)), row, "left")
    carried = [c for c in rows.columns if c != row]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            starts, lines = _split(batch.column(text))
            counts = np.diff(starts)
            stay = np.concatenate([kept_lines(x, n) for x, n in zip(batch.column(keep).to_pylist(), counts.tolist())])
            ends = np.concatenate([[0], np.cumsum(stay)])[starts]
            left = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), lines.filter(pa.array(stay)))
            made = {text: pc.binary_join(left, "\n"), "n_lines": pa.array(counts.astype(np.int64)), "n_dropped": pa.array(counts - np.diff(ends))}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in [*carried, "n_lines", "n_dropped"]], [*carried, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carried)
    return joined.select(*(F.col(f"`{c}`") for c in [*carried, keep])).mapInArrow(of_batches, f"{schema}, n_lines bigint, n_dropped bigint")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after those shared by ten documents are dropped, and a digest of what stays."""
    docs = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH whole AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS position FROM whole
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
    SELECT keyed.*, shared.key IS NOT NULL AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count_if(dropped)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
