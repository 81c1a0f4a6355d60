"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Rolling hashes over several n-gram lengths find every window of words that occurred
earlier in the same text. The characters of words inside such windows, counted once
however many windows cover them, are set against all word characters; the characters
of repeated lines likewise. A text that is too short, or mostly made of repeats, is
rejected. Texts are independent, so the work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.text import small_batches, split_words
from opsledger.sources.tables import read_table

# Largest share of word characters that may lie in repeats of n words, by n.
MAX_COVERAGE = {5: 0.25, 7: 0.22, 10: 0.20}
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "line_coverage": "double", "ngram_coverage": "array<double>",
}
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and those that have an earlier equal."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    several = np.zeros(len(keys), bool)
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    all_of = np.flatnonzero(several)
    _, first = np.unique(keys[all_of], return_index=True)
    return all_of, np.delete(all_of, first)


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``length`` words at one of ``starts``."""
    edges = np.bincount(starts, minlength=n + length + 1)[:n + 1].astype(np.int64)
    edges[length:] -= edges[:n + 1 - length].copy() if n + 1 > length else 0
    return np.cumsum(edges)[:n] > 0


def _windows(words: pa.Array, owner: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the start positions and keys of all windows inside one text."""
    coded = words.dictionary_encode()
    symbol = _mixed(np.arange(1, len(coded.dictionary) + 1, dtype=np.uint64))[coded.indices.to_numpy()]
    salt = _mixed(owner.astype(np.uint64) + np.uint64(1 << 40))
    rolling = np.zeros(len(words), np.uint64)
    for n in range(1, max(lengths) + 1):
        if n > len(words):
            return
        rolling = rolling[:len(words) - n + 1] * _BASE + symbol[n - 1:]
        if n in lengths:
            starts = np.flatnonzero(owner[:len(rolling)] == owner[n - 1:])
            yield n, starts, _mixed(rolling[starts]) ^ salt[starts]


def _line_repeats(text: bytes) -> tuple[int, float]:
    """Repeated lines, and the share of the characters of all lines that they hold."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    once = set(lines)
    if len(once) == len(lines):
        return 0, 0.0
    total = sum(map(len, lines))
    return len(lines) - len(once), (total - sum(map(len, once))) / total


def measure(texts: pa.Array, lengths: list[int]) -> dict[str, pa.Array]:
    """The columns of ``MEASURES`` for each text; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "")
    offsets, words = split_words(texts)
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), counts)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=len(texts)).astype(np.int64)

    word_chars = by_text(chars)
    repeat_words = np.zeros(len(texts), np.int64)
    coverage = np.zeros((len(lengths), len(texts)))
    for n, starts, keys in _windows(words, owner, sorted({3, *lengths})):
        every, later = _repeats(keys)
        if n == 3:
            repeat_words = by_text(_covered(starts[every], n, len(words)))
        if n in lengths:
            inside = by_text(chars * _covered(starts[later], n, len(words)))
            coverage[lengths.index(n)] = inside / np.maximum(word_chars, 1)
    raw = [x.encode() for x in texts.to_pylist()]
    lines = [_line_repeats(x) for x in raw]
    return {
        "n_words": pa.array(counts, pa.int64()),
        "word_chars": pa.array(word_chars),
        "n_symbols": pa.array([len(x) - len(x.translate(None, SYMBOLS)) for x in raw], pa.int64()),
        "n_dup_lines": pa.array([x[0] for x in lines], pa.int64()),
        "n_repeat_words": pa.array(repeat_words),
        "line_coverage": pa.array([x[1] for x in lines], pa.float64()),
        "ngram_coverage": pa.array(list(coverage.T), pa.list_(pa.float64())),
    }


def repetition_rules(docs: DataFrame, text: str = "text", max_coverage: dict[int, float] | None = None,
                     max_line_coverage: float = MAX_LINE_COVERAGE, min_words: int = MIN_WORDS,
                     max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Every row with its repetition measures, ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` percent of
    the words lie in three-word windows found twice or more. ``kept``: not failed, and no
    coverage above its limit. NULL and blank texts have no words and so fail; an empty
    table gives an empty one. Columns of ``docs`` named like a result are replaced.
    """
    limits = MAX_COVERAGE if max_coverage is None else max_coverage
    lengths = sorted(limits)
    carried = [c for c in docs.columns if c not in (*MEASURES, "base_failed", "kept") or c == text]
    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried]
    added = {k: v for k, v in MEASURES.items() if k != text}

    def rate(batches):
        for batch in small_batches(batches, text):
            found = measure(batch.column(text), lengths)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(found[k] for k in added)], [*carried, *added])

    rated = docs.select(*(F.col(f"`{c}`") for c in carried)).mapInArrow(rate, ", ".join([*fields, *(f"{k} {v}" for k, v in added.items())]))
    over = [F.col("ngram_coverage")[i] > limits[n] for i, n in enumerate(lengths)]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    bad = F.col("line_coverage") > max_line_coverage
    for x in over:
        bad = bad | x
    return rated.withColumn("base_failed", failed).withColumn("kept", ~(failed | bad))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repetition_rules(docs).drop("text")
