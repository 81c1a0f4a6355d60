"""Words, texts and Arrow batches, as all corpus operators see them.

A word is a run of characters other than space and ASCII tab to carriage return
(``WORD``); other Unicode spaces are part of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SPACE_BYTES = b" \t\n\x0b\x0c\r"


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` of text in each, one row at least.

    Work arrays built from a batch then stay small however long its texts are.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts one after another, and where each text's words begin.

    The first array has one more entry than there are texts; a NULL text has no words.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    offsets = parts.offsets.to_numpy()
    words = parts.values.slice(offsets[0], offsets[-1] - offsets[0])
    filled = pc.not_equal(words, pa.scalar("", words.type))
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return before[offsets - offsets[0]], words.filter(filled)


def translated(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, put through ``table``, and where each text begins.

    The second array has one more entry than there are texts; a NULL text has no bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return b"", offsets - offsets[0]
    return texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(table), offsets - offsets[0]
