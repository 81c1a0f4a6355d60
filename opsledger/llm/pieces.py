"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Symbols start as characters. An agenda holds all adjacent pairs that form a piece; the
pair with the best score, leftmost first, is merged, and the pairs it makes with its
neighbours join the agenda, until none is left. Characters outside the vocabulary become
byte pieces. No piece reaches across a word's start, a line end or from letters to other
characters, so texts are cut there and each distinct unit goes through the agenda once
while it is remembered. In every Arrow batch, the units met for the first time are encoded
by the sentencepiece library as well, and any difference stops the job.
"""

from __future__ import annotations

import os
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.text import small_batches
from opsledger.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BLANK = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in pieces
# Letters and digits, or signs, after their blanks. Vocabularies join a raised two to a full stop, so it is a sign.
UNITS = re.compile(rf"{BLANK}*[^\W_²]+|{BLANK}*(?:[^\w{BLANK}\n]|[_²])+|{BLANK}+|\n")
REMEMBERED = 150_000  # units, each twice at most; about 200 bytes each
BATCH_BYTES = 1 << 20


class PieceVocabulary:
    """A merge-type vocabulary with byte fallback and untouched text, from a model file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        own = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {pieces[i]: i for i in own}
        scores = {pieces[i]: -self.library.get_score(i) for i in own if len(pieces[i]) > 1}
        rank_of = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.ranks = {piece: rank_of[score] for piece, score in scores.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        if any(len(UNITS.findall(p)) > 1 for p in self.ids) or not all(map(self.library.is_byte, self.bytes)):
            raise ValueError("this vocabulary has pieces across words or lines, or no byte pieces")
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, unit: str) -> bytes:
        """Ids of a unit by the agenda of adjacent pairs, as packed 4-byte numbers; spaces are ``BLANK`` already."""
        n, base, rank_of = len(unit), len(unit) + 1, self.ranks.get
        size = [1] * n  # of the symbol that starts at each place, 0 within a symbol
        before = list(range(-1, n - 1))
        # A pair is its rank, place and length in one number, so the smallest is the next to merge.
        agenda = [(rank * base + i) * base + 2 for i in range(n - 1) if (rank := rank_of(unit[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            pair, length = divmod(heappop(agenda), base)
            left = pair % base
            right = left + size[left]
            # If a symbol of the pair was merged since, the two there now have another length.
            if right == left or right == n or right + size[right] != left + length:
                continue
            size[left], size[right] = length, 0
            behind, ahead = left + length, before[left]
            if behind < n:
                before[behind] = left
                if (rank := rank_of(unit[left:behind + size[behind]])) is not None:
                    heappush(agenda, (rank * base + left) * base + behind + size[behind] - left)
            if ahead >= 0 and (rank := rank_of(unit[ahead:behind])) is not None:
                heappush(agenda, (rank * base + ahead) * base + behind - ahead)
        ids: list[int] = []
        for start, length in enumerate(size):
            if length:
                known = self.ids.get(unit[start:start + length])
                ids.extend([known] if known is not None else [self.bytes[b] for b in unit[start].encode()])
        return array("i", ids).tobytes()

    def _learn(self, units: set[str]) -> None:
        """Have the ids of all ``units`` in ``seen``; those not met lately may be forgotten."""
        if len(self.seen) > REMEMBERED:
            self.seen, self.older = {}, self.seen
        missing = units.difference(self.seen)
        known = missing.intersection(self.older)
        self.seen.update((unit, self.older[unit]) for unit in known)
        new = list(missing - known)
        self.seen.update(zip(new, map(self.merge, new)))
        # The library puts a blank before each text; a line end keeps it apart from the unit.
        lead = len(self.library.encode("\n"))
        for unit, ids in zip(new, self.library.encode(["\n" + unit for unit in new], num_threads=1)):
            if array("i", ids[lead:]).tobytes() != self.seen[unit]:
                raise ValueError(f"the library encodes {unit!r} as {ids[lead:]}, not {list(array('i', self.seen[unit]))}")

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text and the end id. A text that isn't empty begins with a blank."""
        cut = [UNITS.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(cut)))
        end = array("i", [self.end]).tobytes()
        ids = [b"".join([*map(self.seen.__getitem__, units), end]) for units in cut]
        starts = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that the library makes of ids."""
        starts, values = ids.offsets.to_pylist(), ids.values.to_numpy()
        return [self.library.decode(values[a:b].tolist()) for a, b in zip(starts, starts[1:])]


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", decoded: bool = True) -> DataFrame:
    """``docs`` with ``ids`` (an end id last) and ``decoded``, the text that the ids stand for.

    NULL and empty texts have the end id alone and decode to an empty text. Columns of
    ``docs`` with these two names are replaced. Repeated rows are encoded one by one, and
    a table without rows gives none. Without ``decoded`` that column is left out.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    carried = [c for c in docs.columns if c not in ("ids", "decoded") or c == text]
    added = [c for c in (("ids", "decoded") if decoded else ("ids",)) if c != text]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried), *(f"{c} {'array<int>' if c == 'ids' else 'string'}" for c in added)])

    def of_batches(batches):
        vocabulary = PieceVocabulary(model)
        for batch in small_batches(batches, text, BATCH_BYTES):
            made = {"ids": vocabulary.encode(batch.column(text).to_pylist())}
            if "decoded" in added:
                made["decoded"] = pa.array(vocabulary.decode(made["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *(made[c] for c in added)], [*carried, *added])

    return docs.select(*(F.col(f"`{c}`") for c in carried)).mapInArrow(of_batches, schema)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of its decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
