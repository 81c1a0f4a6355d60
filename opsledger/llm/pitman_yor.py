"""Texts scored by a hierarchical Pitman-Yor language model of the whole corpus.

A word is drawn in the restaurant of its context, the word before it. Restaurants whose
contexts end in the same two bytes share a parent, those whose contexts end in the same byte
a grandparent, and these share the root, over a uniform base of all known words and one
unknown. Customers open tables as in a Chinese restaurant, and each table is a customer of the
parent. Gibbs sweeps draw every word's tables anew given its customers and all other tables, those
of other words as the sweep before left them; a word's probability is the average over sweeps.

How the work is spread: texts are cut into blocks, which list their different (word,
context) pairs with counts. Pairs are dealt to shards by the word's hash, so a shard has all
customers of its words and seats them alone. What shards share in a sweep are the totals of
each restaurant: those of whole words are summed in tables dealt by context, and each shard
gets back the ones it has customers in; the upper ones have a fixed number. Shards then answer
each block with the probabilities of its pairs. Every sweep's seating is stored and has its
own seed, so a lost executor changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.seating import draw_tables
from opsledger.llm.storage import remove_stored
from opsledger.llm.storage import stored_alone as _stored
from opsledger.llm.text import small_batches, split_words
from opsledger.sources.tables import read_table

BLOCK_TOKENS = 2_000_000
SHARD_PAIRS = 1_000_000
DISCOUNTS = (0.7, 0.75, 0.8, 0.8)  # of the root, last bytes, last two bytes and whole words
STRENGTH = 1.0
SWEEPS, BURN_IN = 4, 1
UPPER = (1, 1 << 8, 1 << 16)  # restaurants of the levels above whole words
END = xxhash.xxh64_intdigest(b"")


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes; equal-ranked bytes stand together, as most high ones are zero."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True) if len(numbers) else b""


def _unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=count * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


# ---------------------------------------------------------------- blocks of texts

BLOCK = ("block bigint, doc_ids {key}, held_out array<boolean>, lengths binary, codes binary, pairs bigint, "
         "n_words bigint, words binary, endings binary, fans binary, contexts binary, counts binary")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last two bytes of all tokens, each text's words and then an end, and the tokens in each text."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.dictionary_encode()
    known = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    endings = np.fromiter((int.from_bytes(x[-2:], "big") for x in known), np.uint16, len(known))
    codes = coded.indices.to_numpy()
    lengths = np.diff(offsets) + 1
    inner = np.ones(lengths.sum(), bool)
    inner[np.cumsum(lengths) - 1] = False
    token = np.full(len(inner), END, np.uint64)
    token[inner] = hashes[codes]
    ending = np.zeros(len(inner), np.uint16)
    ending[inner] = endings[codes]
    return token, ending, lengths


def _block(number: int, keys: list, held_out: list, parts: list) -> dict:
    """A block's row. Pairs are in order of the word's hash; ``fans`` has the pairs of each word, ``contexts`` places in ``words``."""
    token, ending, lengths = (np.concatenate(x) for x in zip(*parts))
    words, first, word = np.unique(token, return_index=True, return_inverse=True)
    context = np.concatenate([word[-1:], word[:-1]])  # the last token is an end, as is the one before every text
    pairs, codes = np.unique(word * len(words) + context, return_inverse=True)
    trains = np.repeat(~np.array(held_out, bool), lengths)
    counts = np.bincount(codes[trains], minlength=len(pairs))
    return {
        "block": number, "doc_ids": keys, "held_out": held_out, "lengths": _pack(lengths.astype(np.int64)),
        "codes": _pack(codes.astype(np.uint32)), "pairs": len(pairs), "n_words": len(words), "words": _pack(words),
        "endings": _pack(ending[first]), "fans": _pack(np.bincount(pairs // len(words)).astype(np.uint32)),
        "contexts": _pack((pairs % len(words)).astype(np.uint32)), "counts": _pack(counts.astype(np.uint32))}


def text_blocks(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    """Blocks of about ``BLOCK_TOKENS`` tokens, with their pairs in order of the word's hash."""
    schema = BLOCK.format(key=f"array<{docs.schema[key].dataType.simpleString()}>")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    empty = docs.sparkSession.createDataFrame([], schema)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(kinds)
        number, size, keys, held, parts = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in small_batches(batches, "text"):
            parts.append(_tokens(batch.column("text")))
            keys += batch.column("key").to_pylist()
            held += batch.column("held_out").to_pylist()
            size += len(parts[-1][0])
            if size >= BLOCK_TOKENS:
                yield pa.RecordBatch.from_pylist([_block(number, keys, held, parts)], arrow)
                number, size, keys, held, parts = number + 1, 0, [], [], []
        if parts:
            yield pa.RecordBatch.from_pylist([_block(number, keys, held, parts)], arrow)

    kinds = empty.schema
    return rows.mapInArrow(of_batches, kinds)


# ---------------------------------------------------------------- shards of words

SHARD = ("shard bigint, size bigint, words binary, contexts binary, counts binary, n_contexts bigint, hashes binary, endings binary, "
         "blocks array<bigint>, lengths array<bigint>, places binary")
SLICE = {"words": np.uint64, "fans": np.uint32, "hashes": np.uint64, "endings": np.uint16, "contexts": np.uint32, "counts": np.uint32}


def _dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts that ascending hashes fall in, and where each begins, with the end of all."""
    part = (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[starts], np.append(starts, len(hashes))


def word_shards(blocks: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its different pairs and contexts, and where the pairs of each block are among them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, endings, fans = (_unpack(row[k], row["n_words"], SLICE[k]) for k in ("words", "endings", "fans"))
                contexts, counts = (_unpack(row[k], row["pairs"], SLICE[k]) for k in ("contexts", "counts"))
                ends = np.concatenate([[0], np.cumsum(fans, dtype=np.int64)])
                shard, starts = _dealt(words, shards)
                cut = []
                for number, a, b in zip(shard.tolist(), starts, starts[1:]):
                    pairs = slice(ends[a], ends[b])
                    used, places = np.unique(contexts[pairs], return_inverse=True)
                    own = {"words": words[a:b], "fans": fans[a:b], "hashes": words[used], "endings": endings[used], "contexts": places.astype(np.uint32), "counts": counts[pairs]}
                    cut.append({"shard": number, "block": row["block"], "sizes": [len(x) for x in own.values()], **{k: _pack(x) for k, x in own.items()}})
                yield pa.RecordBatch.from_pylist(cut)

    def gather(key, group):
        rows = group.sort_by("block").to_pylist()
        parts = [{k: _unpack(row[k], n, kind) for (k, kind), n in zip(SLICE.items(), row["sizes"])} for row in rows]
        joined = {k: np.concatenate([x[k] for x in parts]) for k in SLICE}
        own, word = np.unique(joined["words"], return_inverse=True)
        hashes, first, known = np.unique(joined["hashes"], return_index=True, return_inverse=True)
        sizes = [len(x["contexts"]) for x in parts]
        before = np.cumsum([0, *(len(x["hashes"]) for x in parts[:-1])])
        context = known[joined["contexts"] + np.repeat(before, sizes)]
        pairs, places = np.unique(np.repeat(word, joined["fans"]) * len(hashes) + context, return_inverse=True)
        total = np.bincount(places, weights=joined["counts"], minlength=len(pairs)).astype(np.int64)
        row = {"shard": key[0].as_py(), "size": len(pairs), "words": _pack((pairs // len(hashes)).astype(np.uint32)), "contexts": _pack((pairs % len(hashes)).astype(np.uint32)),
               "counts": _pack(total), "n_contexts": len(hashes), "hashes": _pack(hashes), "endings": _pack(joined["endings"][first]),
               "blocks": [x["block"] for x in rows], "lengths": sizes, "places": _pack(places.astype(np.uint32))}
        return pa.Table.from_pylist([row])

    dealt = blocks.select("block", "pairs", "n_words", "words", "endings", "fans", "contexts", "counts").mapInArrow(
        deal, "shard bigint, block bigint, sizes array<bigint>, " + ", ".join(f"{k} binary" for k in SLICE))
    return dealt.groupBy("shard").applyInArrow(gather, SHARD)


# ---------------------------------------------------------------- restaurants of whole words

PARCELS = "array<struct<part: bigint, size: bigint, numbers: binary>>"


def context_parts(shards: DataFrame, parts: int) -> DataFrame:
    """One row per part of all contexts: which shards know some of them, and where theirs are among them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = _unpack(row["hashes"], row["n_contexts"], np.uint64)
                part, starts = _dealt(hashes, parts)
                yield pa.RecordBatch.from_pylist([
                    {"part": n, "shard": row["shard"], "size": int(b - a), "hashes": _pack(hashes[a:b])} for n, a, b in zip(part.tolist(), starts, starts[1:])])

    def gather(key, group):
        rows = group.sort_by("shard").to_pylist()
        hashes = np.concatenate([_unpack(x["hashes"], x["size"], np.uint64) for x in rows])
        places = np.unique(hashes, return_inverse=True)[1].astype(np.uint32)
        return pa.Table.from_pylist([{"part": key[0].as_py(), "shards": [x["shard"] for x in rows], "sizes": [x["size"] for x in rows], "places": _pack(places)}])

    dealt = shards.select("shard", "n_contexts", "hashes").mapInArrow(deal, "part bigint, shard bigint, size bigint, hashes binary")
    return dealt.groupBy("part").applyInArrow(gather, "part bigint, shards array<bigint>, sizes array<bigint>, places binary")


def _parcels(numbers: np.ndarray, bounds: list[tuple[int, int]]) -> list[dict]:
    """A shard's numbers for its contexts, cut into parts with the given numbers and sizes."""
    cut = np.split(numbers.astype(np.int64), np.cumsum([n for _, n in bounds])[:-1])
    return [{"part": part, "size": n, "numbers": _pack(x)} for (part, n), x in zip(bounds, cut)]


def _opened(parcels: list[dict]) -> np.ndarray:
    return np.concatenate([_unpack(x["numbers"], x["size"], np.int64) for x in parcels])


def summed_by_context(seated: DataFrame, column: str, parts: DataFrame) -> DataFrame:
    """For each shard, the sums over all shards of the parcels in ``column``, as parcels named alike."""
    sent = seated.select("shard", F.explode(column).alias("x")).select("x.part", F.struct("shard", "x.size", "x.numbers").alias("x"))
    sent = sent.groupBy("part").agg(F.sort_array(F.collect_list("x")).alias("sent"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = _unpack(row["places"], sum(row["sizes"]), np.uint32)
                total = np.bincount(places, weights=_opened(row["sent"])).astype(np.int64)
                cut = np.split(total[places], np.cumsum(row["sizes"])[:-1])
                yield pa.RecordBatch.from_pylist([{"shard": n, "part": row["part"], "size": len(x), "numbers": _pack(x)} for n, x in zip(row["shards"], cut)])

    answers = parts.join(sent, "part").mapInArrow(add, "shard bigint, part bigint, size bigint, numbers binary")
    return answers.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("part", "size", "numbers"))).alias(column))


# ---------------------------------------------------------------- seating


@dataclass
class Totals:
    """Customers and tables of restaurants by level, and the number of known words.

    The last level, once added, has the restaurants of one shard's contexts only.
    """

    customers: list[np.ndarray]
    tables: list[np.ndarray]
    words: int

    def with_contexts(self, customers: np.ndarray, tables: np.ndarray) -> Totals:
        return Totals([*self.customers, customers], [*self.tables, tables], self.words)


class Shard:
    """The customers of one shard's words at every level, and their tables."""

    def __init__(self, row: dict, tables: list[bytes] | None = None):
        """The seating that ``tables`` has packed, or the first one, with a table for each dish."""
        word, context = (_unpack(row[k], row["size"], np.uint32).astype(np.int64) for k in ("words", "contexts"))
        counts = _unpack(row["counts"], row["size"], np.int64)
        ending = _unpack(row["endings"], row["n_contexts"], np.uint16)[context].astype(np.int64)
        two, up_two = np.unique(word * UPPER[2] + ending, return_inverse=True)
        one, up_one = np.unique(two // UPPER[2] * UPPER[1] + two % UPPER[1], return_inverse=True)
        self.contexts = [np.zeros(int(word.max()) + 1, np.int64), one % UPPER[1], two % UPPER[2], context]
        self.parents = [None, one // UPPER[1], up_one, up_two]
        self.word_counts = np.bincount(word, weights=counts).astype(np.int64)
        self.word = word
        self.tables = [np.zeros(0, np.int64)] * 3 + [np.minimum(counts, 1)]
        self.customers = [np.zeros(0, np.int64)] * 3 + [counts]
        if tables:
            self.tables = [_unpack(x, len(at), np.int64) for x, at in zip(tables, self.contexts)]
        for level in (2, 1, 0):
            self._pass_up(level)
            if not tables:
                self.tables[level] = np.minimum(self.customers[level], 1)

    def _pass_up(self, level: int) -> None:
        self.customers[level] = np.bincount(self.parents[level + 1], weights=self.tables[level + 1], minlength=len(self.contexts[level])).astype(np.int64)

    def chances(self, totals: Totals) -> list[np.ndarray]:
        """Each dish's probability in its restaurant, by level."""
        found, above = [], np.full(len(self.contexts[0]), 1 / (totals.words + 1))
        for level, discount in enumerate(DISCOUNTS):
            if level:
                above = found[-1][self.parents[level]]
            at = self.contexts[level]
            own = self.customers[level] - discount * self.tables[level]
            found.append((own + (STRENGTH + discount * totals.tables[level][at]) * above) / (STRENGTH + totals.customers[level][at]))
        return found

    def sweep(self, totals: Totals, dice: np.random.Generator) -> None:
        """Seat all customers anew, from the contexts up to the root."""
        chances = self.chances(totals)
        for level in (3, 2, 1, 0):
            if level < 3:
                self._pass_up(level)
            above = chances[level - 1][self.parents[level]] if level else np.full(len(self.contexts[0]), 1 / (totals.words + 1))
            others = np.maximum(totals.tables[level][self.contexts[level]] - self.tables[level], 0)
            self.tables[level] = draw_tables(self.customers[level], others, above, DISCOUNTS[level], STRENGTH, dice)

    def by_context(self, level: int, numbers: np.ndarray, restaurants: int) -> np.ndarray:
        return np.bincount(self.contexts[level], weights=numbers, minlength=restaurants).astype(np.int64)


SEATED = f"shard bigint, seating array<binary>, words bigint, tokens bigint, upper_customers array<bigint>, upper_tables array<bigint>, customers {PARCELS}, tables {PARCELS}"
PAIRS = ("shard", "size", "words", "contexts", "counts", "n_contexts", "endings")


def _seated(shards: DataFrame, parts: int, sweep: int, before: DataFrame | None = None, totals: Totals | None = None) -> DataFrame:
    """All shards' tables after a sweep, and what each adds to the totals; the first seating needs no earlier one."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(shards.sparkSession.createDataFrame([], SEATED).schema)
    rows = shards.select(*PAIRS).join(before, "shard") if before else shards.select(*PAIRS, "hashes")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row, row.get("seating"))
                if totals:
                    shard.sweep(totals.with_contexts(_opened(row["customers"]), _opened(row["tables"])), np.random.default_rng([row["shard"], sweep]))
                    bounds = [(x["part"], x["size"]) for x in row["customers"]]
                else:
                    part, starts = _dealt(_unpack(row["hashes"], row["n_contexts"], np.uint64), parts)
                    bounds = list(zip(part.tolist(), np.diff(starts).tolist()))
                upper = [np.concatenate([shard.by_context(level, x[level], n) for level, n in enumerate(UPPER)]) for x in (shard.customers, shard.tables)]
                yield pa.RecordBatch.from_pylist([{
                    "shard": row["shard"], "seating": [_pack(x) for x in shard.tables], "words": int((shard.word_counts > 0).sum()), "tokens": int(shard.word_counts.sum()),
                    "upper_customers": upper[0], "upper_tables": upper[1],
                    "customers": [] if totals else _parcels(shard.by_context(3, shard.customers[3], row["n_contexts"]), bounds),
                    "tables": _parcels(shard.by_context(3, shard.tables[3], row["n_contexts"]), bounds)}], arrow)

    return rows.mapInArrow(of_batches, SEATED)


def _upper_totals(seated: DataFrame) -> Totals:
    """Sum up the restaurants above whole words, whose number is fixed."""
    each = seated.select(F.posexplode(F.arrays_zip("upper_customers", "upper_tables")).alias("at", "x")).where("x.upper_customers > 0")
    got = each.groupBy("at").agg(F.sum("x.upper_customers").alias("customers"), F.sum("x.upper_tables").alias("tables")).toPandas()
    found = []
    for column in ("customers", "tables"):
        numbers = np.zeros(sum(UPPER))
        numbers[got["at"].to_numpy(np.int64)] = got[column]
        found.append(np.split(numbers, np.cumsum(UPPER)[:-1]))
    return Totals(*found, seated.agg(F.sum("words")).first()[0] or 0)


# ---------------------------------------------------------------- scores


def _answers(shards: DataFrame, seatings: DataFrame, history: list[Totals]) -> DataFrame:
    """For each block and shard, the log10 probability and the word's count of each pair, in order.

    Probabilities are averages over ``seatings``, whose ``sweep`` is a place in ``history``.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chance, customers = np.zeros(row["size"]), _opened(row["customers"])
                for x in row["seatings"]:
                    shard = Shard(row, x["seating"])
                    chance += shard.chances(history[x["sweep"]].with_contexts(customers, _opened(x["tables"])))[3]
                logs = np.log10(chance / len(row["seatings"])).astype(np.float32)
                counts = shard.word_counts[shard.word]
                places = _unpack(row["places"], sum(row["lengths"]), np.uint32)
                parts = np.split(places, np.cumsum(row["lengths"])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["blocks"], pa.int64()), pa.array([row["shard"]] * len(parts), pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array([_pack(logs[x]) for x in parts], pa.binary()), pa.array([_pack(counts[x]) for x in parts], pa.binary())],
                    ["block", "shard", "pairs", "logs", "counts"])

    rows = shards.select(*PAIRS, "blocks", "lengths", "places").join(seatings, "shard")
    return rows.mapInArrow(of_batches, "block bigint, shard bigint, pairs bigint, logs binary, counts binary")


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that aren't held out.

    A text is its words in lower case (A-Z) and an end. Per row: key, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in the model's texts), ``train_tokens``,
    ``base_score`` (each token by its count plus one) and ``score``. Perplexity is
    ``pow(10, -score / n_tokens)``. NULL and empty texts are an end alone. If all texts
    are held out, every token has the probability of an unknown word. Rows are scored one by
    one, repeated ones and those with a NULL key too; a table without rows gives none. Other
    columns are ignored, whatever their names.
    """
    blocks = _stored(text_blocks(docs, key, text, held_out), "text_blocks")
    pairs = blocks.agg(F.sum("pairs")).first()[0] or 0
    number = 1 + pairs // SHARD_PAIRS
    shards = _stored(word_shards(blocks, number), "word_shards")
    texts = _stored(blocks.select("block", "doc_ids", "held_out", "lengths", "codes"), "text_codes")
    remove_stored(blocks)
    parts = _stored(context_parts(shards, number), "context_parts")
    seated = _stored(_seated(shards, number, 0), "seated")
    customers = _stored(summed_by_context(seated, "customers", parts), "context_customers")
    history, seatings = [_upper_totals(seated)], []
    for sweep in range(sweeps + 1):
        if sweep:
            seated = _stored(_seated(shards, number, sweep, seatings[-1].join(customers, "shard"), history[-1]), "seated")
            history.append(_upper_totals(seated))
        tables = _stored(summed_by_context(seated, "tables", parts), "context_tables")
        seatings.append(seated.select("shard", "seating").join(tables, "shard"))
    tokens, words = seated.agg(F.sum("tokens")).first()[0] or 0, history[0].words
    used = [x.select("shard", F.struct(F.lit(i).alias("sweep"), "seating", "tables").alias("x")) for i, x in enumerate(seatings) if i > burn_in]
    used = reduce(DataFrame.union, used).groupBy("shard").agg(F.sort_array(F.collect_list("x")).alias("seatings")).join(customers, "shard")
    answers = _stored(_answers(shards, used, history), "answers")
    remove_stored(shards)
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "pairs", "logs", "counts"))).alias("answers"))
    joined = texts.join(answers, "block")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in ("held_out", "lengths", "codes", "answers")}
                logs = np.concatenate([_unpack(x["logs"], x["pairs"], np.float32) for x in row["answers"]]).astype(np.float64)
                counts = np.concatenate([_unpack(x["counts"], x["pairs"], np.int64) for x in row["answers"]])
                lengths = _unpack(row["lengths"], len(row["held_out"]), np.int64)
                codes = _unpack(row["codes"], int(lengths.sum()), np.uint32)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + 1) / (tokens + words + 1))
                values = [np.add.reduceat(x[codes], starts) for x in ((counts > 0).astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(row["held_out"], pa.bool_()), pa.array(lengths), pa.array(values[0]),
                     pa.array(np.full(len(lengths), tokens)), pa.array(values[1]), pa.array(values[2])],
                    [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(of_batches, f"`{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score by a model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out)
