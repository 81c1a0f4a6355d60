"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of a text, so no
text has unknown symbols. Counts, continuation counts, discounts and back-off weights are
grouped sums and joins that Spark spreads over shards by n-gram; the finished model stays a table.
Documents are cut into blocks, which list their different n-grams. Joins with the model give
those their probabilities, and each block gets its own back to add up, document by document.

A document passes if its perplexity is hardly higher than what trusted documents of its
language have. How much higher it may be is a quantile of those, corrected for length, as short
texts vary more; its level is chosen so that labelled documents are parted best. All trusted
texts teach and all labels set the limits, yet no text is judged by a model that has read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.llm.storage import remove_stored, stored_alone, unused_name
from opsledger.llm.text import small_batches
from opsledger.sources.tables import read_table

ORDER = 5
HALVES = 2
QUANTILE = 0.99
MARGIN = 1.0
BLOCK_BYTES = 32 << 20
LEVELS = [i / 1000 for i in range(1001)]


def _grams(texts: list[str | None], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that ends at every byte, the text it belongs to, and each text's length.

    An n-gram is a number of ``order`` bytes; line ends stand for what precedes a text.
    """
    raw = [(x or "").encode() for x in texts]
    lengths = np.array([len(x) for x in raw], np.int64)
    pad = b"\n" * (order - 1)
    joined = np.frombuffer(b"".join(pad + x for x in raw), np.uint8).astype(np.int64)
    grams = np.zeros(len(joined), np.int64)
    for back in range(order):
        grams[back:] |= joined[:len(joined) - back] << (8 * back)
    owner = np.repeat(np.arange(len(raw)), lengths + order - 1)
    starts = np.cumsum(lengths + order - 1) - lengths - order + 1
    inside = np.arange(len(joined)) - starts[owner] >= order - 1
    return grams[inside], owner[inside], lengths


def count_grams(texts: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """``gram`` and ``count`` of all n-grams of the highest order."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, 16 << 20):
            grams, counts = np.unique(_grams(batch.column(text).to_pylist(), order)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "count"])

    return texts.select(text).mapInArrow(of_batches, "gram bigint, count bigint").groupBy("gram").agg(F.sum("count").alias("count"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """A stored table of ``order``, ``gram``, ``p`` and ``backoff`` from the counts of the highest order.

    ``p`` is the interpolated probability of an n-gram's last byte after the others.
    ``backoff`` (of n-grams that are contexts) is what a byte not seen after it gets of its
    probability after the shorter context. Below the highest order, an n-gram counts the
    different bytes before it.
    """
    by_order = {order: stored_alone(counts, "grams")}
    for n in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))
        by_order[n] = stored_alone(by_order[n + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("count")), "grams")
    lower = None
    tables, steps = [], list(by_order.values())
    for n in range(1, order + 1):
        table = by_order[n]
        n1, n2, n3, n4 = (x or 0 for x in table.agg(*(F.sum((F.col("count") == i).cast("long")) for i in (1, 2, 3, 4))).first())
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        discounts = [min(max(i - (i + 1) * y * more / few, 0.1), i - 0.1) if few else 0.5 * i
                     for i, few, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        off = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        context: Column = F.shiftright("gram", 8)
        totals = table.groupBy(context.alias("context")).agg(F.sum("count").alias("total"), (F.sum(off) / F.sum("count")).alias("backoff"))
        joined = table.join(totals, context == F.col("context"))
        own = (F.col("count") - off) / F.col("total")
        if lower is None:
            found = joined.select("gram", (own + F.col("backoff") / 256).alias("p"))
        else:
            below = lower.select(F.col("gram").alias("short"), F.col("p").alias("below"))
            found = joined.join(below, F.col("gram").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)) == F.col("short"))
            found = found.select("gram", (own + F.col("backoff") * F.col("below")).alias("p"))
        lower = stored_alone(found, "probabilities")
        steps.append(lower)
        tables += [lower.select(F.lit(n).alias("order"), "gram", "p", F.lit(None).cast("double").alias("backoff")),
                   totals.select(F.lit(n - 1).alias("order"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("p"), "backoff")]
    everything = tables[0]
    for table in tables[1:]:
        everything = everything.union(table)
    model = stored_alone(everything, "byte_model")
    for step in steps:
        remove_stored(step)
    return model


def train_model(trusted: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """The stored model (see ``kneser_ney``) of all ``trusted`` texts."""
    return kneser_ney(count_grams(trusted, text, order), order)


def gram_probabilities(grams: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """A stored table of ``gram`` and ``p`` for each row of ``grams``, n-grams of the highest order, each once.

    An n-gram that the model doesn't hold has its last byte's probability after the shorter
    context, times the back-off weight of the longer one. So probabilities are found from the
    shortest n-grams up, each length by joins with its part of the model.
    """
    def last(n: int) -> Column:
        return F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1))

    wanted = {order: stored_alone(grams, "wanted_grams")}
    for n in range(order - 1, 0, -1):
        wanted[n] = stored_alone(wanted[n + 1].select(last(n).alias("gram")).distinct(), "wanted_grams")
    found = None
    for n in range(1, order + 1):
        own = model.where((F.col("order") == n) & F.col("p").isNotNull()).select("gram", "p")
        backoff = model.where((F.col("order") == n - 1) & F.col("backoff").isNotNull()).select(F.col("gram").alias("context"), "backoff")
        joined = wanted[n].join(own, "gram", "left").join(backoff, F.shiftright("gram", 8) == F.col("context"), "left")
        if found is None:
            joined = joined.withColumn("below", F.lit(1 / 256))
        else:
            joined = joined.join(found.select(F.col("gram").alias("short"), F.col("p").alias("below")), last(n - 1) == F.col("short"))
        found = joined.select("gram", F.coalesce("p", F.coalesce("backoff", F.lit(1.0)) * F.col("below")).alias("p"))
    chances = stored_alone(found, "gram_probabilities")
    for table in wanted.values():
        remove_stored(table)
    return chances


def _in_blocks(docs: DataFrame, text: str, block: str) -> DataFrame:
    """``docs``, stored in blocks of about ``BLOCK_BYTES`` of text whose number is in column ``block``."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in small_batches(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, first + size // BLOCK_BYTES))], [*batch.schema.names, block])
            size += pc.sum(pc.binary_length(batch.column(text))).as_py() or 0

    return stored_alone(docs.mapInArrow(of_batches, T.StructType([*docs.schema.fields, T.StructField(block, T.LongType())])), "text_blocks")


def _block_grams(texts: DataFrame, text: str, block: str, order: int) -> DataFrame:
    """The different n-grams of each block; every block lists n-gram 0, so that none is without."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), current)), pa.array(seen)], ["block", "gram"])

        current, seen = None, np.zeros(1, np.int64)
        for batch in small_batches(batches, text):
            numbers = batch.column(block).to_numpy()
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(numbers)]):
                if current is not None and numbers[start] != current:
                    yield listed()
                    seen = np.zeros(1, np.int64)
                current = numbers[start]
                seen = np.union1d(seen, _grams(batch.column(text).slice(start, end - start).to_pylist(), order)[0])
        if current is not None:
            yield listed()

    # A block read by two tasks may list an n-gram twice, which does no harm.
    return texts.select(text, block).mapInArrow(of_batches, "block bigint, gram bigint")


def perplexities(docs: DataFrame, model: DataFrame, text: str = "text", order: int = ORDER) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``perplexity`` (per byte) in place of the text.

    NULL and empty texts have no perplexity. Repeated rows are all kept, a table without rows
    gives none; of the caller's columns only those called like the two new ones are replaced.
    """
    carried = [c for c in docs.columns if c not in (text, "n_bytes", "perplexity")]
    block = unused_name(docs, "block")
    texts = _in_blocks(docs.select(*(F.col(f"`{c}`") for c in (*carried, text))), text, block)
    grams = stored_alone(_block_grams(texts, text, block, order), "block_grams")
    chances = gram_probabilities(grams.select("gram").distinct(), model, order)
    answers = stored_alone(grams.join(chances, "gram").select("block", "gram", F.log10("p").cast("float").alias("log")), "answers")
    remove_stored(grams)
    remove_stored(chances)

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        grams, logs = known["gram"].to_numpy(), known["log"].to_numpy()
        sorting = np.argsort(grams)
        grams, logs = grams[sorting], logs[sorting]
        scored = []
        for batch in small_batches(rows.to_batches(), text):
            found, owner, lengths = _grams(batch.column(text).to_pylist(), order)
            total = np.bincount(owner, weights=logs[np.searchsorted(grams, found)], minlength=batch.num_rows)
            value = pa.array(10 ** (-total / np.maximum(lengths, 1)), mask=lengths == 0)
            scored.append(pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(lengths), value], [*carried, "n_bytes", "perplexity"]))
        return pa.Table.from_batches(scored)

    schema = T.StructType([*(docs.schema[c] for c in carried), T.StructField("n_bytes", T.LongType()), T.StructField("perplexity", T.DoubleType())])
    rated = stored_alone(texts.groupBy(block).cogroup(answers.groupBy("block")).applyInArrow(score, schema), "perplexities")
    remove_stored(texts)
    remove_stored(answers)
    return rated


def unread_perplexities(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``perplexities`` of ``docs`` under models of all trusted texts but those that share a text's half.

    ``trusted`` lists in ``key`` the documents to learn from, each once. Texts are halved by their
    hash, so copies of a text are in the same half, and each half is scored by the model of the
    other one. So every trusted text teaches, and none is scored by a model that has read it.
    """
    half = F.pmod(F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))), F.lit(HALVES))
    rated = []
    for own in range(HALVES):
        model = train_model(docs.where(half != own).join(trusted.select(key), key).select(text), text)
        rated.append(perplexities(docs.where(half == own), model, text))
        remove_stored(model)
    return reduce(DataFrame.union, rated)


def _best_level(ranks: DataFrame) -> int:
    """The level with the fewest wrong verdicts on labelled rows, given how many of each ``label`` have which ``rank``."""
    counts = np.zeros((2, len(LEVELS) + 1))
    for row in ranks.groupBy("label", "rank").count().collect():
        counts[row["label"], row["rank"]] = row["count"]
    up_to = counts.cumsum(axis=1)[:, :-1]
    return int(np.argmin(counts[1].sum() - up_to[1] + up_to[0]))


def classify(rated: DataFrame, trusted: Column, language: str = "lang", quantile: float = QUANTILE, margin: float = MARGIN,
             rejected: Column | None = None) -> DataFrame:
    """``rated`` with ``limit`` and ``kept``.

    The logarithm of a text's perplexity spreads around its language's median with the
    inverse root of the text's length; a row's excess is its distance from the median, times that
    root. Its limit is the ``quantile`` of the excesses of its language's trusted rows, turned back
    into a perplexity of a text of its length, times ``margin``. If some rows are known to be bad
    (``rejected``), the level of the quantile is the one that best parts these from trusted
    rows. A language without trusted rows, NULL included, has the limits of all trusted rows
    together; without any there is no limit. Rows without a perplexity hold no text and aren't
    kept. Other columns stay as they are, but for any called ``limit`` or ``kept``.
    """
    # The caller's columns are kept in one, so that no name of a helper column is theirs.
    read = F.col("perplexity").isNotNull()
    label = F.when(trusted, 1).when(F.lit(False) if rejected is None else rejected, 0)
    rows = rated.select(F.struct(*(F.col(f"`{c}`") for c in rated.columns if c not in ("limit", "kept"))).alias("row"),
                        F.col(f"`{language}`").alias("of"), "perplexity", "n_bytes", F.when(read, label).alias("label"))
    # One row for each language, and one with a NULL for all together.
    good = rows.where("label = 1").select(F.explode(F.array_distinct(F.array("of", F.lit(None)))).alias("group"), "perplexity", "n_bytes")
    medians = good.groupBy(F.col("group").alias("same")).agg(F.percentile_approx("perplexity", F.lit(0.5), F.lit(10_000)).alias("median"))
    excess = F.log(F.col("perplexity") / F.col("median")) * F.sqrt("n_bytes")
    spread = good.join(medians, F.col("group").eqNullSafe(F.col("same"))).select("group", "median", excess.alias("excess"))
    usual = stored_alone(spread.groupBy("group").agg(F.first("median").alias("median"), F.percentile_approx("excess", [quantile, *LEVELS], F.lit(10_000)).alias("levels")), "usual")

    def with_usual(rows: DataFrame) -> DataFrame:
        known = usual.select(F.col("group").alias("known")).where("known is not null")
        grouped = rows.join(known, F.col("of") == F.col("known"), "left")
        return grouped.join(usual, F.col("known").eqNullSafe(F.col("group")), "left")

    place = 0
    if rejected is not None:
        labelled = with_usual(rows.where("label is not null").drop("row")).select("label", "levels", excess.alias("excess"))
        if labelled.where("label = 0 and levels is not null").limit(1).count():
            place = 1 + _best_level(labelled.select("label", F.expr("size(filter(slice(levels, 2, 1001), x -> x < excess))").alias("rank")))
    limit = F.when(read, margin * F.col("median") * F.exp(F.col("levels")[place] / F.sqrt("n_bytes")))
    judged = with_usual(rows).select("row", "perplexity", limit.alias("limit"))
    return judged.select("row.*", "limit", (read & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text of its language.

    All documents labelled as good teach, and all labels set the limits.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, root, "labels").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rated = unread_perplexities(docs, labels.where("quality = 1"))
    judged = classify(rated.join(labels, "doc_id", "left"), F.col("quality") == 1, rejected=F.col("quality") == 0)
    return judged.select("doc_id", "lang", "perplexity", "limit", "kept")
