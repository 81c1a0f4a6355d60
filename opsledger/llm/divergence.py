"""Audit how far the sources of a language differ in the words they use.

A translate table lowers A-Z and blanks everything that isn't a letter in one pass over a
text's bytes, which are then split and counted document by document. Tasks add the counts up
per language and source before Spark does, so only different terms are shuffled. From there on
a term is one sparse row: the sources that use it. Distances between sources are summed in
tasks as small matrices, never as one row for each term and pair.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.llm.storage import stored
from opsledger.llm.text import small_batches, translated
from opsledger.sources.tables import read_table

#: A-Z become a-z; a-z and the bytes of characters beyond ASCII stay; all others become blanks.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
LISTED = 50
_HELD_TERMS = 400_000
_HELD_SUMS = 16_000_000
_AT_ONCE = 4_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``documents`` with a term and its ``count`` there, by ``lang``, ``source`` and ``term``.

    Needs columns ``lang``, ``source`` and ``text``. A NULL term counts all documents of its group.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in small_batches(batches, "text"):
            text, starts = translated(batch.column("text"), LETTERS)
            starts = starts.tolist()
            for lang, source, a, b in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), starts, starts[1:]):
                documents, counts = found[lang, source]
                own = Counter(text[a:b].split())
                size -= len(counts)
                counts.update(own)
                size += len(counts)
                documents.update(own.keys())
                documents[None] += 1
            if size >= _HELD_TERMS:
                yield from rows(found)
                found.clear()
                size = 0
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, counts) in found.items():
            terms = pa.array(list(documents), pa.binary()).cast(pa.string())
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), terms, pa.array(list(documents.values())), pa.array([counts[x] for x in documents])],
                ["lang", "source", "term", "documents", "count"])

    counted = docs.select("lang", "source", "text").mapInArrow(of_batches, "lang string, source string, term string, documents bigint, count bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths and rounded down, plus one."""
    whole = [x.cast("decimal(19,0)") for x in (count + SMOOTHING, total + SMOOTHING * terms)]
    return 1 + F.call_function("div", whole[0] * F.lit(SCALE).cast("decimal(10,0)"), whole[1])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the differences between sources over the terms of a task.

    A row is a term with its rates in the sources ``at``; other sources have the rate of a
    term they don't use, ``rest``. A language without terms comes as one row without ``at``.
    """
    sums: dict[str, tuple[list[str], np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (sources, matrix) in sums.items():
            for source, values in zip(sources, matrix):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sources)), pa.array([source] * len(sources)), pa.array(sources), pa.array(values)], ["lang", "source", "item", "value"])
        sums.clear()

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        edges = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for first, end in zip(edges, edges[1:]):
            sources = batch.column("sources")[first].as_py()
            if langs[first] not in sums:
                if sum(x.size for _, x in sums.values()) + len(sources) ** 2 > _HELD_SUMS:
                    yield from rows()
                sums[langs[first]] = sources, np.zeros((len(sources), len(sources)), np.int64)
            matrix = sums[langs[first]][1]
            rest = np.array(batch.column("rest")[first].as_py(), np.int64)
            step = max(1, _AT_ONCE // len(sources))
            for a in range(first, end, step):
                at, rates = (batch.column(c).slice(a, min(step, end - a)) for c in ("at", "rates"))
                used = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False))
                if not len(used):
                    continue
                dense = np.tile(rest, (len(used), 1))
                lengths = at.value_lengths().to_numpy(zero_copy_only=False)[used].astype(np.int64)
                dense[np.repeat(np.arange(len(used)), lengths), at.flatten().to_numpy()] = rates.flatten().to_numpy()
                for i in range(len(sources)):
                    matrix[i] += np.abs(dense - dense[:, i:i + 1]).sum(0)
    yield from rows()


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """How far sources of a language are apart, and the terms that each source favours.

    Needs columns ``lang``, ``source`` and ``text``; NULL counts as ''. Terms are runs of
    letters A-Z, lowered, and of characters beyond ASCII. A language's vocabulary are its terms
    in at least ``min_documents`` of its documents; repeated rows count as documents of their
    own. Each source gives every term of the vocabulary a smoothed share, in whole billionths.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    each other source of the language with the sum of all differences between shares, 0 without
    a vocabulary. Part ``term`` has up to ``listed`` terms whose share is above that of the whole
    language, with the difference. Rank 1 is the largest value; equal ones go by item. A table
    without rows gives none, and a language with one source has no pairs.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = stored(term_counts(docs.select(*text)), "term_counts")
    vocabulary = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"),
        F.collect_list(F.struct("source", "count")).alias("used")).where(F.col("documents") >= min_documents)
    vocabulary = stored(vocabulary.drop("documents"), "vocabulary")
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    used = vocabulary.select("lang", "term", "lang_count", F.inline("used"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    # One row for each source of a language, terms or not: far fewer than the pairs reported.
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "terms", "lang_total"]), "source_totals")

    rated = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _rate(F.col("count"), F.col("total"), F.col("terms")).alias("rate"),
        _rate(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("usual"))
    favoured = rated.where("rate > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("rate") - F.col("usual")).alias("value"))

    rest = F.when(F.col("terms") > 0, _rate(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    each = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", rest.alias("rest"), "total", "terms"))).alias("all"))
    each = each.select("lang", F.col("all.source").alias("sources"), F.col("all.rest").alias("rest"), F.col("all.total").alias("totals"), F.col("all.terms")[0].alias("terms"))
    sparse = each.join(vocabulary.select("lang", "used"), "lang", "left").select(
        "lang", "sources", "rest",
        F.transform("used", lambda x: (F.array_position("sources", x["source"]) - 1).cast("int")).alias("at"),
        F.transform("used", lambda x: _rate(x["count"], F.element_at("totals", F.array_position("sources", x["source"]).cast("int")), F.col("terms"))).alias("rates"))
    apart = sparse.mapInArrow(_distances, "lang string, source string, item string, value bigint").where("source <> item")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs, favoured)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= listed))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of all documents by language, and each source's favoured terms."""
    return source_divergence(read_table(spark, root, "documents"))


DIVERGENCE_SQL = r"""
WITH rows AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), terms AS (
    SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x{00}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM rows
), vocabulary AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM terms GROUP BY ALL HAVING count(DISTINCT id) >= 30
), langs AS (
    SELECT lang, sum(n)::HUGEINT AS total, count(*) AS size FROM vocabulary GROUP BY lang
), used AS (
    SELECT lang, source, term, count(*)::HUGEINT AS n FROM terms JOIN vocabulary USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT lang, source, coalesce(sum(n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang, source FROM rows) LEFT JOIN used USING (lang, source) GROUP BY ALL
), rated AS (
    SELECT g.lang, g.source, v.term, coalesce(u.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 5) // (g.total + 5 * l.size) AS p,
           1 + 1000000000::HUGEINT * (v.n + 5) // (l.total + 5 * l.size) AS q
    FROM groups g JOIN langs l USING (lang) JOIN vocabulary v USING (lang) LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = v.term
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM rated a JOIN rated b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL
), reported AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM rated WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM reported QUALIFY part = 'pair' OR rank <= 50
"""
