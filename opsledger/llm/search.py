"""Exact ranked search for a set of questions over all documents, pruned by ball trees.

A document's score for a question is an inner product of two sparse vectors: what each term is
worth in the question, and how much the document has of it. Only terms of the questions matter,
so documents become short vectors once and are then kept in blocks. For each block a task builds
a tree of balls, each with a centre and a radius that hold all vectors below it. No document of
a ball can score more than the centre does plus the radius times the question's length. The
ball with the best bound is opened first, and the search ends when no bound reaches the worst of
the best scores so far. Bounds are rounded up; the scores at the leaves are whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.llm.storage import stored
from opsledger.llm.text import small_batches, split_words, translated
from opsledger.sources.tables import read_table

#: A-Z become a-z; digits, a-z and the bytes of characters beyond ASCII stay; all others become blanks.
TERMS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
BEST = 10
QUESTION_TERMS = 16_384  # different terms of the questions that are searched for in one go
BLOCK_ROWS, BLOCK_NUMBERS = 4096, 1 << 23
LEAF = 64
NO_KEY = np.iinfo(np.int64).max

BLOCK = "keys array<bigint>, lengths array<bigint>, sizes array<int>, terms array<int>, times array<int>, n_documents bigint, n_terms bigint, holders array<bigint>"


def _questions(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, Counter]]]:
    """The questions' keys and terms, in parts with a bounded number of different terms."""
    part, terms = [], set()
    for row in queries.select(key, text).toLocalIterator():
        own = Counter((row[1] or "").encode().translate(TERMS).decode().split(" "))
        del own[""]
        if part and len(terms | own.keys()) > QUESTION_TERMS:
            yield part
            part, terms = [], set()
        part.append((row[0], own))
        terms |= own.keys()
    if part:
        yield part


def term_blocks(docs: DataFrame, key: str, text: str, terms: list[str]) -> DataFrame:
    """Documents as counts of ``terms``, in blocks; the last row of a task has its totals instead.

    These are the documents with any term at all, their terms, and the documents that hold each of ``terms``.
    """
    block_rows = max(LEAF, min(BLOCK_ROWS, BLOCK_NUMBERS // max(1, len(terms))))

    def row(keys, lengths, sizes, at, times, totals=(None, None, None)) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_schema
        kinds = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays([pa.array([x], kind.type) for x, kind in zip([keys, lengths, sizes, at, times, *totals], kinds)], schema=kinds)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        n_documents, n_terms, holders = 0, 0, np.zeros(len(terms), np.int64)
        held, size = [], 0
        for batch in small_batches(batches, text):
            data, starts = translated(batch.column(text), TERMS)
            texts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
            starts, words = split_words(texts)
            lengths = np.diff(starts)
            n_documents += int((lengths > 0).sum())
            n_terms += len(words)
            at = pc.index_in(words, known)
            asked = at.is_valid().to_numpy(zero_copy_only=False)
            codes = np.repeat(np.arange(len(lengths)) * len(terms), lengths)[asked] + at.drop_null().to_numpy()
            codes, times = np.unique(codes, return_counts=True)
            holders += np.bincount(codes % max(1, len(terms)), minlength=len(terms))
            sizes = np.bincount(codes // max(1, len(terms)), minlength=len(lengths))
            found = sizes > 0
            keys = pc.fill_null(batch.column(key).cast(pa.int64()), NO_KEY).to_numpy()
            ends = np.cumsum(sizes[found])
            parts = [keys[found], lengths[found], sizes[found], codes % max(1, len(terms)), times]
            for first in range(0, len(ends), block_rows):
                rows = slice(first, first + block_rows)
                entries = slice(ends[first - 1] if first else 0, ends[rows][-1])
                held.append([x[rows] for x in parts[:3]] + [x[entries] for x in parts[3:]])
                size += len(held[-1][0])
                if size >= block_rows // 2:
                    yield row(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            yield row(*map(np.concatenate, zip(*held)))
        yield row([], [], [], [], [], (n_documents, n_terms, holders))

    schema = docs.sparkSession.createDataFrame([], BLOCK).schema
    return docs.select(F.col(key), F.col(text)).mapInArrow(of_batches, schema)


class BallTree:
    """Balls over the rows of a table of whole numbers, as two halves each, down to ``LEAF`` rows."""

    def __init__(self, rows: np.ndarray):
        squares = np.einsum("ij,ij->i", rows, rows)
        self.order = np.arange(len(rows))
        self.spans = [(0, len(rows))]
        self.halves: list[int | None] = []  # the first half of each ball; the second follows it
        centres, radii = [], []
        for start, end in self.spans:  # grows while it is read
            own = self.order[start:end]
            ball = rows[own]
            centre = ball.mean(0)
            norm = centre @ centre
            away = squares[own] - 2 * (ball @ centre) + norm
            centres.append(centre)
            # Rounding errs by far less than a billionth of the squares.
            radii.append(math.sqrt(max(0.0, away.max()) + 1e-9 * (squares[own].max() + norm)))
            if end - start <= LEAF:
                self.halves.append(None)
                continue
            pole = ball[away.argmax()]
            other = ball[(squares[own] - 2 * (ball @ pole)).argmax()]
            middle = (end - start) // 2
            self.order[start:end] = own[np.argpartition(ball @ (pole - other), middle)]
            self.halves.append(len(self.spans))
            self.spans += [(start, start + middle), (start + middle, end)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.rows = rows[self.order]

    def leaves(self, terms: np.ndarray, worth: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Leaves with the most that any of their rows can score, the highest first."""
        bounds = (self.centres[:, terms] @ worth + self.radii * math.sqrt(float(worth @ worth))) * (1 + 1e-9) + 1
        agenda = [(-bounds[0], 0)]
        while agenda:
            bound, ball = heappop(agenda)
            if (half := self.halves[ball]) is None:
                yield -bound, *self.spans[ball]
            else:
                # A half's rows are the ball's as well, so the lower of both bounds holds.
                heappush(agenda, (max(bound, -bounds[half]), half))
                heappush(agenda, (max(bound, -bounds[half + 1]), half + 1))


class Best:
    """The best ``size`` documents of one question so far; of equal scores the smaller keys."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.keys = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, keys = np.concatenate([self.scores, scores[good]]), np.concatenate([self.keys, keys[good]])
            order = np.lexsort((keys, -scores))[:self.size]
            self.scores, self.keys = scores[order], keys[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


def _search(blocks: DataFrame, part: list[tuple[object, Counter]], terms: list[str], first: int, best: int) -> DataFrame:
    """The best documents of every task for each question of a part."""
    totals = blocks.where("n_documents is not null")
    n, total = totals.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    n, total = n or 0, total or 0
    holders = dict(totals.select(F.posexplode("holders").alias("term", "holders")).groupBy("term").agg(F.sum("holders")).collect())
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(terms))]
    place = {term: i for i, term in enumerate(terms)}
    questions = []
    for _, own in part:
        at = np.array([place[x] for x in own], np.int64)
        questions.append((at, np.array([own[x] * weights[place[x]] for x in own], np.int64)))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in questions]
        for batch in batches:
            for i in range(batch.num_rows):
                keys, lengths, sizes, at, times = (batch.column(c)[i].values.to_numpy() for c in ("keys", "lengths", "sizes", "terms", "times"))
                average = 25 + 75 * lengths * n // total
                row = np.repeat(np.arange(len(keys)), sizes)
                vectors = np.zeros((len(keys), len(terms)))
                vectors[row, at] = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * average[row])
                tree = BallTree(vectors)
                keys = keys[tree.order]
                for (asked, worth), top in zip(questions, found):
                    for bound, start, end in tree.leaves(asked, worth):
                        if bound < top.least:
                            break
                        top.add(tree.rows[start:end, asked].astype(np.int64) @ worth, keys[start:end])
        for number, top in enumerate(found, first):
            key = pa.array(top.keys, mask=top.keys == NO_KEY)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), number)), key, pa.array(top.scores)], ["question", "key", "score"])

    return blocks.where("n_documents is null").select("keys", "lengths", "sizes", "terms", "times").mapInArrow(of_batches, "question bigint, key bigint, score bigint")


def best_matches(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                 query_key: str = "item_id", query_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each row of ``queries``: its key, ``rank``, the document's key and ``score``.

    Terms are runs of letters A-Z in any case, digits and characters beyond ASCII. A term is worth more
    the fewer documents hold it, and a document gets less for each further occurrence and, the longer it
    is, for each at all. Scores are whole numbers, so results don't depend on how rows are spread.

    Documents that share no term with a question are not listed, so NULL and empty texts match nothing.
    Equal scores are in order of the document's key, a whole number, NULL last. Repeated rows are ranked
    one by one, repeated questions answered one by one. Further columns of both tables are ignored.

    Questions may be many: they are taken in parts, each of which reads the documents once.
    """
    spark, results, first = docs.sparkSession, [], 0
    names = []
    for part in _questions(queries, query_key, query_text):
        terms = sorted({x for _, own in part for x in own})
        blocks = stored(term_blocks(docs, key, text, terms), "term_blocks")
        results.append(_search(blocks, part, terms, first, best))
        names += [(i, x) for i, (x, _) in enumerate(part, first)]
        first += len(part)
    kind = queries.schema[query_key].dataType.simpleString()
    if not results:
        return spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` bigint, score bigint")
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    asked = spark.createDataFrame(names, f"number bigint, name {kind}")
    return ranked.join(asked, F.col("question") == F.col("number")).select(F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


BEST_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, translate(unnest(regexp_extract_all(text, '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM documents
), asked AS (
    SELECT item_id, translate(unnest(regexp_extract_all(text, '[^\x{00}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM benchmark
), lengths AS (
    SELECT doc_id, count(*)::BIGINT AS n FROM terms GROUP BY doc_id
), totals AS (
    SELECT count(*)::BIGINT AS documents, sum(n)::BIGINT AS terms FROM lengths
), counts AS (
    SELECT doc_id, term, count(*)::BIGINT AS times FROM terms WHERE term IN (SELECT term FROM asked) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS weight FROM counts, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * times) // (1000 * times + 8 * (25 + (75 * n * documents) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
