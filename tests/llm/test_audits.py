"""Shared lines, source divergence and ranked search against reference SQL and plain recomputations."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsledger.llm import divergence, lines, search
from oracle import compare

from .conftest import SCHEMA, prose

SPACES = " \t\n\x0b\x0c\r"
LETTERS = "[^\x00-\x40\x5b-\x60\x7b-\x7f]+"
TERMS = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (lines.document_lines, lines.SHARED_LINES_SQL), (divergence.document_divergence, divergence.DIVERGENCE_SQL),
    (search.benchmark_matches, search.BEST_MATCHES_SQL)])
def test_job_matches_reference_sql(spark, tables_root, job, sql, scale):
    folder = os.path.join(tables_root, scale)
    assert compare(job(spark, folder), folder, sql) is None


@pytest.fixture(scope="module")
def lined_docs(spark):
    """Made-up documents: a footer in many, a line that one repeats, blank lines, NULLs, a repeated row."""
    rows = [(i, f"{prose(i, 9)}\n{' ' * (i % 3)}All RIGHTS reserved\t\n\n{prose(50 + i, 5)}", "en", "a", 0) for i in range(12)]
    rows += [(20, "only here\n" * 40, "en", "a", 0), (21, None, None, None, None), (22, "", "en", "a", 0), (23, "all rights reserved", "fr", "b", 1),
             (24, "\n\r\n", "fr", "b", 1), (24, "\n\r\n", "fr", "b", 1), (None, "ALL rights reserved\nÄ", "fr", "b", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize(("documents", "length"), [(10, 1), (2, 1), (2, 0), (1, 12)])
def test_lines_in_many_documents_go_everywhere(lined_docs, documents, length):
    key = lambda line: lower(line.strip(SPACES))
    rows = lined_docs.collect()
    met = Counter(x for r in rows for x in {key(y) for y in (r.text or "").split("\n")})
    stays = lambda line: len(key(line)) < length or met[key(line)] < documents
    want = Counter()
    for r in rows:
        own = (r.text or "").split("\n")
        left = [x for x in own if stays(x)]
        want[r.doc_id, "\n".join(left), len(own), len(own) - len(left)] += 1
    docs = lined_docs.withColumn("_keep", F.lit(1)).withColumn("_row_number", F.lit(7)).withColumn("n_lines", F.lit("x"))
    got = lines.drop_shared_lines(docs, documents=documents, length=length)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_keep", "_row_number", "n_lines", "n_dropped"]
    rows = got.collect()
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in rows) == want
    assert {(r._keep, r._row_number) for r in rows} == {(1, 7)}


def test_no_documents_have_no_lines(no_docs):
    assert lines.drop_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_lines_are_counted_across_tasks_and_batches(seed):
    dice = np.random.default_rng(seed)
    least = int(dice.integers(1, 6))
    table = sorted((int(h), int(h) * 3, int(r), p) for h in dice.choice([1, 1, 2, 3, 4], 6) for r in dice.integers(0, 12, dice.integers(1, 9)) for p in range(dice.integers(1, 3)))
    table = sorted(set(table))
    rows_of = defaultdict(set)
    for high, _, row, _ in table:
        rows_of[high].add(row)
    # Tasks may end anywhere but within the lines of one row.
    cuts = [i for i in range(1, len(table)) if table[i][:3] != table[i - 1][:3]]
    cuts = sorted(dice.choice(cuts, min(3, len(cuts)), replace=False)) if cuts else []
    dropped, met, open_lines = Counter(), Counter(), []
    for a, b in zip([0, *cuts], [*cuts, len(table)]):
        size = int(dice.integers(1, 5))
        parts = [[np.array(x) for x in zip(*table[i:min(i + size, b)])] for i in range(a, b, size)]
        for batch in lines._met_often(least)(pa.RecordBatch.from_arrays([pa.array(x) for x in part], lines.LINE) for part in parts):
            for row in batch.to_pylist():
                if row["documents"] is not None:
                    met[row["high"]] += row["documents"]
                elif row["high"] is not None:
                    open_lines.append((row["high"], row["row"], row["position"]))
                else:
                    dropped[row["row"], row["position"]] += 1
    dropped.update((row, position) for high, row, position in open_lines if met[high] >= least)
    assert dropped == Counter((row, position) for high, _, row, position in table if len(rows_of[high]) >= least)


def test_divergence_of_small_sources(spark, no_docs):
    # Made-up texts in two languages; one has no common terms, and one source has no terms at all.
    rows = [(i, f"the Cat{'!' * i} sat {'on' if i % 2 else 'É'} 7 mats", "en", "abc"[i % 3], 0) for i in range(9)]
    rows += [(20, None, "en", "d", 0), (21, "rare", "fr", "a", 0), (22, "other", "fr", None, 0), (23, "alone", None, "a", 0), (23, "alone", None, "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for r in docs.collect():
        own = re.findall(LETTERS, lower(r.text or ""))
        counts[r.lang or "", r.source or ""].update(own)
        documents[r.lang or ""].update(set(own))
    want = set()
    for lang in documents:
        known = [w for w, n in documents[lang].items() if n >= 4]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())
        rates = {s: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[x] for x in known) + 5 * len(known)) for w in known} for s, c in [*groups.items(), (None, whole)]}
        for s, c in groups.items():
            pairs = [(-sum(abs(rates[s][w] - rates[t][w]) for w in known), t.encode(), t) for t in groups if t != s]
            terms = [(rates[None][w] - rates[s][w], w.encode(), w) for w in known if c[w] and rates[s][w] > rates[None][w]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:2])):
                want |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found), 1)}
    got = divergence.source_divergence(docs.withColumn("term", F.lit(1)), min_documents=4, listed=2).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert divergence.source_divergence(no_docs).count() == 0


def brute_force(docs, questions, best):
    terms = {i: Counter(re.findall(TERMS, lower(r.text or ""))) for i, r in enumerate(docs)}
    n, total = sum(map(bool, terms.values())), sum(sum(c.values()) for c in terms.values())
    holders = Counter(w for c in terms.values() for w in c)
    worth = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for w, k in holders.items()}
    for item, text in questions:
        scores = []
        for i, c in terms.items():
            length = 25 + 75 * sum(c.values()) * n // max(1, total)
            score = sum(worth[w] * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in re.findall(TERMS, lower(text or "")) if c[w])
            if score > 0:
                scores.append((-score, docs[i].doc_id is None, docs[i].doc_id))
        yield from ((item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:best], 1))


def test_search_equals_scoring_every_document(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(search, "QUESTION_TERMS", 90)  # several parts
    copies = odd_docs.sparkSession.createDataFrame([(200 + i, prose(100 + i % 4, 60 + i % 4) + " x" * (i % 3), "en", "a", 0) for i in range(300)], SCHEMA)
    docs = odd_docs.union(copies)
    asked = [(1, prose(100, 30)), (2, prose(2, 80)), (3, "ONE one É"), (4, None), (5, "nowhere-to-be-found"), (3, prose(103, 63)), (None, "one x x")]
    questions = spark.createDataFrame(asked, "item_id int, text string").coalesce(1)
    got = search.best_matches(docs.withColumn("score", F.lit(1)), questions, best=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(brute_force(docs.collect(), asked, 7))
    assert search.best_matches(no_docs, questions).count() == 0
    assert search.best_matches(docs, questions.where("false")).count() == 0


def test_balls_bound_their_rows_and_leave_most_closed():
    dice = np.random.default_rng(1)
    # Four groups of similar rows, each with terms of its own.
    rows = np.kron(np.eye(4), np.ones(10))[np.arange(2000) % 4] * dice.integers(800_000, 900_000, (2000, 40))
    tree, asked = search.BallTree(rows), np.arange(10)
    worth = dice.integers(0, 9000, 10)
    scores = tree.rows[:, asked].astype(np.int64) @ worth
    spans = list(tree.leaves(asked, worth))
    assert sorted(i for _, a, b in spans for i in range(a, b)) == list(range(2000))
    assert all(scores[a:b].max() <= bound for bound, a, b in spans) and [x[0] for x in spans] == sorted((x[0] for x in spans), reverse=True)
    assert sum(bound >= np.sort(scores)[-10] for bound, _, _ in spans) < len(spans) / 2
