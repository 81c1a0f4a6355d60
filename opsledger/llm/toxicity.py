"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, letters of other scripts and digits that look like
Latin letters replaced, everything else a blank. An entry is a whole word or the beginning
of words. A text's rate is the weight of the entries found in it, without those inside an
exception phrase, per hundred words; the score sets the rate against the one that parts
toxic from clean texts best.

The lexicon is learned from labelled texts. An entry must turn up after many different
words, so that the vocabulary of a text with many copies doesn't count as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.storage import stored
from opsledger.llm.text import small_batches
from opsledger.sources.tables import read_table

# Characters that pass for Latin letters, and the letters they pass for; l and 1 count as i.
LOOKALIKES = "аеорсухіјѕԁɡһκορντιαε" "0134578@l|", "aeopcyxijsdghkopvtiae" "oieastbaii"
OTHER = re.compile(r"[\W_]+")
# Ordinary phrases around words that insult people elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "soap scum", "sore loser rule")
LABELLED = 50_000
BEGINNINGS = (4, 5, 6)
LEAST_ODDS = 20.0


def fold(text: str | None) -> str:
    """Folded words with one blank before, between and after them."""
    text = (text or "").lower()
    for seen, letter in zip(*LOOKALIKES):  # far faster than str.translate on texts that aren't ASCII
        text = text.replace(seen, letter)
    return f" {OTHER.sub(' ', text).strip()} "


def _terms(word: str) -> list[str]:
    """What a word can match: itself, and its beginnings."""
    return [f" {word} ", *(f" {word[:n]}" for n in BEGINNINGS if len(word) > n)] if len(word) > 3 else []


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries, exception phrases, and the rate that scores one half."""

    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    cut: float = 1.0

    def rates(self) -> Callable[[str | None], float]:
        """A function that gives a text's weight of matches per hundred words."""
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (weight, len(term)))
        for phrase in map(fold, self.exceptions):
            automaton.add_word(phrase, (0.0, len(phrase)))
        automaton.make_automaton()

        def rate(text: str | None) -> float:
            folded = fold(text)
            found = [(end - length + 1, end, weight) for end, (weight, length) in automaton.iter(folded)] if self.weights else []
            excepted = [(start, end) for start, end, weight in found if not weight]
            best: dict[int, float] = {}  # entries that begin at the same word count once
            for start, end, weight in found:
                if weight and not any(a <= start and end <= b for a, b in excepted):
                    best[start] = max(weight, best.get(start, 0.0))
            return 100 * sum(best.values()) / max(folded.count(" ") - 1, 1)

        return rate


def _rated(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` with column ``rate`` in place of ``text``."""
    carried = [c for c in texts.columns if c != "text"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = lexicon.rates()
        for batch in small_batches(batches, "text"):
            rates = pa.array([rate(x) for x in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), rates], [*carried, "rate"])

    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in carried), "rate double"])
    return texts.mapInArrow(of_batches, schema)


def _term_counts(texts: DataFrame, among: set[str] | None = None) -> DataFrame:
    """For each term (``among`` some), the number of texts with it and of different words before its first place in them, up to 63."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = Counter(), defaultdict(int)
        for batch in small_batches(batches, "text"):
            for text in batch.column("text").to_pylist():
                words = fold(text).split()
                first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
                here = {}
                for word, previous in first.items():
                    for term in _terms(word):
                        if among is None or term in among:
                            here.setdefault(term, previous)
                for term, previous in here.items():
                    before[term] |= 1 << xxhash.xxh64_intdigest(previous) % 63
                number.update(here.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(number)), pa.array(list(number.values()), pa.int64()), pa.array([before[x] for x in number], pa.int64())],
            ["term", "texts", "before"])

    counts = texts.select("text").mapInArrow(of_batches, "term string, texts bigint, before bigint")
    return counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.bit_count(F.bit_or("before")).alias("contexts"))


def learn_lexicon(labelled: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, most_terms: int = 5_000) -> Lexicon:
    """A lexicon from texts (``text``) with a label (``toxic``, 0 or 1).

    Give a bounded number of texts: the terms that are common in toxic ones pass through
    the driver. Without texts of both labels the lexicon is empty and scores everything 0.
    """
    sizes = dict(labelled.where("toxic is not null").groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, exceptions)
    support = min(20, max(3, toxic // 200))
    inside = {r.term: r.texts for r in _term_counts(labelled.where("toxic = 1")).where(F.col("contexts") >= support).collect()}
    outside = {r.term: r.texts for r in _term_counts(labelled.where("toxic = 0"), set(inside)).collect()}
    odds = {term: (n / toxic) / ((outside.get(term, 0) + 0.5) / clean) for term, n in inside.items()}
    telling = sorted((x for x in odds if odds[x] >= LEAST_ODDS), key=lambda x: (-odds[x], x))[:most_terms]
    lexicon = Lexicon({x: math.log(odds[x]) for x in telling}, exceptions)
    steps = [i / 200 for i in range(201)]
    spread = {r.toxic: r.q for r in _rated(labelled, lexicon).groupBy("toxic").agg(F.percentile("rate", F.lit(steps)).alias("q")).collect()}
    wrong = {x: toxic * np.mean(np.array(spread[1]) < x) + clean * np.mean(np.array(spread[0]) >= x) for x in spread[1] if x > 0}
    if not wrong:
        return lexicon
    least = min(wrong, key=lambda x: (wrong[x], x))
    below = max((x for x in spread[0] if x < least), default=0.0)
    return Lexicon(lexicon.weights, exceptions, (least + below) / 2)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row; NULL and empty texts have score 0."""
    rated = _rated(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), lexicon)
    return rated.select(F.col("key").alias(key), (F.col("rate") / (F.col("rate") + lexicon.cut)).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    sample = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(LABELLED)
    lexicon = learn_lexicon(stored(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled"))
    scores = score_toxicity(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
