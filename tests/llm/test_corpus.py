"""Deduplication, rules, mixing, sharding and the language models against plain recomputations."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import mixing, perplexity, pitman_yor, radix, repetition, sharding, simhash, toxicity
from opsledger.llm.components import connected_components

from .conftest import SCHEMA, prose

SPACE = "[\x20\x09-\x0d]"


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_exact_duplicates_match_grouping_by_text(odd_docs, no_docs):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[re.sub(SPACE, "", row.text or "")].append((-len(row.text or ""), row.doc_id is None, row.doc_id))
    want = Counter()
    for text, rows in groups.items():
        best = min(rows, key=lambda x: (x[0], x[1], x[2] or 0))[2]
        want.update((x[2], best, len(rows), hashlib.sha256(text.encode()).hexdigest()) for x in rows)
    got = radix.exact_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert radix.exact_duplicates(no_docs).count() == 0
    assert radix.one_of_each_text(odd_docs).count() == len(groups)


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    base = prose(5, 200).split()
    near = [(100 + i, " ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]), "en", "a", 0) for i in range(20)]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).union(spark.createDataFrame(near, SCHEMA))
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(prints) - 5
    assert simhash.one_of_each_group(docs).count() == len(set(group.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (6, 3), (3, 5), (1, 2)])
def test_every_close_pair_meets_in_a_segment(spark, distance, segments):
    dice = np.random.default_rng(segments)
    values = [int(x) for x in dice.integers(-2**63, 2**63 - 1, 12)]
    for value in values[:12]:
        for flips in range(1, 6):
            bits = sum(1 << int(b) for b in dice.choice(64, flips, replace=False))
            values.append((value & (2**64 - 1)) ^ bits)
    values = sorted({x - 2**64 if x >= 2**63 else x for x in values})
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    got = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in values], "fingerprint bigint"), distance, segments)
    assert {frozenset(r) for r in got.collect()} == {frozenset((a, b)) for a in values for b in values if a < b and near(a, b)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 0 for i in range(61)}, 100: 100, **{200 + i: 100 for i in range(50)}}


def test_repetition_base_columns(odd_docs, no_docs):
    repeated = "\n".join(["the same line again and again"] * 12 + [prose(7, 40)])
    docs = odd_docs.where("doc_id is not null").union(odd_docs.sparkSession.createDataFrame([(50, repeated, "en", "a", 0)], SCHEMA))
    for row in repetition.repetition_rules(docs).collect():
        own, text = words(row.text), row.text or ""
        seen = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        inside = {i + k for i in range(len(own) - 2) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(own) < 50 or 100 * len(inside) > 50 * len(own)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert row.kept == (not failed)
    assert repetition.repetition_rules(no_docs).count() == 0


def test_repeated_passage_is_rejected_by_coverage():
    import pyarrow as pa
    passage = prose(8, 60)
    found = repetition.measure(pa.array([passage + " " + prose(9, 60) + " " + passage, prose(10, 180)]), [5, 10])
    twice, once = found["ngram_coverage"].to_pylist()
    assert all(0.28 < x < 0.40 for x in twice) and once == [0.0, 0.0]


def test_coverage_rejects_what_the_base_rule_passes(spark):
    passage = prose(8, 46)
    texts = [(1, f"{passage} {prose(9, 100)} {passage}"), (2, f"{prose(11, 46)} {prose(9, 100)} {prose(12, 46)}")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_rules(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert got == {1: (False, False), 2: (False, True)}


def test_clashing_columns_come_back_unchanged(odd_docs):
    docs = odd_docs.withColumn("_row_number", F.lit(7)).withColumn("copies", F.lit("x"))
    for kept in (mixing.mixed(docs), radix.one_of_each_text(docs), simhash.one_of_each_group(docs)):
        assert kept.columns == docs.columns
        assert {(r._row_number, r.copies) for r in kept.collect()} == {(7, "x")}


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    again = mixing.mix_sources(odd_docs.repartition(7)).collect()
    assert Counter(rows) == Counter(again)
    sizes = {(r.doc_id, r.source): len(words(r.text)) for r in odd_docs.collect()}
    assert Counter(r.size for r in rows) == Counter(len(words(r.text)) for r in odd_docs.collect())
    total, targets = sum(r.size for r in rows), {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in targets) and all(0 <= r.copies <= 2 for r in rows)
    longest = max(sizes.values())
    for size, target in targets:
        taken = sum(r.copies * r.size for r in rows if (r.source_size, r.target) == (size, target))
        assert abs(taken - target) <= longest
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.mixed(odd_docs).count() == sum(r.copies for r in rows)


def test_capped_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2.0).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 2995 / 3, "c": 2 * 2995 / 3, None: 0.0})


def test_shards_share_the_table_evenly_and_stay_put():
    table = sharding.lookup_table(["a", "b", "c", "d"], 1009)
    more = sharding.lookup_table(["a", "b", "c", "d", "e"], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, more)) < 0.35 * 1009
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 1000)


def test_every_row_gets_a_shard(odd_docs, tmp_path):
    placed = sharding.place_on_shards(odd_docs.withColumn("slot", F.lit("x")), ["a", "b"], slots=101)
    assert placed.count() == odd_docs.count() and placed.where("shard is null").count() == 0
    sharding.write_shards(placed, str(tmp_path / "out"))
    assert odd_docs.sparkSession.read.parquet(str(tmp_path / "out")).count() == odd_docs.count()


def test_language_model_base_and_held_out_gain(spark, odd_docs, no_docs):
    held = F.col("doc_id") % 4 == 0
    got = pitman_yor.score_texts(odd_docs, held).collect()
    tokens = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)] + [""]
    rows = odd_docs.collect()
    counts = Counter(w for r in rows if r.doc_id is None or r.doc_id % 4 for w in tokens(r.text))
    total, known = sum(counts.values()), len(counts)
    want = Counter((r.doc_id, len(tokens(r.text)), sum(counts[w] > 0 for w in tokens(r.text)), total,
                    round(sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in tokens(r.text)), 4)) for r in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert pitman_yor.score_texts(no_docs, held).count() == 0


def test_language_model_is_a_distribution_and_learns_contexts(spark):
    # "ba" is followed by x, "zu" by y: only a model with contexts can tell.
    texts = [(i, "ba x " * 30 if i % 2 else "zu y " * 30) for i in range(40)]
    probes = [(100, "ba x"), (101, "ba y"), (102, "ba ba"), (103, "ba zu"), (104, "ba"), (105, "ba unknown")]
    docs = spark.createDataFrame(texts + probes, "doc_id bigint, text string")
    got = {r.doc_id: r for r in pitman_yor.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert got[100].score > got[101].score + 1
    assert all(r.score > r.base_score for r in got.values() if r.doc_id < 40)
    ends = {i: 10 ** got[i].score for i in (100, 101, 102, 103, 104, 105)}
    assert sum(ends.values()) <= 1


def test_language_model_tells_contexts_with_equal_endings_apart(spark):
    texts = [(i, "kaba x " * 30 if i % 2 else "zuba y " * 30) for i in range(40)]
    docs = spark.createDataFrame([*texts, (100, "kaba x"), (101, "kaba y"), (102, "zuba y"), (103, "zuba x")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert got[100] > got[101] + 1 and got[102] > got[103] + 1


def kneser_ney_by_hand(texts, order):
    """Interpolated modified Kneser-Ney probabilities of a byte after a context, by plain counting."""
    grams = [Counter() for _ in range(order + 1)]
    for text in texts:
        raw = b"\n" * (order - 1) + text.encode()
        grams[order].update(raw[i:i + order] for i in range(len(raw) - order + 1))
    for n in range(order - 1, 0, -1):
        grams[n] = Counter(x[1:] for x in grams[n + 1])

    def discount(n, count):
        few = [sum(c == i for c in grams[n].values()) for i in range(5)]
        y, i = few[1] / (few[1] + 2 * few[2]) if few[1] else 0.5, min(count, 3)
        return min(max(i - (i + 1) * y * few[i + 1] / few[i], 0.1), i - 0.1) if few[i] else 0.5 * i

    def p(gram):
        if not gram:
            return 1 / 256
        same = [c for x, c in grams[len(gram)].items() if x[:-1] == gram[:-1]]
        if not same:
            return p(gram[1:])
        count = grams[len(gram)][gram]
        own = count - discount(len(gram), count) if count else 0
        return (own + sum(discount(len(gram), c) for c in same) * p(gram[1:])) / sum(same)

    return p


def test_perplexities_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 100)
    taught = [prose(i, 12) for i in range(6)] + ["", "é"]
    model = perplexity.train_model(spark.createDataFrame([(x,) for x in taught + [None]], "text string"), order=3)
    p = kneser_ney_by_hand(taught, 3)
    texts = [prose(50 + i, 9) for i in range(8)] + ["", None, "zz\x00Q", "é", "é"]
    docs = spark.createDataFrame([(x, i, "mine") for i, x in enumerate(texts)], "text string, block int, gram string")
    got = {r.block: r for r in perplexity.perplexities(docs, model, order=3).collect()}
    assert len(got) == len(texts) and {r.gram for r in got.values()} == {"mine"}
    for i, text in enumerate(texts):
        raw = b"\n\n" + (text or "").encode()
        logs = [np.log10(p(raw[j - 2:j + 1])) for j in range(2, len(raw))]
        assert got[i].perplexity == (pytest.approx(10 ** -np.mean(logs), rel=1e-5) if logs else None)
    assert perplexity.perplexities(docs.limit(0), model, order=3).count() == 0


def test_limits_follow_each_language(spark):
    rows = [(lang, wide * (1 + i / 100), 100, 1, "mine") for lang, wide in (("en", 2.0), ("fr", 8.0)) for i in range(50)]
    rows += [("en", 7.0, 100, 0, "mine"), ("fr", 30.0, 100, 0, "mine"), ("xx", 7.0, 100, None, "mine"), (None, 90.0, 100, None, "mine"), ("en", None, 0, None, "mine")]
    rated = spark.createDataFrame(rows, "lang string, perplexity double, n_bytes bigint, quality int, label string")
    got = perplexity.classify(rated, F.col("quality") == 1, rejected=F.col("quality") == 0).collect()
    assert len(got) == len(rows) and all((r.kept, r.label) == (r.quality == 1 or r.lang == "xx", "mine") for r in got)
    assert all(r.kept == (r.perplexity is not None) for r in perplexity.classify(rated, F.lit(False)).collect())
    assert perplexity.classify(rated.limit(0), F.col("quality") == 1, rejected=F.col("quality") == 0).count() == 0


def test_perplexity_parts_trusted_text_from_noise(spark):
    model = perplexity.train_model(spark.createDataFrame([(prose(i, 300),) for i in range(20)], "text string"))
    docs = spark.createDataFrame([(i, "en", prose(50 + i, 80), True) for i in range(9)] + [
        (10, "en", "#@!%^ QXZ" * 20, None), (11, None, prose(90, 80), None), (12, "en", None, None), (13, "xx", "", None)], "doc_id int, lang string, text string, good boolean")
    got = perplexity.classify(perplexity.perplexities(docs, model), F.coalesce("good", F.lit(False)), margin=1.2).collect()
    assert {r.doc_id for r in got if r.kept} == {*range(9), 11}


def test_short_trusted_text_does_not_excuse_long_bad_ones(spark):
    model = perplexity.train_model(spark.createDataFrame([(prose(i, 300),) for i in range(20)], "text string"))
    # Made-up texts: ordinary prose, an odd trusted text of three characters, and long ones with a wrong letter here and there.
    rows = [(i, "en", prose(50 + i, 300), 1) for i in range(40)] + [(40, "en", "Zq!", 1)]
    rows += [(i, "en", prose(50 + i, 300).replace("a", "k"), 0) for i in range(41, 45)]
    rated = perplexity.perplexities(spark.createDataFrame(rows, "doc_id int, lang string, text string, quality int"), model).cache()
    for known in ({}, {"rejected": F.col("quality") == 0}):
        kept = {r.doc_id for r in perplexity.classify(rated, F.col("quality") == 1, **known).collect() if r.kept}
        assert kept - {40} == {*range(40)}


def test_document_quality_learns_from_all_trusted_text(spark, scratch):
    rows = [(i, "en", prose(i // 2, 30), int(i % 8 != 3)) for i in range(48)] + [(48, None, None, None), (49, "en", prose(99, 30), None)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, quality int")
    table.select("doc_id", "lang", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    got = {r.doc_id: r.perplexity for r in perplexity.document_quality(spark, scratch).collect()}
    assert len(got) == len(rows) and got[48] is None
    halves = dict(table.select("doc_id", F.expr("pmod(xxhash64(coalesce(text, '')), 2)")).collect())
    for half in (0, 1):
        p = kneser_ney_by_hand([text for i, _, text, good in rows if good and halves[i] != half], perplexity.ORDER)
        for i in [i for i, half_of in halves.items() if half_of == half and rows[i][2]][:3]:
            raw = b"\n" * 4 + rows[i][2].encode()
            assert got[i] == pytest.approx(10 ** -np.mean([np.log10(p(raw[j - 4:j + 1])) for j in range(4, len(raw))]), rel=1e-5)


def test_toxicity_learns_folds_and_excepts(spark):
    # Made-up insult "grobnik" in otherwise harmless made-up prose.
    rows = [(prose(i, 40) + (" grobnik " if i % 4 == 0 else " ") + prose(1000 + i, 40), int(i % 4 == 0)) for i in range(160)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), exceptions=["grobnik stew"])
    tests = {1: "what a Gr0bnik you are", 2: "a grоbnik!", 3: "the grobnik stew was good", 4: prose(7777, 60), 5: None, 6: "", 7: "grobniks all"}
    got = dict(toxicity.score_toxicity(spark.createDataFrame(list(tests.items()), "doc_id int, text string"), lexicon).collect())
    assert {k for k, v in got.items() if v >= 0.5} == {1, 2, 7}
    assert got[5] == got[6] == 0
    empty = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert empty.weights == {}
