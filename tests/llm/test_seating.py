"""Drawn tables against enumerated seatings, and whole scores where the seating is forced."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import pitman_yor, seating


def enumerated(customers, others, chance, discount, strength):
    """Probability of each number of tables, by adding up all ways to seat the customers."""
    weights = Counter()
    for choice in product(*(range(i + 1) for i in range(customers))):
        sizes, weight = [], 1.0
        for table in choice:
            if table > len(sizes):
                break
            if table == len(sizes):
                weight *= (strength + discount * (others + len(sizes))) * chance
                sizes.append(1)
            else:
                weight *= sizes[table] - discount
                sizes[table] += 1
        else:
            weights[len(sizes)] += weight
    return {t: w / sum(weights.values()) for t, w in weights.items()}


@pytest.mark.parametrize(("customers", "others", "chance", "discount"), [(3, 5, 0.01, 0.8), (6, 0, 0.5, 0.7), (7, 90, 0.05, 0.75)])
def test_drawn_tables_follow_their_exact_law(customers, others, chance, discount):
    size = 100_000
    drawn = seating.draw_tables(np.full(size, customers), np.full(size, others), np.full(size, chance), discount, 1.0, np.random.default_rng(3))
    for tables, share in enumerated(customers, others, chance, discount, 1.0).items():
        assert abs((drawn == tables).mean() - share) < 5 * math.sqrt(share / size) + 1e-4


@pytest.mark.parametrize("discount", [0.7, 0.75, 0.8])
def test_numbers_beyond_the_table_continue_it(discount):
    for customers in (400, seating.TABULATED):
        tables = np.arange(1, customers)
        error = seating.large_log_stirling(customers, tables, discount) - seating.log_stirling(discount)[customers, 1:customers]
        assert np.abs(error).max() < 0.012 and np.abs(error[:int(customers**discount)]).max() < 1e-8


@pytest.mark.parametrize(("others", "chance"), [(5, 0.01), (3000, 0.05), (10**6, 0.3)])
def test_large_dishes_take_tables_like_those_just_small_enough(others, chance):
    size = 300
    means = []
    for customers in (seating.TABULATED, seating.TABULATED + 1):
        drawn = seating.draw_tables(np.full(size, customers), np.full(size, others), np.full(size, chance), 0.8, 1.0, np.random.default_rng(5))
        means.append((drawn.mean(), drawn.std() / math.sqrt(size)))
    assert abs(means[0][0] - means[1][0]) < 5 * (means[0][1] + means[1][1]) + 1


def test_nobody_sits_nowhere():
    dice = np.random.default_rng(0)
    assert seating.draw_tables(np.array([0, 1, 2]), np.zeros(3), np.full(3, 1e-9), 0.8, 1.0, dice).tolist() == [0, 1, 1]
    assert len(seating.draw_tables(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), 0.8, 1.0, dice)) == 0


def test_score_of_a_text_without_repeats(spark):
    # Each word follows another one, with another ending, once: all customers sit alone.
    docs = spark.createDataFrame([(1, "ab cd ef gh"), (2, "ab cd"), (3, "ab x")], "doc_id int, text string")
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") > 1).collect()}
    strength, (root, *deeper) = pitman_yor.STRENGTH, pitman_yor.DISCOUNTS

    def probability(known, after_context):
        p = (known * (1 - root) + (strength + root * 5) / 6) / (strength + 5)
        for discount in deeper:
            p = (after_context * (1 - discount) + (strength + discount) * p) / (strength + 1)
        return p

    seen, unseen = math.log10(probability(True, True)), math.log10(probability(True, False))
    assert got[1] == pytest.approx(5 * seen, abs=1e-4)
    assert got[2] == pytest.approx(2 * seen + unseen, abs=1e-4)
    # After an unknown word, which has no restaurants of its own, the root decides.
    root_only = (1 - root + (strength + root * 5) / 6) / (strength + 5)
    assert got[3] == pytest.approx(seen + math.log10(probability(False, False)) + math.log10(root_only), abs=1e-4)
