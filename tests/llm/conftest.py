import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that texts with different seeds share none of their passages."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choice("aeioustrnlm") for _ in range(dice.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents, made up for the tests: NULLs everywhere, blanks, copies, repeated rows, one long text."""
    long, text = prose(1, 30_000), prose(2, 120)
    rows = [
        (1, text, "en", "a", 1), (2, text.replace(" ", "\n"), "en", "a", 1), (3, text.replace(" ", "  "), "fr", "b", 1),
        (4, None, "en", "a", 0), (5, "", None, "b", 0), (6, " \t\x0b\n", "en", None, 3), (7, long, "de", "a", 9),
        (8, long + " end", "de", "b", 9), (9, "one", "en", "a", 3), (9, "one", "en", "a", 3), (None, "one", None, None, None),
        (10, "É ß\x85 #$ | \\ ▁x ²", "fr", "c", 5), (11, "Tab\tand\x1cmore\r\nlines\n", "en", "c", 5),
        *((20 + i, prose(100 + i, 60 + i), "en", "abc"[i % 3], 0) for i in range(20)),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
