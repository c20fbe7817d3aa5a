"""Small made-up documents with odd rows, and helpers that every operator's tests use."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, copies string"


def words(seed: int, count: int, letters: str = "abcdefghij") -> str:
    """``count`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, ties, nulls, white space, one very long text, and columns named like results."""
    long = words(1, 30_000)
    near = words(2, 300)
    rows = [(i, f"{words(10 + i, 40)}\n{words(500 + i % 7, 12)}.", "en", f"s{i % 3}") for i in range(30)]
    rows += [(100, None, None, None), (101, "", "en", "s1"), (102, " \t\n ", "en", None), (103, "Ünïcode ß 漢字 .", "de", "s2"),
             (104, long, "en", "s1"), (105, near, "fr", "s1"), (106, near.replace(" ", "  \n", 1), "fr", "s2"),
             (107, near + " xx", "fr", "s2"), (108, near, "fr", None), (110, "12 34 !", "en", "s0")]
    rows += [rows[3], rows[3], (None, "no id here " + words(3, 20), "en", "s1"), (None, None, None, None)]
    return [(i, t, lang, s, len(t or ""), "x", "y") for i, t, lang, s in rows]


@pytest.fixture(scope="session")
def documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
