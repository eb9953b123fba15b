"""Small documents with odd rows, shared by the operator tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Invented texts: NULL, empty, blank, very long, repeated, non-ASCII; NULL ids and sources; a clashing column."""
    rng = random.Random(5)
    base = sentence(rng, 60)
    texts = [None, "", " \n\t ", base, base, base + " end", sentence(rng, 40_000), "Élan ÉLAN élan", "one", base,
             *[sentence(rng, rng.randint(1, 80)) for _ in range(40)]]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
