"""Small document tables that the tests build: nulls, empty and long texts, repeated rows and
extra columns whose names the operators use too. All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, score int, id string"


def rows_of(texts):
    return [(i, t, "en", None, None, "mine", 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def phrases() -> list[str]:
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma", "dé", "x1", "über", "the", "of"]
    return [" ".join(draw.choices(words, k=n)) for n in (3, 12, 40, 80, 200)]


@pytest.fixture(scope="session")
def texts(phrases) -> list[str | None]:
    long = " ".join(f"w{i % 997} number{i}" for i in range(30_000))
    return [None, "", "  \n", "...", *phrases, phrases[3], phrases[4] + " end", "Intro. " + phrases[4], long, "a", "🙂 é"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = rows_of(texts)
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)  # one row twice


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
