"""Small made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture()
def docs(spark):
    """A function from texts to a documents table with an extra column whose name an operator also uses."""

    def make(texts, first=0):
        rows = [(first + k, t, "en", "web", len(t or ""), "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture()
def prose():
    """A function that invents a text of ``n`` words."""

    def write(n, seed):
        draw = random.Random(seed)
        common = ["the", "of", "and", "to", "in", "a", "is", "that"]
        word = lambda: draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices(["ta", "re", "min", "os", "el"], k=3))
        return " ".join(word() for _ in range(n)) + "."

    return write
