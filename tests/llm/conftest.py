"""Small made-up texts with odd rows, for every operator."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, ids int, KEY string"


def made_up(n: int, seed: int = 1) -> list[str]:
    """Texts of invented words."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(300)]
    return [" ".join(r.choice(words) for _ in range(r.randint(12, 90))) for _ in range(n)]


ODD = [None, "", " \n\t ", "one", "…", "12 34", "q" * 70_000, "x y " * 30_000, " " * 70_000 + "end", "🙂 tab\tend\x1c!", "same text here", "same text here"]


@pytest.fixture(scope="session")
def docs(spark):
    """Texts with null, empty and very long ones, repeated rows, null sources and columns whose names clash with results."""
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", None, "f", 1, "k") for k, t in enumerate(ODD + made_up(40))]
    return spark.createDataFrame(rows + rows[10:14] * 2, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
