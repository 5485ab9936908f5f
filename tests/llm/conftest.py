"""Small document tables for the corpus operators."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

WORDS = ["river", "stone", "light", "Garden", "über", "señal", "window", "42", "the", "of", "and", "a"]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts with exact and near copies, shared passages, and odd rows."""
    pick = random.Random(11)
    write = lambda n: " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", str(pick.randrange(90))]) for _ in range(n))
    passage, docs = write(30), {}
    for i in range(0, 60, 3):
        base = write(pick.randrange(40, 160)) + ("\n" + passage if i % 2 else "")
        near = base.split(" ")
        near[pick.randrange(len(near))] = "changed"
        docs |= {i: base, i + 1: " ".join(near), i + 2: base if i % 4 else write(20) + "\n" + passage.upper()}
    odd = [None, "", " \t\n ", "one", "one", "one two", "x" * 5000, "\n\n\n", "ab " * 3000, passage[:49], "é" * 60, "é" * 61]
    return docs | {100 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), i * 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long")
