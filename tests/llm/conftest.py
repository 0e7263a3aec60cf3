"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Plain, copied, nearly copied, repeated, empty, null, short, long and non-ASCII texts."""
    rng = random.Random(5)
    rows: dict[int, str | None] = {i: invented_text(rng, rng.randint(40, 200)) for i in range(40)}
    passage = invented_text(rng, 60)
    for i in range(40, 50):
        rows[i] = f"{invented_text(rng, 30)} {passage} {invented_text(rng, 30)}"
    for i in range(50, 60):
        copy = rows[3].split()
        copy[i - 50] = "changed"
        rows[i] = " ".join(copy)
    rows |= {60: rows[3], 61: rows[3].upper(), 62: "", 63: None, 64: "one two", 65: "one two", 66: "  \n\t ", 67: "ab " * 3000}
    rows |= {68: "日本語のテキスト " * 40, 69: "é" * 150, 70: "don't  we'll 'tis\n\nx 12½ <|endoftext|>"}
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table, with columns whose names operators use for their results."""
    rows = [(i, text, "en", 0.5, [1]) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, spans array<int>")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
