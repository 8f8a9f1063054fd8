"""Small made-up corpora with the odd rows that every operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key int"


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, long, repeated, nearly repeated and partly shared texts."""
    base, passage = words(1, 120), words(2, 60)
    changed = base.split()
    changed[60] = "changed"
    return [None, "", " \t\n", "one", "One", "two words", base, base, base.upper(), " ".join(changed),
            f"{words(3, 30)} {passage} {words(4, 30)}", f"{words(5, 10)}\n{passage}\n{words(6, 10)}",
            words(7, 3000), "ab " * 400, "ab " * 400 + "end", "É́ ß 日本 😀 \x00 ▁x", "x" * 5000, passage]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with unique ids and columns whose names operators use themselves."""
    rows = [(10 * k + 3, text, None if k % 5 == 0 else "en", "host" if k % 3 else None, None, "clash", 7)
            for k, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Rows that repeat an id and its text, and rows without an id."""
    rows = [(1, "same text", "en", "a", 9, "x", 1)] * 3 + [(None, "same text", None, None, None, None, None)] * 2
    return spark.createDataFrame(rows + [(2, "other text", "en", "a", 10, "y", 2)], SCHEMA)


def by_id(frame, key: str = "id") -> dict:
    """Collected rows by id."""
    return {row[key]: row for row in frame.collect()}
