"""Small tables of documents; all texts, labels and credentials in these tests are made up."""

from __future__ import annotations

import random

import pytest

from wardline.llm.queries import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int, words: str = "ab cd ef gh ij kl mn op qr st uv wx yz") -> str:
    """``n`` words put together at random from the given syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(words.split(), k=pick.randint(1, 3))) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and very long texts, repeated rows and ids, and every kind of white space."""
    return [
        (1, None), (2, ""), (3, " \t\n\v\f\r "), (4, prose(4, 80)), (5, prose(4, 80)), (5, prose(4, 80)), (6, prose(6, 30_000)),
        (7, "ééé ñ 日本語　x y \x1c z"), (None, prose(4, 80)), (8, prose(4, 80).replace(" ", "\n")), (9, "one two"), (9, "x" * 5000),
        (10, prose(10, 60) + " " + prose(4, 80)), (11, "a a a a a a a a a a a a"), (-3, prose(10, 60)),
    ]


@pytest.fixture
def documents(spark):
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)

    return build


@pytest.fixture
def byte_tokenizer():
    return tokenizer_file("byte_bpe_50k.json")
