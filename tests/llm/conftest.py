"""Small tables of texts for the training-data operators, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, bands string, load int, part string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeghiklmnorstu") for _ in range(r.randint(2, 9))) for _ in range(words))


def document(doc_id: int, text: str | None) -> tuple:
    return doc_id, text, None, None, None if text is None else len(text), "x", 1, "y"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, short, long, repeated and nearly repeated texts."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return {
        1: base, 2: base, 3: " ".join(near), 4: None, 5: "", 6: " \t\n ", 7: "one two", 8: "One TWO", 9: prose(2, 20_000),
        10: "again and again, said the bird over there. " * 40, 11: "line one\nline one\n" + prose(3, 60) + "\nline one",
        12: base + " " + prose(4, 200), 13: "x  y ▁ z <s> é漢😀 " + prose(5, 30), 14: prose(6, 30),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([document(i, t) for i, t in texts.items()], DOCUMENT)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
