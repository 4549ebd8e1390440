import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n long, key string, findings int, row int"
SYLLABLES = ["ta", "ri", "mon", "sel", "ka", "dor", "vin", "lu", "per", "gash", "ti", "on"]


def prose(rng: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    """Invented words, with a capital and a full stop here and there."""
    made = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3]))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if rng.random() < 0.1 else w for w in made)


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from ``(doc_id, text)`` or longer rows; the other columns have names that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(*r, *(None,) * (8 - len(r))) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Missing ids and texts, blank and one-word texts, equal rows, equal ids, and one very long text."""
    rng = random.Random(5)
    text, long = prose(rng, 120), prose(rng, 30_000)
    return [(1, text), (1, text), (2, None), (None, text), (None, None), (3, ""), (4, " \t\n"), (5, "word"), (5, "other words here"),
            (6, "word"), (7, long), (8, long + " end"), (9, text.upper()), (10, "é ß 漢字   x"), (11, text + " " + prose(rng, 60))]
