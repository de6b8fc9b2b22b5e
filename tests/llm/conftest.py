"""Small tables with odd rows, made up for these tests."""

import random

import pytest

WORDS = [a + b for a in ("ther", "on", "stal", "mir", "ve", "cor", "lun") for b in ("ing", "a", "ed", "is", "o", "um")]
#: Extra columns with names that operators use themselves.
EXTRA = "row bigint, node bigint, print bigint, size bigint, key string, root bigint, band bigint, kept boolean, spans string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and ids."""
    texts = [(1, prose(1, 80), "en", "a"), (1, prose(1, 80), "en", "a"), (2, None, "en", "a"), (3, "", None, None),
             (None, " \t\n", "en", "b"), (None, prose(2, 70), None, "b"), (4, "one", "en", None), (5, "é" * 50, "fr", "c"),
             (6, prose(3, 30_000), "en", "c"), (7, prose(4, 60) + "\n" + prose(5, 60), "en", "b"), (7, "x y", "en", "é")]
    rows = [(i, t, lang, source, None if t is None else len(t), *[None] * 9) for i, t, lang, source in texts]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {EXTRA}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
