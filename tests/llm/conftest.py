import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table from texts, or from (id, text[, lang[, source]]) rows, on several partitions."""

    def make(rows, extra=False):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        rows = [(*r, *[None] * (4 - len(r)), len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(rows, DOCS).repartition(3)
        if extra:  # names that the operators use inside
            for name in ("key", "id", "body", "rank", "size", "part", "draw", "line", "length", "label", "_dropped"):
                df = df.selectExpr("*", f"'x' AS {name}")
        return df

    return make


@pytest.fixture
def prose():
    """Random made-up words, the same for each seed."""

    def make(n, seed=0, letters="abcdefgh"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))

    return make
