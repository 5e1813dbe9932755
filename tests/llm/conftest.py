"""Documents made up for the tests: near copies, shared passages, and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, row_id string, n_shingles string"


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Random words, with copies, near copies, texts that share a passage, and null, empty and very short texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(words, k=n)

    base, passage = prose(120), " ".join(prose(60))
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c d", "a b c d", "x" * 700, "ab " * 400]
    for _ in range(12):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.randint(0, 6)):
            copy[place] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{' '.join(prose(40))} {passage} {' '.join(prose(rng.randint(0, 50)))}" for _ in range(6)]
    texts += [" ".join(prose(rng.randint(3, 200))) for _ in range(20)]
    return texts + texts[9:12]


@pytest.fixture(scope="session")
def docs(spark):
    """The made-up texts with ids, and with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(made_up_texts())], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
