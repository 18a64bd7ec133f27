from __future__ import annotations

import pytest

KIND = "doc_id long, text string, lang string, source string, doc string, found string"


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents, with columns whose names the operators use inside."""
    prose = " ".join(f"word{i} and thing{i * 7 % 31}" for i in range(40))
    near = prose.replace("word20 ", "other ")
    rows = [
        (1, prose),
        (2, prose),
        (3, near),
        (4, None),
        (5, ""),
        (6, "short text"),
        (7, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"),
        (8, "noise### " * 40),
        (9, "long " + " ".join(f"tail{i}" for i in range(60_000))),
        (10, f"{prose}\nReleased under the MIT License.\n{prose}"),
        (None, prose),
    ]
    return spark.createDataFrame([(i, t, "en", None if i == 6 else f"s{(i or 0) % 3}", "x", "y") for i, t in rows], KIND).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], KIND)


@pytest.fixture(scope="session")
def benchmark(spark):
    """Made-up items: one with a passage of a document, one short, one without text."""
    rows = [(1, "Beta gamma delta epsilon zeta eta theta iota kappa lambda!"), (2, "Short TEXT"), (3, None)]
    return spark.createDataFrame(rows, "item_id long, text string")
