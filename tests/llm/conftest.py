import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, h long, id string, size long"


def _doc(words, n):
    return " ".join(words.choices(["the", "of", "and", "to", "in", "is", "that", "river", "stone", "cloud", "lamp", "paper",
                                   "garden", "winter", "signal", "copper", "velvet", "harbor"], k=n))


@pytest.fixture(scope="session")
def docs(spark):
    """Invented texts: near and exact copies, shared passages, nulls, empty,
    short and very long texts, and columns whose names operators use inside."""
    words = random.Random(5)
    base = _doc(words, 200)
    texts = [None, "", " \t\n", "One two", "one  TWO", "a", base, base, base.replace(" ", "\n", 1), base.upper(),
             _doc(words, 30_000), "x" * 5000, "Straße 🙂 " * 30, "  　"]
    for _ in range(25):
        changed = base.split(" ")
        changed[words.randrange(200)] = f"w{words.randrange(50)}"
        texts.append(" ".join(changed))
    passage = _doc(words, 40)
    texts += [f"{_doc(words, 60)} {passage}{_doc(words, 20)}" for _ in range(20)]
    texts += ["Mail 4.me@mail.example.com or +1 (499) 555-0100, from 10.0.0.7; card 4111 1111 1111 1111."] * 2  # made up for the test
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, "ä"][i % 4], 1, "r", i, "x", -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
