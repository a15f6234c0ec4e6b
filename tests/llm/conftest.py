import random
import re

import pytest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    text = text or ""
    return re.findall(pattern, text.translate(LOWER) if lower else text)


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: copies, shared lines, odd characters, nulls and ties."""
    rng = random.Random(7)
    vocabulary = ["the", "The", "of", "été", "über", "x" * 40, "Ärger", "a|b", "<b>", "naïve", *(f"w{k}" for k in range(300))]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    common = [line(12) for _ in range(4)]
    texts = []
    for k in range(120):
        own = [line(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if k % 3 == 0:
            own.insert(rng.randint(0, len(own)), rng.choice(common) + rng.choice(["", "  ", "\t"]))
        texts.append("\n".join(own))
    for k in range(30):  # near copies of a few documents
        parts = texts[k % 5].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[3], texts[3].upper(), "", None, " \n\t", "one", "one two", "One  two", "\n\n", "z " * 3000, "a b c"]
    return [(k * 7 % 1000, text, f"src{k % 4}" if k % 9 else None) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, source string").repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows without ids, repeated rows and extra columns whose names the
    operators also use."""
    rows = [(None, "some words here that are long enough", None, 1, "x"), (None, None, "a", 2, "y"), (5, None, "a", 3, "z"),
            (5, "some words here that are long enough", "a", 4, "z"), (5, "some words here that are long enough", "a", 4, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, items string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
