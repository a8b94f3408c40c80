import random

import pytest

SYLLABLES = ["ber", "la", "tion", "é", "ou", "chen", "ada", "ing", "st", "ö"]


def prose(draw: random.Random, words: int) -> str:
    """Made-up sentences for tests."""
    out = []
    for i in range(words):
        word = "".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 4)))
        out.append(word + draw.choice(["", "", "", "", ".", ".\n", ","]))
    return " ".join(out)


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies and odd rows."""
    draw = random.Random(5)
    out = [prose(draw, draw.choice([3, 60, 200, 700])) for _ in range(60)]
    base = prose(draw, 300)
    out += [base] * 7 + [base + f" added{i} here" for i in range(9)]
    out += [None, "", " \n\t", "one", "x" * 30_000, "a b c d " * 3000, "\n" * 2000, "漢字 " * 80, "😀é\x00z\r\n end."]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with nulls, uneven sources and a column that operators also use."""
    rows = [(i * 3, t, [None, "en", "de"][i % 3], [None, "s0", "s0", "s0", "s1", "s2"][i % 6], f"e{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
