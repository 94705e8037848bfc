import os

import pytest
from pyspark.sql import functions as F

PROSE = "the river ran past a quiet mill where nobody had ground any corn since the old bridge fell into it".split()


def prose(seed: int, n: int) -> str:
    """Words in an order that depends on the seed, so that two texts share hardly any three in a row."""
    import random

    draw = random.Random(seed)
    return " ".join(draw.choice(PROSE) + draw.choice(["", "", "s", "ing", "ed", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="session")
def make_prose():
    return prose


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made up: empty, missing, blank, repeated, non-Latin and very long texts."""
    long = prose(1, 60_000)
    return [None, "", " \n\t ", "one", "one two", prose(2, 80), prose(2, 80), "日本語 テキスト é é İ ß",
            "ab" * 3000, long, long[:200_000] + " tail", "x\ny\nx\n", "\x00\x01 \x1c a b", None, prose(3, 400)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with odd texts, null ids and sources, a repeated row, and columns named like results."""
    rows = [(None if i == 4 else i, t, ["b", "a", None][i % 3], i) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string, size long").repartition(3)
    return docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("mark", F.lit("own")) \
        .withColumn("kept", F.lit("own")).withColumn("n_tokens", F.lit("own"))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
