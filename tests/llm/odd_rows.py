"""Small documents tables with odd rows. All texts are made up for these tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_words(rng: random.Random, size: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(size)]


def odd_documents() -> list[tuple]:
    """Null and empty texts, odd white space, repeated lines, copies, ties and one very long text."""
    rng = random.Random(5)
    base = random_words(rng, 120)
    edited = base[:60] + ["changed"] + base[61:]
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        "a\x1cb c\x85d   é ü",
        "same line\nsame line\nsame line \n\n\nsame line",
        " ".join(base),
        " ".join(base),
        "\n".join(base),
        " ".join(edited),
        " ".join(base[20:90] + random_words(rng, 50)),
        "tick tock " * 40,
        "# $ % & | < > * ###",
        "日本語 текст слова ελληνικά",
        " ".join(random_words(rng, 40_000, 30_000)),
        " ".join(random_words(rng, 30)),
    ]
    rows = [
        (i, t, None if i % 5 == 1 else "en", None if i % 4 == 3 else f"s{i % 3}", len(t or "") or None)
        for i, t in enumerate(texts)
    ]
    return rows


def odd_table(spark, rows=None):
    """The rows with extra columns whose names could clash with computed ones."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    clashing = ["n_words", "kept", "shard", "score", "size", "words", "id", "position", "length"]
    return df.select("*", *(F.lit("extra").alias(c) for c in clashing))
