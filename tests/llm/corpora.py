"""Small made-up document tables for the operators' tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, lang string, n int, word string, `slice` string, bucket int, id string"


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, lang, 1, "w", None, 2, "x") for i, t, lang in rows], SCHEMA).repartition(3)


def odd_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Null ids, texts and languages, empty and blank texts, repeated rows, ids with two texts, and very long ones."""
    return [
        (None, "some text here, some text here", None), (None, None, None), (1, "same row", "en"), (1, "same row", "en"),
        (2, "first", ""), (2, "second one", "de"), (3, "", "en"), (4, " \n\t ", "en"), (5, "long" * 5000, "fr"),
        (6, "x y " * 3000, "fr"), (7, "\x00 ▁▁a <s> </s> \U0001f600 ,,;;\x0b end", "a\tb"), (8, "ÀÉÿ×÷ straße", "de"),
    ]


def spoken(seed: int, texts: int, words: list[str], marks: str = ".,;:!?\n\t ") -> list[tuple[int, str, str]]:
    """Texts of random words, early ones of the list far more often, with a mark here and there."""
    rng = random.Random(seed)
    out = []
    for i in range(texts):
        some = [words[min(int(rng.expovariate(4 / len(words))), len(words) - 1)] for _ in range(rng.randint(1, 120))]
        out.append((100 + i, "".join(w + (rng.choice(marks) if rng.random() < 0.15 else " ") for w in some), rng.choice(["en", "de"])))
    return out
