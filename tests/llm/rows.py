"""Small document tables made up for tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, source string, kept string, `n_words` string, `row` string, `digest` string"

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two three four five", "Ünï çødé wörds\tand\x0btabs  here ", "a\nb\na\n \na", "x" * 5000,
    "the same line\n" * 12, "😀 emoji 😀 and   no-break", "All rights reserved. CC BY 4.0", "a <|endoftext|> b ΣΑΣ it's 42",
    "é combined\x1cseparators\x85next", "▁ mark  two  spaces ",
]


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 7))) for _ in range(300)]
    return ["".join(r.choice(words) + r.choice([" "] * 12 + ["\n", ". ", ", "]) for _ in range(r.randint(1, 400))) for _ in range(count)]


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents with columns whose names operators use for themselves, a NULL
    id with a text of its own, and a row that is there twice."""
    rows = [(first + i, t, f"host{i % 3}" if i % 7 else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a text without an id", "host1", None, None, None, None), rows[-1]], SCHEMA)
