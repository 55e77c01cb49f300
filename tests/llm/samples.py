"""Small document tables, made up for the tests, with the rows that tend to break things."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, `print` string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def table(spark, rows):
    """Documents (doc_id, text, lang, source) plus columns whose names clash with results."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
