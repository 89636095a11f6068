"""Small documents made up for these tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string, node string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None, str | None]]:
    long = prose(1, 90)
    words = long.split()
    near = " ".join(words[:45] + ["changed"] + words[46:])
    return [
        (1, long, "a"), (2, near, "a"), (3, long, None), (4, None, "b"), (5, "", "b"), (6, "  \t\n ", "c"), (7, "word", "c"),
        (8, "Word", "c"), (9, prose(2, 3000), "a"), (10, prose(3, 60) + "\n" + long + "\n" + prose(4, 55), "a"),
        (11, "x" * 500, None), (12, "été 中文 " * 30, "b"), (13, prose(5, 60), "b"), (13, prose(5, 60), "b"), (None, prose(6, 60), "a"),
        (None, long, "a"),
    ]


def documents(spark: SparkSession, rows=None) -> DataFrame:
    """The rows as a table, with extra columns named like those the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, len(t or ""), "x", "y", "z") for i, t, s in (texts() if rows is None else rows)], SCHEMA)
