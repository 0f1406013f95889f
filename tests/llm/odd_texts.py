"""Small rows with the awkward cases that every text operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size long"


def odd_rows(seed: int = 1) -> list[tuple]:
    """Null ids and texts, blanks, copies, near copies, one long text and other white space."""
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "kalomiru" for b in ("no", "té", "ß", "x1", "ra.", "Un")]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = text(70), text(120)
    texts = [None, "", " \n\t ", "one", "one", " o n\te", "a b", "A  b", base, base, base.replace(" ", "\n"),
             base.replace(" ", "  ", 3), base + " end", passage, text(30) + " " + passage + " " + text(30),
             passage + "\n" + text(10), text(5) + " " + passage, text(4000), "same line\nsame line\n\nsame line\nx",
             "word " * 300, "a\u00a0b c\x1cd", "x" * 5000, text(49), text(50), "\U0001F600 é ñ"]
    rows = [(i * 3 % 53, t, None, rng.choice(["a", "b", None]), 0, None, None) for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, base, None, "a", None, True, 7), (None, None, None, None, None, None, None)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd rows, with extra columns named like results, over several partitions."""
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
