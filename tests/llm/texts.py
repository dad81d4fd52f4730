"""Small documents made up for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{k % 977} of," for k in range(30_000))


def made_up_texts(seed: int = 3, n: int = 40) -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, null, empty, blank-only and very long texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéñß", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(n)]
    texts += [texts[0], texts[1], texts[2] + " end", None, "", " \t\n\x0b ", "one", LONG, LONG, "It's 12 ROCK'S.\nIt's 12 ROCK'S.\n%%%"]
    return list(enumerate(texts))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with a further column whose name operators use themselves."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, length string")
