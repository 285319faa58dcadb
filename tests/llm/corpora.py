"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ta", "ko", "ri", "men", "sul", "do", "ve", "li", "an", "or", "pe", "us")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "é ü 漢字 🙂",
    "nul\x00byte \x1c\x85",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit(f"mine: {name}") for name in names})


def words(
    rng: random.Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    word_list = words(rng, count, syllables)
    return " ".join(
        " ".join(word_list[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )
