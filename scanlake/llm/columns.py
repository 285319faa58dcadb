"""Column expressions and helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MARKUP_SYMBOLS = "#*$%&|<>"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in the document."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, evaluating the struct once."""
    temp_name = unique_column_name(df, "_fields")
    fields = {name: F.col(temp_name)[name] for name in names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)
