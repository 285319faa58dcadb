"""Key salting to spread hot keys across multiple partitions.

A hot-key table lists the keys to salt and, in ``_parts``, the number of salt values for each. Rows
on one side of a join get one of their key's salts, and rows on the other are replicated per salt.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.plans.sizing import get_shuffle_partitions

SALT_COUNT_COLUMN = "_parts"
SALT_COLUMN = "_salt"


def find_hot_keys(counts_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose ``count`` exceeds one partition's share, with their salt counts.

    The result has a broadcast hint, which is safe because there are fewer hot keys than partitions.
    """
    rows_per_partition = counts_df.agg(
        F.sum("count") / get_shuffle_partitions(counts_df.sparkSession)
    ).scalar()
    salt_counts_df = counts_df.select(
        *key, F.ceil(F.col("count") / rows_per_partition).alias(SALT_COUNT_COLUMN)
    )
    return F.broadcast(salt_counts_df.where(F.col(SALT_COUNT_COLUMN) > 1))


def row_salt(df: DataFrame) -> Column:
    """Return a hash of the row's values and its source partition ID.

    This spreads even duplicate rows while staying deterministic across task retries. Columns that
    contain maps or variants are excluded because Spark cannot hash them.
    """
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant)", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def add_salt(df: DataFrame, salt_count_col: str = SALT_COUNT_COLUMN) -> DataFrame:
    """Assign each row a ``_salt`` and drop ``salt_count_col``. A null count means a single salt."""
    salt = F.pmod(row_salt(df), salt_count_col)
    return df.withColumn(
        SALT_COLUMN, F.when(F.col(salt_count_col) > 1, salt).otherwise(0)
    ).drop(salt_count_col)


def replicate_per_salt(
    df: DataFrame, salt_count_col: str = SALT_COUNT_COLUMN
) -> DataFrame:
    """Replicate each row once per ``_salt`` value and drop ``salt_count_col``."""
    salts = F.sequence(F.lit(0), or_default(F.col(salt_count_col), 1) - 1)
    return df.withColumn(SALT_COLUMN, F.explode(salts)).drop(salt_count_col)
