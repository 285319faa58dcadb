"""Write the outputs of a one-off job as Parquet tables in a directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scanlake.plans.parallel import run_concurrently
from scanlake.sources.lake import get_table_path


def write_table(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if the table exists."""
    path = get_table_path(folder, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently with :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, folder, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
