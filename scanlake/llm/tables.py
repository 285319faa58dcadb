"""Load corpus tables and their reference SQL queries."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scanlake.sources.lake import get_table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic)
    or ``pages`` (page_id, url, html). Extra columns are passed through unchanged."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_reference_sql(name: str) -> str:
    """Load a DuckDB query that computes an expected result independently of the Spark code."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")
