"""Reader for the manifest, the manually maintained list of repositories to scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake import filesystem
from scanlake.functions.text import base_name
from scanlake.schemas import MANIFEST_ENTRY_SCHEMA, build_struct, build_struct_array


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries from a ``.json`` file with a ``repositories`` array or a Parquet table.

    A missing or malformed manifest raises an error. A JSON file without the array returns no rows.
    """
    filesystem.require_path(spark, path, "manifest")
    if not path.endswith(".json"):
        return spark.read.schema(MANIFEST_ENTRY_SCHEMA).parquet(path)
    schema = build_struct(repositories=build_struct_array(MANIFEST_ENTRY_SCHEMA))
    document = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    return document.select(F.inline("repositories"))


def with_name(entries: DataFrame) -> DataFrame:
    """Add ``repository``, the base name of each entry's clone path, or null if it has none."""
    return entries.withColumn("repository", base_name(F.col("path")))


def filter_named_entries(entries: DataFrame) -> DataFrame:
    """Add the ``repository`` column and drop entries where it is null."""
    return with_name(entries).where(F.col("repository").isNotNull())


def get_distinct_repositories(entries: DataFrame) -> DataFrame:
    """Return the distinct ``repository`` names in the manifest."""
    return filter_named_entries(entries).select("repository").distinct()
