"""Raw documents: one row per file with ``file_name``, ``written_at`` and ``content``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanlake import filesystem
from scanlake.functions.strict_json import is_json, parse_object
from scanlake.functions.text import is_blank, repository_of
from scanlake.operators.frames import (
    empty_frame,
    union_by_name,
    with_column_evaluated_once,
)
from scanlake.plans.lineage import materialize
from scanlake.plans.sizing import get_shuffle_partitions
from scanlake.schemas import DOCUMENT_SCHEMA
from scanlake.sources.raw_files import (
    LISTING_DDL,
    list_level,
    read_contents,
    write_missing,
)


def read_folder(
    spark: SparkSession, folder: str, extension: str | tuple[str, ...]
) -> DataFrame:
    """Read every file in ``folder`` that ends in ``extension``, including hidden and empty files.

    A missing directory returns no rows. Files are listed eagerly on the executors, but opened
    only if a job needs their content. ``.gz`` files are decompressed.
    """
    if not filesystem.exists(spark, folder):
        return empty_frame(spark, DOCUMENT_SCHEMA)
    folder_uri = filesystem.qualify_path(spark, folder)
    return read_listed_documents(
        list_document_files(spark, folder_uri, extension), folder_uri
    )


def list_document_files(
    spark: SparkSession, folder_uri: str, extension: str | tuple[str, ...]
) -> DataFrame:
    """List files ending in ``extension`` in ``folder_uri`` and its ``key=value`` subdirectories.

    The traversal is breadth-first, with each level's subdirectories distributed across tasks.
    """
    folders = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("string").alias("path")
    )
    is_file = F.col("file_name").isNotNull()
    file_listings = []
    while True:
        entries = materialize(
            folders.mapInArrow(partial(list_level, folder_uri, extension), LISTING_DDL)
        )
        file_listings.append(entries.where(is_file))
        subfolders = entries.where(~is_file).select("path")
        if subfolders.isEmpty():
            return union_by_name(*file_listings)
        folders = subfolders.repartition(get_shuffle_partitions(spark), "path")


def read_listed_documents(listing: DataFrame, folder_uri: str) -> DataFrame:
    """Read the documents in a batch or streaming file listing of ``folder_uri``."""

    def read_files(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return read_contents(folder_uri, paths)

    content = F.arrow_udf(read_files, "binary")("path").cast("string").alias("content")
    repartitioned_df = listing.repartition(
        get_shuffle_partitions(listing.sparkSession), "path"
    )
    return repartitioned_df.select("file_name", "written_at", content)


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each document to its own UTF-8 file. Existing files are not overwritten."""
    write_fn = partial(
        write_missing, filesystem.qualify_path(documents.sparkSession, folder)
    )
    documents.select("file_name", "content").mapInArrow(
        write_fn, "file_name string"
    ).count()


def with_repository(documents: DataFrame) -> DataFrame:
    """Add a ``repository`` column derived from the file name."""
    return documents.withColumn("repository", repository_of(F.col("file_name")))


def parse_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Add ``repository`` and the parsed ``document``, which is null for a malformed file."""
    parsed = parse_object(F.col("content"), schema)
    return with_column_evaluated_once(with_repository(documents), "document", parsed)


def is_parsed() -> Column:
    """Return whether a row from :func:`parse_documents` was parsed successfully."""
    return F.col("document").isNotNull()


def defect() -> Column:
    """Return the parse failure reason for a row from :func:`parse_documents`, or null on success."""
    content = F.col("content")
    reason = F.when(is_blank(content), "empty").when(is_json(content), "wrong_shape")
    return F.when(~is_parsed(), reason.otherwise("invalid_json"))
