"""Streaming sources for files that arrive in a directory."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scanlake import filesystem
from scanlake.sources.documents import list_document_files, read_listed_documents
from scanlake.sources.raw_files import LISTING_DDL

_READ_STREAM_OPTIONS = {
    # Cap the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": str(256 * 2**30),
    # By default Spark ignores a file that is a week older than the newest it has seen.
    "maxFileAge": "36500d",
}
# Column metadata key that identifies the raw folder a stream reads from.
_RAW_FOLDER_KEY = "raw_folder"
_LISTING_LOCK = threading.Lock()


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet directory or single Parquet file at ``path`` as a stream."""
    # The file source accepts a directory or a glob, but not a plain file path.
    source_path = (
        path if filesystem.is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )
    return read_glob_stream(spark, source_path, schema)


def read_glob_stream(
    spark: SparkSession, pattern: str, schema: StructType
) -> DataFrame:
    """Read existing and future Parquet files that match a glob pattern as a stream."""
    return (
        spark.readStream.schema(schema).options(**_READ_STREAM_OPTIONS).parquet(pattern)
    )


def stream_folder(
    spark: SparkSession, folder: str, extension: str, progress: str
) -> DataFrame:
    """Stream each scanner file in ``folder`` once, as a document. Files must arrive atomically.

    ``progress`` is a per-stream directory, next to the checkpoint, that tracks discovered files.
    ``folder`` is listed immediately, then polled for as long as :func:`watch_folders` runs.
    """
    folder_uri = filesystem.qualify_path(spark, folder)
    _register_new_files(spark, folder_uri, extension, progress)
    listing_df = (
        spark.readStream.schema(LISTING_DDL)
        .options(**_READ_STREAM_OPTIONS)
        .parquet(progress)
    )
    source_metadata = {_RAW_FOLDER_KEY: [folder_uri, extension, progress]}
    return read_listed_documents(listing_df, folder_uri).withMetadata(
        "file_name", source_metadata
    )


def watch_folders(
    query: StreamingQuery, streams: Sequence[DataFrame], interval: str
) -> None:
    """Poll each stream's raw folder for new files every ``interval`` until ``query`` terminates.

    New files are processed by the next trigger, so latency can be up to two intervals. A failed
    poll is logged, and the next poll picks up the files it missed.
    """
    spark = streams[0].sparkSession
    field_metadata = [field.metadata for stream in streams for field in stream.schema]
    sources = {
        tuple(metadata[_RAW_FOLDER_KEY])
        for metadata in field_metadata
        if _RAW_FOLDER_KEY in metadata
    }
    trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(interval)
    poll_seconds = max(1, trigger.intervalMs() // 1000)

    def poll_folder(folder_uri: str, extension: str, progress: str) -> None:
        # Reporting a query failure is the responsibility of the caller that started the query.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(poll_seconds):
                try:
                    _register_new_files(spark, folder_uri, extension, progress)
                except Exception:
                    logging.getLogger(__name__).exception(
                        "Could not list %s", folder_uri
                    )

    for source in sources:
        threading.Thread(target=poll_folder, args=source, daemon=True).start()


def _register_new_files(
    spark: SparkSession, folder_uri: str, extension: str, progress: str
) -> None:
    """Append newly discovered files to the listing table at ``progress``.

    The stream reads this same table, so a crash cannot leave a file registered but never delivered.
    """
    with _LISTING_LOCK:
        new_files_df = list_document_files(spark, folder_uri, extension)
        if filesystem.exists(spark, progress):
            registered_df = (
                spark.read.schema(LISTING_DDL).parquet(progress).select("path")
            )
            new_files_df = new_files_df.join(
                registered_df.hint("merge"), "path", "left_anti"
            )
            if new_files_df.isEmpty():
                return
        new_files_df.hint("rebalance").write.parquet(progress, mode="append")
