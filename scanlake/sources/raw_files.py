"""Executor-side helpers for listing, reading and writing individual files.

Spark's built-in file sources ignore names that start with ``.`` or ``_`` and skip zero-byte
files. ``.github`` is a common repository name and a crashed tool leaves an empty file, so scanner
files are accessed through PyArrow filesystems instead. Directories must be given as full URIs.
"""

from __future__ import annotations

import gzip
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_DDL = "path string, file_name string, written_at timestamp_ntz"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "file_name": pa.string(), "written_at": pa.timestamp("us")}
)
_MAX_BYTES_PER_BATCH = 2**24


def list_level(
    folder: str, extension: str | tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each ``path`` non-recursively; a null path means ``folder`` itself.

    Yields files ending in ``extension``, and ``key=value`` subdirectories with a null ``file_name``.
    """
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        for path in batch["path"].to_pylist():
            entries = [fs.get_file_info(path or root)]
            rows = []
            if entries[0].type == FileType.Directory:
                entries = fs.get_file_info(FileSelector(path or root))
            for entry in entries:
                if entry.is_file and entry.path.endswith(extension):
                    rows.append((entry.path, entry.base_name, entry.mtime_ns // 1000))
                elif entry.type == FileType.Directory and "=" in entry.base_name:
                    rows.append((entry.path, None, None))
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), _LISTING_ARROW_SCHEMA
                )


def read_contents(folder: str, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the bytes of each listed file in size-limited batches."""
    fs, _ = FileSystem.from_uri(folder)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for path in paths.to_pylist():
            with fs.open_input_stream(path, compression=None) as file:
                contents.append(
                    _decompress(file.read()) if path.endswith(".gz") else file.read()
                )
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _MAX_BYTES_PER_BATCH:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
        if contents:
            yield pa.array(contents, pa.binary())


def _decompress(compressed: bytes) -> bytes:
    """Decompress gzip data. Corrupt data is returned as is, to be quarantined when parsing fails."""
    try:
        return gzip.decompress(compressed)
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return compressed


def write_missing(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``file_name`` unless the file exists, and yield the names."""
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            with new_file(folder, name.replace("/", "%2F")) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_name"])


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, unless the target already exists.

    This makes the write safe if a task fails partway through or runs twice.
    """
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        yield file
    if fs.get_file_info(f"{root}/{name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{root}/{name}")
