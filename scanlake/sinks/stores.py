"""Incrementally updated tables backed by plain files.

Each update is a batch. Its rows are written to new directories, ``ROOT/TABLE/batch=NAME``, and
committed by an empty marker file, ``ROOT/_commits/NAME``. Readers see only committed batches, so a
job that fails at any point leaves all tables unchanged. A store supports one writer at a time.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanlake import filesystem
from scanlake.operators.frames import empty_frame, group_by_wide_key, union_by_name
from scanlake.operators.joins import lookup_join
from scanlake.plans.parallel import run_concurrently
from scanlake.schemas import BOOLEAN, INT, TEXT, build_struct

_DELETED_COLUMN = "_deleted"
_BUCKET_COLUMN = "bucket"
_SNAPSHOT_SUFFIX = "-snapshot"
_COMPACTED_SUFFIX = f"-compacted{_SNAPSHOT_SUFFIX}"


class _BatchStoreBase(ABC):
    """Directory layout and commit protocol shared by :class:`TableStore` and :class:`RunStore`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new store."""
        batches = self._committed()
        return int(batches[-1].partition("-")[0]) + 1 if batches else 0

    @abstractmethod
    def locations(self, name: str) -> list[str]:
        """Return the directories that hold the table's current data."""

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and uncommitted batch directories, safe to delete while no job is running."""
        in_use = {
            path.rpartition("/batch=")[2].partition("/")[0]
            for path in self.locations(name)
        }
        folders = filesystem.list_names(self.spark, f"{self.root}/{name}", "batch=*")
        all_batches = [folder.removeprefix("batch=") for folder in folders]
        return [
            self._folder(name, batch) for batch in all_batches if batch not in in_use
        ]

    def _committed(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.root}/_commits", "[0-9]*")

    def _folder(self, table: str, batch: str) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def _commit(
        self,
        batch_id: int,
        tables: Mapping[str, DataFrame],
        write_fn: Callable[[DataFrame, str], None],
        suffix: str = "",
    ) -> None:
        # The random token keeps a retry from colliding with files left by a failed attempt.
        batch = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}{suffix}"
        writes = [
            partial(write_fn, df, self._folder(name, batch))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        if batch_id < self.next_batch_id():
            raise FileExistsError(
                f"Another writer has committed batch {batch_id} to {self.root}"
            )
        filesystem.create_marker(self.spark, f"{self.root}/_commits/{batch}")

    def _load(
        self, table: str, folders: Sequence[str], schema: StructType, file_format: str
    ) -> DataFrame:
        schema = build_struct(schema, batch=TEXT)
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        return reader.load(list(folders), file_format, schema)


@dataclass(frozen=True)
class TableSpec:
    """A :class:`TableStore` table definition. Rows are upserted if ``key`` is set, else appended.

    If ``bucket_by`` is set, files are bucketed by a hash of that column. For a keyed table it must
    be one of the key columns.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    n_buckets: int = 16

    def bucket(self) -> Column:
        """Return an expression for a row's bucket ID."""
        return F.pmod(F.hash(self.bucket_by), self.n_buckets).alias(_BUCKET_COLUMN)


def build_changeset(stale_keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a changeset for a keyed table that deletes ``stale_keys`` and then upserts ``rows``."""
    return union_by_name(
        rows.withColumn(_DELETED_COLUMN, F.lit(False)),
        stale_keys.withColumn(_DELETED_COLUMN, F.lit(True)),
    )


class TableStore(_BatchStoreBase):
    """A set of Parquet tables updated together in atomic batches.

    A batch writes only its own rows, so write cost is independent of table size. Keyed tables are
    merged on read, keeping the latest row per key. To bound read cost, they are written in full
    every ``snapshot_every`` batches, and reads start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, TableSpec],
        snapshot_every: int = 32,
    ) -> None:
        super().__init__(spark, root)
        self.tables = tables
        self.snapshot_every = snapshot_every

    def locations(self, name: str) -> list[str]:
        """Return the directories that hold the table's current data, oldest first."""
        batches = self._since(
            _SNAPSHOT_SUFFIX if self.tables[name].key else _COMPACTED_SUFFIX
        )
        return [self._folder(name, batch) for batch in batches]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read the table's current state. Later commits do not affect the returned DataFrame.

        ``only`` filters a bucketed table to the ``bucket_by`` values found in that DataFrame.
        Other buckets are pruned, and other keys are not merged.
        """
        spec = self.tables[name]
        folders = self.locations(name)
        schema = build_struct(
            spec.schema, **{_DELETED_COLUMN: BOOLEAN, _BUCKET_COLUMN: INT}
        )
        versions = self._load(name, folders, schema, "parquet")
        if only is not None:
            filter_keys = only.select(spec.bucket_by).distinct()
            buckets = [
                bucket for (bucket,) in only.select(spec.bucket()).distinct().collect()
            ]
            pruned_df = versions.where(F.col(_BUCKET_COLUMN).isin(buckets))
            versions = lookup_join(
                pruned_df, filter_keys, filter_keys.columns, "left_semi", reread=True
            )
        if not spec.key:
            return versions.select(*spec.schema.names)

        if len(folders) > 1:
            values = F.struct(*versions.drop(*spec.key).columns)
            latest = F.max_by(values, F.struct("batch", ~F.col(_DELETED_COLUMN))).alias(
                "newest"
            )
            versions = group_by_wide_key(versions, spec.key, latest).select(
                *spec.key, "newest.*"
            )
        return versions.where(~F.col(_DELETED_COLUMN)).select(*spec.schema.names)

    def commit(
        self, changes: Mapping[str, DataFrame], batch_id: int | None = None
    ) -> None:
        """Append or upsert a batch of rows into every table. Keys must be unique within the batch."""
        snapshot = len(self._since(_SNAPSHOT_SUFFIX)) >= self.snapshot_every
        rows = {
            name: self._rows_to_write(name, changes[name], snapshot)
            for name in self.tables
        }
        self._commit_rows(rows, batch_id, snapshot)

    def rewrite(self, contents: Mapping[str, DataFrame]) -> None:
        """Like :meth:`commit`, but replace the full contents of keyed tables with the given rows."""
        rows = {
            name: self._rows_to_write(name, contents[name], False)
            for name in self.tables
        }
        self._commit_rows(rows, None, snapshot=True)

    def compact(self) -> None:
        """Compact each table into one directory of well-sized files. No other writer may be running.

        Compaction does not consume a batch ID, so a stream can resume where it stopped.
        """
        if not (committed := self._committed()):
            return
        batch_id, token, *_ = committed[-1].split("-")
        generation = sum(name.startswith(batch_id) for name in committed)
        batch = f"{batch_id}-{token}-z{generation:06d}{uuid.uuid4().hex[:6]}{_COMPACTED_SUFFIX}"
        for name in self.tables:
            rows = self._rows_to_write(name, self.read(name).hint("rebalance"), False)
            _write_parquet(rows, self._folder(name, batch))
        if self._committed() != committed:
            raise FileExistsError(f"Another writer has committed to {self.root}")
        filesystem.create_marker(self.spark, f"{self.root}/_commits/{batch}")

    def _commit_rows(
        self, rows: Mapping[str, DataFrame], batch_id: int | None, snapshot: bool
    ) -> None:
        self._commit(
            self.next_batch_id() if batch_id is None else batch_id,
            rows,
            _write_parquet,
            _SNAPSHOT_SUFFIX if snapshot else "",
        )

    def _rows_to_write(
        self, name: str, changeset: DataFrame, include_unchanged: bool
    ) -> DataFrame:
        spec = self.tables[name]
        columns = [*spec.schema.names, *([spec.bucket()] if spec.bucket_by else [])]
        if not spec.key:
            return changeset.select(columns)
        if _DELETED_COLUMN not in changeset.columns:
            changeset = changeset.withColumn(_DELETED_COLUMN, F.lit(False))
        if include_unchanged:
            key = F.struct(*spec.key).alias("_key")
            existing_df = self.read(name).select(
                "*", key, F.lit(False).alias(_DELETED_COLUMN)
            )
            changeset = union_by_name(
                changeset, existing_df.join(changeset.select(key), "_key", "left_anti")
            )
        return changeset.select(*columns, _DELETED_COLUMN)

    def _since(self, suffix: str) -> list[str]:
        """Return committed batches starting at the last one ending in ``suffix``, or all if none does."""
        batches = self._committed()
        match_indices = [
            index for index, batch in enumerate(batches) if batch.endswith(suffix)
        ]
        return batches[max(match_indices, default=0) :]


def _write_parquet(rows: DataFrame, folder: str) -> None:
    if _BUCKET_COLUMN in rows.columns:
        rows.hint("rebalance", _BUCKET_COLUMN).write.parquet(
            folder, partitionBy=_BUCKET_COLUMN
        )
    else:
        rows.write.parquet(folder)


class RunStore(_BatchStoreBase):
    """Tables partitioned by run, where each run is replaced atomically across all tables.

    In-place partition overwrite would leave stale rows in any table with no new rows for a run,
    and expose partial writes to readers. Instead, each run is read from the latest batch that
    contains it according to the ``anchor`` table, which must have a row for every published run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, StructType],
        anchor: str,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, root)
        self.tables = tables
        self.anchor = anchor
        self.file_format = file_format

    def publish(self, contents: Mapping[str, DataFrame], **options: str) -> None:
        """Replace the runs present in ``contents`` and leave all others unchanged.

        ``options`` are passed to the ``DataFrameWriter`` for the store's file format.
        """

        def write_partitioned(rows: DataFrame, folder: str) -> None:
            writer = rows.write.option("ignoreNullFields", False)
            writer.save(folder, self.file_format, partitionBy="run_date", **options)

        rows = {
            name: contents[name].select(*schema.names)
            for name, schema in self.tables.items()
        }
        self._commit(self.next_batch_id(), rows, write_partitioned)

    def locations(self, name: str) -> list[str]:
        """Return the current partition directory of each run with rows in the table, in date order."""
        latest_batch_by_run = {
            run: batch for batch in self._committed() for run in self._runs_of(batch)
        }
        folders = [
            f"{self._folder(name, latest_batch_by_run[run])}/{run}"
            for run in sorted(latest_batch_by_run)
        ]
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def read(self, name: str) -> DataFrame:
        """Read the table's current rows for all runs."""
        schema = self.tables[name]
        df = self._load(name, self.locations(name), schema, self.file_format)
        return df.select(*schema.names)

    def _runs_of(self, batch: str) -> list[str]:
        return filesystem.list_names(
            self.spark, self._folder(self.anchor, batch), "run_date=*"
        )
