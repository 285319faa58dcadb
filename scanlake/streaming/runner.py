"""Run streaming jobs that write to a table store, either live or as a backfill."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanlake.operators.batches import build_batch_predicates
from scanlake.plans.lineage import cached, materialize
from scanlake.plans.parallel import run_concurrently
from scanlake.sinks.stores import TableStore, TableSpec
from scanlake.sources.lake import Lake
from scanlake.sources.streams import read_glob_stream, watch_folders


@dataclass(frozen=True)
class StreamJob:
    """A streaming computation and the tables that it maintains.

    Attributes:
        tables: the table specs of the job's store, by table name.
        transform: transforms the input streams into one stream, which runs in update mode.
        changes: maps a micro-batch of that stream to the rows to commit to each table.
        holds_state: whether ``transform`` is a stateful aggregation. If not, a lost partition can
            be recomputed from its source files, so the batch is cached instead of materialized.
    """

    tables: Mapping[str, TableSpec]
    transform: Callable[..., DataFrame]
    changes: Callable[[DataFrame, TableStore], Mapping[str, DataFrame]]
    holds_state: bool = True

    def store(self, spark: SparkSession, path: str) -> TableStore:
        """Return the job's table store at ``path``."""
        return TableStore(spark, path, self.tables)

    def start(
        self, path: str, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint under ``path``.

        If ``every`` is a trigger interval such as '1 minute', the job runs until stopped; otherwise
        it stops after processing all available data. Commits are keyed by batch ID, so they are
        idempotent when Spark retries a micro-batch after a failure.
        """
        store = self.store(streams[0].sparkSession, path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark saves operator state as a batch is evaluated, so evaluate retried batches too.
            with (
                nullcontext(materialize(batch_df))
                if self.holds_state
                else cached(batch_df)
            ) as persisted_df:
                if batch_id >= store.next_batch_id():
                    store.commit(self.changes(persisted_df, store), batch_id)

        writer = self.transform(*streams).writeStream.foreachBatch(write_batch)
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        query = writer.trigger(**trigger_options).start(
            outputMode="update", checkpointLocation=f"{path}/_progress"
        )
        if every:
            watch_folders(query, streams, every)
        return query


def run_until_caught_up(
    job: StreamJob, path: str, lake: Lake, *input_names: str
) -> TableStore:
    """Run a job over all available data, reading the inputs in place, and return its store."""
    job.start(
        path, *[lake.stream(name, path) for name in input_names]
    ).awaitTermination()
    return job.store(lake.spark, path)


def backfill(
    job: StreamJob,
    path: str,
    input_dfs: Sequence[DataFrame],
    arrival_column: str,
    deliveries: int = 2,
) -> TableStore:
    """Backfill a job from existing tables and return its store.

    All rows are staged unchanged in one pass under the new directory ``path``, split by
    ``arrival_column`` into ``deliveries`` partitions. The job processes one partition per run,
    restarting from its checkpoint for the next.
    """
    spark = input_dfs[0].sparkSession
    delivery_number = F.array_position(
        F.array(*build_batch_predicates(input_dfs[0], arrival_column, deliveries)), True
    )
    dfs_by_staging_dir = {
        f"{path}/_landing/{index}": df for index, df in enumerate(input_dfs)
    }

    def stage_input(staging_dir: str) -> None:
        df = dfs_by_staging_dir[staging_dir].withColumn("delivery", delivery_number)
        df.write.parquet(staging_dir, partitionBy="delivery")

    run_concurrently(
        spark, [partial(stage_input, staging_dir) for staging_dir in dfs_by_staging_dir]
    )
    for latest_delivery in range(1, deliveries + 1):
        partition_values = ",".join(map(str, range(1, latest_delivery + 1)))
        streams = [
            read_glob_stream(
                spark,
                f"{staging_dir}/delivery={{{partition_values}}}/*.parquet",
                df.schema,
            )
            for staging_dir, df in dfs_by_staging_dir.items()
        ]
        job.start(path, *streams).awaitTermination()
    return job.store(spark, path)
