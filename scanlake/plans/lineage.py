"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave the setting out. It then gets a
    temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scanlake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output path."""
    return f"{get_checkpoint_dir(spark)}/scanlake/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_measure(
    frame: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """:func:`materialize` ``frame`` and return it with the value of ``agg_expr`` over its rows."""
    # An Observation would avoid this extra pass, but in Spark 4.1 it makes the session
    # unserializable, which breaks every Spark ML model applied in that session afterwards.
    checkpointed_df = materialize(frame)
    ((value,),) = checkpointed_df.agg(agg_expr).collect()
    return checkpointed_df, value


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table, which supports column pruning.

    A checkpoint also retains its plan's size estimate. In a loop, each self-join squares that
    estimate until query planning stalls on the arithmetic. A table reports its actual size.
    """
    path = new_scratch_path(frame.sparkSession, "iteration")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse until the context exits. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
