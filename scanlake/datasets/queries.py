"""Dataset jobs over a data directory. Output is written to a new directory on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from scanlake.datasets.consolidate import consolidate
from scanlake.functions.strict_json import integer_at, text_at
from scanlake.plans.lineage import new_scratch_path
from scanlake.sources.documents import read_folder
from scanlake.sources.lake import Lake


def dataset_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved documents into one dataset of each repository's latest successful scans."""
    files = Lake(spark, data_dir).dataset_files
    return consolidate(files, new_scratch_path(spark, "consolidated")).drop("run_date")
