"""Aggregate findings into one row per issue, recording which scans did and did not report it.

This is the only shuffle of the findings archive needed to build issue histories. Each array in a
row has only an entry or two per run, regardless of the number of findings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.severity import severity_rank
from scanlake.operators.frames import group_by_wide_key
from scanlake.operators.joins import lookup_join


def sighting_severity_rank() -> Column:
    """Return a severity rank that sorts each run's most severe sighting first.

    Pass it as the first detail column to :func:`collect_scan_history`.
    """
    return severity_rank(F.lower("severity")).alias("rank")


def collect_scan_history(
    findings: DataFrame, scans: DataFrame, key_cols: Sequence[str], *detail_cols: Column
) -> DataFrame:
    """Group findings by ``key_cols``, which must include ``repository``, into three sorted arrays.

    ``scans``
        The repository's ``run_date`` values in the ``scans`` DataFrame.
    ``seen``
        The distinct structs of ``run_date`` and ``detail_cols`` from the findings.
    ``held``
        The 1-based positions in ``scans`` of the scans that reported one of the findings.
    """
    scan_dates = scans.groupBy("repository").agg(
        F.sort_array(F.collect_set("run_date")).alias("scans")
    )
    sightings = findings.select(
        *key_cols, F.struct("run_date", *detail_cols).alias("sighting")
    )
    seen = F.sort_array(F.collect_set("sighting")).alias("seen")
    issues = group_by_wide_key(sightings, key_cols, seen)
    positions = F.transform(
        "seen.run_date",
        lambda run_date: F.array_position("scans", run_date).cast("int"),
    )
    return lookup_join(issues, scan_dates, ["repository"]).withColumn(
        "held", F.array_distinct(F.array_remove(positions, 0))
    )


def scan_date_at(position: Column) -> Column:
    """Return the scan date at a 1-based position in ``scans``, or null past the end."""
    return F.try_element_at("scans", position)


def sighting_on(run_date: Column) -> Column:
    """Return the first entry of ``seen`` for ``run_date``, which must have at least one."""
    return F.try_element_at(
        "seen", F.array_position("seen.run_date", run_date).cast("int")
    )


def find_consecutive_spans(scan_history: DataFrame) -> DataFrame:
    """Return one row per maximal span of consecutive scans reporting a finding (gaps and islands).

    Adds the span's 1-based chronological ``number`` and its ``first`` and ``last`` scan positions.
    """

    def find_boundaries(offset: int) -> Column:
        return F.array_except(
            "held", F.transform("held", lambda position: position - offset)
        )

    bounds = F.arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    return (
        scan_history.select("*", F.posexplode(bounds).alias("index", "ends"))
        .select("*", (F.col("index") + 1).alias("number"), "ends.*")
        .withColumn("n_runs", (F.col("last") - F.col("first") + 1).cast("bigint"))
        .drop("index", "ends")
    )
