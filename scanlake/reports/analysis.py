"""Analysis report: findings broken down by repository, severity and source tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.datasets.documents import REQUIRED_COLUMNS
from scanlake.functions.expressions import or_default, sum_if
from scanlake.functions.severity import is_critical, is_priority
from scanlake.operators.crosstab import get_top_column_labels, crosstab, pivot_cells
from scanlake.operators.frames import require_columns, union_with_labels
from scanlake.operators.ranking import top_k_per_group, with_row_number
from scanlake.plans.lineage import materialize
from scanlake.plans.parallel import run_concurrently
from scanlake.schemas import DEPENDENCY_TOOL
from scanlake.sinks.tables import write_table

# Report labels, in Spanish as the report's readers expect.
TOTAL_LABEL = "Total General"
UNKNOWN_SEVERITY_LABEL = "Desconocida"
CRITICAL_LABEL = "Críticas"
HIGH = "Altas"
PRIORITY_TOTAL_LABEL = "Total (Críticas + Altas)"
NOT_AVAILABLE = "N/A"

# Columns and sort order of the critical detail table.
DETAIL_COLUMNS = (
    "vulnerability_id",
    "repository",
    "location",
    "description",
    "package_name",
)
_DETAIL_SORT_KEYS = (
    "repository",
    "vulnerability_id",
    "location",
    "description",
    "package_name",
)

# Maps each section to its row dimension and the label of its total column.
_SECTIONS = {
    "severity_tool": ("severity", TOTAL_LABEL),
    "repos": ("repository", TOTAL_LABEL),
    "top_repo": ("repository", TOTAL_LABEL),
    "top3": ("repository", TOTAL_LABEL),
    "priority": ("repository", PRIORITY_TOTAL_LABEL),
}


def build_analysis_cells(findings_df: DataFrame) -> DataFrame:
    """Return one row per cell of each run's report, scanning the findings once for all sections."""
    severity = or_default(F.col("severity"), UNKNOWN_SEVERITY_LABEL).alias("severity")
    counts_df = materialize(
        findings_df.groupBy("run_date", "repository", "source_tool", severity).agg(
            F.count("*").alias("n")
        )
    )
    dependency_counts_df = counts_df.where(F.lower("source_tool") == DEPENDENCY_TOOL)
    repo_counts_df = dependency_counts_df.groupBy("run_date", "repository").agg(
        F.sum("n").alias("n")
    )
    top3_df = top_k_per_group(
        repo_counts_df, ["run_date"], [F.desc("n"), "repository"], 3
    )
    # Safe to broadcast: at most three rows per run.
    top3_counts_df = dependency_counts_df.join(
        F.broadcast(top3_df), ["run_date", "repository"], "left_semi"
    )
    tool_counts_df = counts_df.where(F.col("source_tool").isNotNull())

    sections = {
        "severity_tool": _with_totals(
            _select_cells(tool_counts_df, "severity", F.col("source_tool"))
        ),
        "repos": _select_cells(repo_counts_df, "repository", F.lit(TOTAL_LABEL)),
        "top_repo": _select_cells(
            top3_df.where(F.col("place") == 1), "repository", F.lit(TOTAL_LABEL)
        ),
        "top3": _with_totals(
            _select_cells(top3_counts_df, "repository", F.col("severity"))
        ),
        "priority": _build_priority_cells(counts_df),
    }
    cells = union_with_labels("section", sections)
    return cells.select("run_date", "section", "row_label", "column_label", "n")


def list_critical_findings(findings_df: DataFrame) -> DataFrame:
    """Return the distinct critical findings of each run, numbered from 0 in display order.

    Nulls are filled with 'N/A' after deduplication, so a null and a literal 'N/A' are both kept.
    """
    require_columns(findings_df, ["run_date", "severity", *DETAIL_COLUMNS])
    critical_df = (
        findings_df.where(is_critical(F.col("severity")))
        .select("run_date", *DETAIL_COLUMNS)
        .distinct()
        .fillna(NOT_AVAILABLE)
    )
    numbered_df = with_row_number(
        critical_df, ["run_date"], _DETAIL_SORT_KEYS, "row_index", start=0
    )
    return numbered_df.select("run_date", "row_index", *DETAIL_COLUMNS)


def write_analysis(findings_df: DataFrame, output: str) -> DataFrame:
    """Write the report to the ``output`` directory and return its ``cells`` table.

    The directory also contains one wide table per section and ``critical_detail``.

    Raises:
        MissingColumnsError: Lists all missing columns. Raised before anything is written.
    """
    require_columns(findings_df, ["run_date", *REQUIRED_COLUMNS])
    spark = findings_df.sparkSession

    def write_sections() -> DataFrame:
        cells = write_table(output, "cells", build_analysis_cells(findings_df))
        labels = get_top_column_labels(cells, "section")
        write = partial(_write_section, cells, output)
        run_concurrently(
            spark, [partial(write, name, labels.get(name, [])) for name in _SECTIONS]
        )
        return cells

    def write_detail() -> DataFrame:
        detail_df = list_critical_findings(findings_df).orderBy("run_date", "row_index")
        return write_table(output, "critical_detail", detail_df)

    cells, _ = run_concurrently(spark, [write_sections, write_detail])
    return cells


def compute_tool_shares(findings_df: DataFrame) -> DataFrame:
    """Return each tool's share of a run's findings and the share of those rated critical or high."""
    is_total = F.grouping("source_tool") == 1
    counts_df = (
        findings_df.where(F.col("source_tool").isNotNull())
        .groupingSets(
            [["run_date", "source_tool"], ["run_date"]], "run_date", "source_tool"
        )
        .agg(
            F.when(is_total, TOTAL_LABEL)
            .otherwise(F.col("source_tool"))
            .alias("label"),
            F.count("*").alias("n_findings"),
            F.count_if(is_priority(F.col("severity"))).alias("n_priority"),
        )
    )
    # Each window holds one row per tool plus the total row, which has the largest count.
    run_total = F.max("n_findings").over(Window.partitionBy("run_date"))
    return counts_df.select(
        "run_date",
        F.col("label").alias("source_tool"),
        "n_findings",
        "n_priority",
        (F.col("n_findings") / run_total).alias("tool_share"),
        (F.col("n_priority") / F.col("n_findings")).alias("priority_share"),
    )


def _select_cells(
    counts_df: DataFrame, row_dimension: str, column_label: Column
) -> DataFrame:
    labels = F.col(row_dimension).alias("row_label"), column_label.alias("column_label")
    return counts_df.select("run_date", *labels, "n")


def _with_totals(cells: DataFrame) -> DataFrame:
    return crosstab(cells, "run_date", TOTAL_LABEL)


def _build_priority_cells(counts_df: DataFrame) -> DataFrame:
    critical = is_critical(F.col("severity"))
    return (
        counts_df.where(is_priority(F.col("severity")))
        .groupBy("run_date", F.col("repository").alias("row_label"))
        .agg(
            sum_if(critical, "n").alias(CRITICAL_LABEL),
            sum_if(~critical, "n").alias(HIGH),
            F.sum("n").alias(PRIORITY_TOTAL_LABEL),
        )
        .unpivot(["run_date", "row_label"], None, "column_label", "n")
    )


def _write_section(
    cells: DataFrame, output: str, section: str, labels: list[str]
) -> None:
    """Write a section as a wide table: severities sorted by name, repositories by descending total."""
    row_dimension, total_label = _SECTIONS[section]
    cells = cells.where(F.col("section") == section)
    labels = [label for label in labels if label != total_label]
    pivoted_df = pivot_cells(cells, "run_date", row_dimension, [*labels, total_label])
    sort_key = (
        F.col(row_dimension) == TOTAL_LABEL
        if row_dimension == "severity"
        else F.desc(total_label)
    )
    write_table(
        output, section, pivoted_df.orderBy("run_date", sort_key, row_dimension)
    )
