"""The summary report printed at the end of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.severity import RATED_SEVERITIES, UNKNOWN, severity_rank
from scanlake.operators.frames import union_by_name
from scanlake.operators.ranking import top_k_per_group
from scanlake.plans.lineage import materialize
from scanlake.sinks.tables import write_table

# Static report text.
TOTAL_LABEL = "Total vulnerabilities"
HEADINGS = {
    "severity": "By Severity:",
    "tool": "By Tool:",
    "repository": "Top Repositories:",
}
NO_FINDINGS_MESSAGE = "No vulnerabilities found."


def build_summary_entries(findings: DataFrame, top_repositories: int = 10) -> DataFrame:
    """Build one row per report line for each run, numbered within its section, in a single scan."""
    section = F.col("section")
    item = F.col("item")
    group_cols = ["run_date", "section"]
    counts = materialize(
        findings.withColumns(
            {"total": F.lit(TOTAL_LABEL), "tool": F.col("source_tool")}
        )
        .unpivot("run_date", ["total", *HEADINGS], "section", "item")
        .where(
            item.isNotNull()
            & ((section != "severity") | item.isin(*RATED_SEVERITIES, UNKNOWN))
        )
        .groupBy(*group_cols, "item")
        .agg(F.count("*").alias("n"))
    )
    # Window partitions are small: one row per severity or tool in a run.
    section_window = Window.partitionBy(group_cols).orderBy(
        F.when(section == "severity", severity_rank(item)), item
    )
    entries = union_by_name(
        counts.where(section != "repository").withColumn(
            "place", F.row_number().over(section_window)
        ),
        top_k_per_group(
            counts.where(section == "repository"),
            group_cols,
            [F.desc("n"), item],
            top_repositories,
        ),
    )
    indent = F.when(F.col("section") == "total", "").otherwise("  ")
    line = F.format_string("%s%s: %d", indent, item, "n")
    return entries.select(
        "run_date", "section", "place", "item", "n", line.alias("line")
    )


def render_reports(entries: DataFrame) -> DataFrame:
    """Render each run's report ``text`` from the output of :func:`build_summary_entries`."""

    def collect_lines(section: str) -> Column:
        entry = F.when(F.col("section") == section, F.struct("place", "line"))
        return F.sort_array(F.collect_list(entry))["line"]

    blocks = [
        F.concat_ws("\n", F.lit(title), collect_lines(name))
        for name, title in HEADINGS.items()
    ]
    text = F.concat_ws("\n\n", collect_lines("total"), *blocks)
    return entries.groupBy("run_date").agg(text.alias("text"))


def render_latest_report(findings: DataFrame) -> str:
    """Return the latest run's report as a printable string."""
    latest = (
        render_reports(build_summary_entries(findings))
        .orderBy(F.desc("run_date"))
        .first()
    )
    return latest.text if latest else NO_FINDINGS_MESSAGE


def write_summary(findings: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``entries`` table, and write each run's report under ``text``."""
    entries = write_table(output_dir, "entries", build_summary_entries(findings))
    if entries.isEmpty():
        writer = (
            entries.sparkSession.range(1, numPartitions=1)
            .select(F.lit(NO_FINDINGS_MESSAGE))
            .write
        )
    else:
        writer = render_reports(entries).write.partitionBy("run_date")
    writer.text(f"{output_dir}/text")
    return entries
