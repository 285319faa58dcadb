"""Crosstabs in long format (``row_label``, ``column_label``, ``n``) and wide format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.operators.ranking import top_k_per_group

MAX_PIVOT_COLUMNS = 64
OTHER_LABELS_COLUMN = "other_labels"


def crosstab(cells: DataFrame, group_column: str, total_label: str) -> DataFrame:
    """Build one crosstab per group, with row and column totals and missing cells filled with zero.

    ``cells`` holds counts with non-null labels, possibly several rows per cell. Column labels
    form the header and so must have low cardinality; row labels may have high cardinality.
    """

    def explode_with_total(label_column: str) -> Column:
        return F.explode(F.array_distinct(F.array(label_column, F.lit(total_label))))

    counts_by_row = (
        cells.withColumn("row_label", explode_with_total("row_label"))
        .withColumn("column_label", explode_with_total("column_label"))
        .groupBy(group_column, "row_label", "column_label")
        .agg(F.sum("n").alias("n"))
        .groupBy(group_column, "row_label")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_label", "n"))).alias(
                "counts"
            )
        )
    )
    headers = counts_by_row.where(F.col("row_label") == total_label).select(
        group_column, F.map_keys("counts").alias("header")
    )
    count = F.coalesce(F.try_element_at("counts", "column_label"), F.lit(0))
    return (
        counts_by_row.join(headers, group_column)
        .withColumn("column_label", F.explode("header"))
        .select(group_column, "row_label", "column_label", count.alias("n"))
    )


def get_top_column_labels(
    cells: DataFrame, table_column: str
) -> dict[object, list[str]]:
    """Return the top ``MAX_PIVOT_COLUMNS`` labels by count for each ``table_column`` value."""
    totals = cells.groupBy(table_column, "column_label").agg(F.sum("n").alias("n"))
    top_labels = top_k_per_group(
        totals, [table_column], [F.desc("n"), "column_label"], MAX_PIVOT_COLUMNS
    )
    return dict(
        top_labels.groupBy(table_column)
        .agg(F.sort_array(F.collect_list("column_label")))
        .collect()
    )


def pivot_cells(
    cells: DataFrame, group_column: str, row_name: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot to one row per group and row label, with a column for each of ``labels``.

    If ``labels`` reaches ``MAX_PIVOT_COLUMNS``, the ``other_labels`` map holds the counts of all
    remaining labels. Column names are case-insensitive, so 'high' after 'High' becomes 'high (2)'.
    """
    used_names = {group_column.lower(), row_name.lower(), OTHER_LABELS_COLUMN, ""}
    columns = []
    for label in labels:
        name, suffix = label, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{label} ({suffix})"
        used_names.add(name.lower())
        count = F.when(F.col("column_label") == label, F.col("n")).otherwise(0)
        columns.append(F.sum(count).alias(name))
    if len(labels) >= MAX_PIVOT_COLUMNS:
        overflow_entry = F.when(
            ~F.col("column_label").isin(list(labels)), F.struct("column_label", "n")
        )
        columns.append(
            F.map_from_entries(F.sort_array(F.collect_list(overflow_entry))).alias(
                OTHER_LABELS_COLUMN
            )
        )
    return cells.groupBy(group_column, F.col("row_label").alias(row_name)).agg(*columns)
