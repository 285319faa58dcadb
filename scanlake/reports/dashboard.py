"""Build and publish the dashboard tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.datasets.dataset import Dataset
from scanlake.functions.expressions import lookup, sum_if
from scanlake.functions.severity import RATED_SEVERITIES
from scanlake.ledger.runs import summarize_runs
from scanlake.operators.frames import require_columns, union_by_name
from scanlake.operators.ranking import top_k_per_group, with_row_number
from scanlake.plans.lineage import materialize
from scanlake.schemas import (
    DATE,
    FINDING_SCHEMA,
    INT,
    LONG,
    RUN_SUMMARY_SCHEMA,
    TEXT,
    build_struct,
    select_fields,
)
from scanlake.sinks.stores import RunStore

# Display labels, in Spanish as the dashboard's users expect. Unmapped items are shown unchanged.
LABELS = {
    "severity": {
        "critical": "Crítica",
        "high": "Alta",
        "medium": "Media",
        "low": "Baja",
    },
    "type": {"dependency": "Dependencia", "code": "Código"},
}
FINDING_HEADERS = {
    "repository": "Repositorio",
    "package_name": "Paquete",
    "severity": "Severidad",
    "description": "Descripción",
    "detected_at": "Detectado en",
}
STEP_HEADERS = {
    "repo_name": "Nombre del Repo",
    "step_name": "Nombre del Paso",
    "status": "Estado",
    "output_path": "Ruta de Salida",
    "error_message": "Mensaje de Error",
}

# Maps each panel that counts findings to its grouping column.
_PANEL_GROUP_COLUMNS = {
    "severity": "severity",
    "repository": "repository",
    "type": "type",
    "package": "package_name",
}
PANELS = ("kpi", *_PANEL_GROUP_COLUMNS)
_BAR_CHART_PANEL = "severity_by_repo"
_LATEST_COLUMNS = ("repository", "package_name", "severity", "description")

_PANEL_SCHEMA = build_struct(
    run_date=DATE, panel=TEXT, item=TEXT, label=TEXT, n=LONG, place=LONG
)
_TABLE_SCHEMAS = {
    **dict.fromkeys(PANELS, _PANEL_SCHEMA),
    "severity_by_repo": build_struct(
        run_date=DATE,
        repository=TEXT,
        **{f"n_{level}": LONG for level in (*RATED_SEVERITIES, "other", "total")},
    ),
    "latest_findings": build_struct(
        build_struct(run_date=DATE, place=INT),
        select_fields(FINDING_SCHEMA, *_LATEST_COLUMNS, "detected_at"),
    ),
    "run_summary": RUN_SUMMARY_SCHEMA,
    "steps": build_struct(run_date=DATE, **dict.fromkeys(STEP_HEADERS.values(), TEXT)),
}


def build_panel_items(
    findings_df: DataFrame,
    top_packages: int = 10,
    labels: Mapping[str, Mapping[str, str]] = LABELS,
) -> DataFrame:
    """Return each run's panel items, ranked by descending count, in one pass over the findings."""
    return _rank_panel_items(_count_by_panel(findings_df), top_packages, labels)


def _count_by_panel(findings_df: DataFrame) -> DataFrame:
    """Count findings as ``n`` per run, ``panel`` and ``item``, plus ``rating`` for the bar chart."""
    panel = F.col("panel")
    group_cols = _PANEL_GROUP_COLUMNS | {_BAR_CHART_PANEL: "repository"}
    item_cols = [F.col(group_col).alias(name) for name, group_col in group_cols.items()]
    rating = F.when(panel == _BAR_CHART_PANEL, F.col("rating")).alias("rating")
    return materialize(
        findings_df.select("run_date", F.col("severity").alias("rating"), *item_cols)
        .unpivot(["run_date", "rating"], None, "panel", "item")
        .where(F.col("item").isNotNull() | panel.isin("repository", _BAR_CHART_PANEL))
        .groupBy("run_date", "panel", "item", rating)
        .agg(F.count("*").alias("n"))
    )


def _rank_panel_items(
    counts_df: DataFrame,
    top_packages: int = 10,
    labels: Mapping[str, Mapping[str, str]] = LABELS,
) -> DataFrame:
    panel, item = F.col("panel"), F.col("item")
    panel_counts_df = counts_df.where(panel != _BAR_CHART_PANEL).drop("rating")
    group_by = ["run_date", "panel"]
    order_by = [F.desc("n"), item]
    non_package_df = panel_counts_df.where(item.isNotNull() & (panel != "package"))
    ranked_df = union_by_name(
        with_row_number(
            union_by_name(_compute_kpis(panel_counts_df), non_package_df),
            group_by,
            order_by,
            "place",
        ),
        top_k_per_group(
            panel_counts_df.where(panel == "package"), group_by, order_by, top_packages
        ),
    )
    label_exprs = [
        F.when(panel == name, lookup(item, mapping)) for name, mapping in labels.items()
    ]
    return ranked_df.withColumn("label", F.coalesce(*label_exprs, item)).select(
        *_PANEL_SCHEMA.names
    )


def count_severities(findings_df: DataFrame) -> DataFrame:
    """Return one wide row of severity counts per run and repository, excluding null severities."""
    return _sum_severities(findings_df.withColumn("n", F.lit(1)))


def _sum_severities(counts_df: DataFrame) -> DataFrame:
    severity = F.col("severity")
    return (
        counts_df.where(severity.isNotNull())
        .groupBy("run_date", "repository")
        .agg(
            *[
                sum_if(severity == level, "n").alias(f"n_{level}")
                for level in RATED_SEVERITIES
            ],
            sum_if(~severity.isin(*RATED_SEVERITIES), "n").alias("n_other"),
            F.sum("n").alias("n_total"),
        )
    )


def get_latest_findings(findings_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recently detected findings of each run."""
    latest_df = top_k_per_group(
        findings_df, ["run_date"], [F.desc("detected_at"), *_LATEST_COLUMNS], k
    )
    return latest_df.select("run_date", "place", *_LATEST_COLUMNS, "detected_at")


def with_display_headers(df: DataFrame) -> DataFrame:
    """Rename the columns of a findings or steps table to their display headers."""
    return df.withColumnsRenamed(FINDING_HEADERS | STEP_HEADERS)


def open_dashboard_store(spark: SparkSession, path: str) -> RunStore:
    """Open the dashboard store, which has one table per panel plus four that are displayed as is."""
    return RunStore(spark, path, _TABLE_SCHEMAS, anchor="run_summary")


def refresh_dashboard(dataset: Dataset, path: str) -> RunStore:
    """Rebuild all tables for the dataset's runs in a single publish, leaving other runs unchanged.

    Raises:
        MissingColumnsError: Lists all missing columns. Raised before anything is written.
    """
    findings_df = dataset.findings
    require_columns(
        findings_df,
        ["run_date", "detected_at", *_PANEL_GROUP_COLUMNS.values(), *_LATEST_COLUMNS],
    )
    counts_df = _count_by_panel(findings_df)
    items_df = materialize(_rank_panel_items(counts_df))
    repo_counts_df = counts_df.where(
        F.col("panel") == _BAR_CHART_PANEL
    ).withColumnsRenamed({"item": "repository", "rating": "severity"})
    store = open_dashboard_store(findings_df.sparkSession, path)
    store.publish(
        {
            **{name: items_df.where(F.col("panel") == name) for name in PANELS},
            "severity_by_repo": _sum_severities(repo_counts_df),
            "latest_findings": get_latest_findings(findings_df),
            "run_summary": summarize_runs(
                dataset.step_results, repo_counts_df, dataset.spans, "n"
            ),
            "steps": with_display_headers(dataset.step_results),
        }
    )
    return store


def read_panels(store: RunStore) -> DataFrame:
    """Read all panel tables from the store into a single DataFrame."""
    return union_by_name(*[store.read(name) for name in PANELS])


def _compute_kpis(counts_df: DataFrame) -> DataFrame:
    is_repo_panel = F.col("panel") == "repository"
    is_severity_panel = F.col("panel") == "severity"
    return (
        counts_df.groupBy("run_date")
        .agg(
            sum_if(is_repo_panel, "n").alias("total"),
            sum_if(is_severity_panel & (F.col("item") == "critical"), "n").alias(
                "critical"
            ),
            sum_if(is_severity_panel & (F.col("item") == "high"), "n").alias("high"),
            F.count_if(is_repo_panel & F.col("item").isNotNull()).alias("repositories"),
        )
        .unpivot("run_date", None, "item", "n")
        .withColumn("panel", F.lit("kpi"))
    )
