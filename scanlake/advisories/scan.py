"""The dependency stage: build a report for each SBOM and reconcile reports with advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.advisories.feed import get_active_advisories
from scanlake.advisories.matching import (
    MATCH_KEY,
    join_candidate_advisories,
    extract_installed_packages,
    is_affected,
)
from scanlake.datasets.reader import next_run_folder
from scanlake.functions.expressions import array_length, null_string, or_empty_array
from scanlake.functions.text import null_if_empty
from scanlake.functions.times import timestamp_ntz_literal, utc_now
from scanlake.mining import normalize
from scanlake.operators.frames import union_by_name
from scanlake.operators.joins import lookup_join, anti_join_by_key
from scanlake.plans.lineage import materialize
from scanlake.schemas import DEPENDENCY_TOOL, DOCUMENT_SCHEMA
from scanlake.sinks.stores import TableStore, TableSpec
from scanlake.sinks.tables import write_tables
from scanlake.sources.documents import with_repository
from scanlake.sources.lake import Lake


def report_cache(spark: SparkSession, path: str) -> TableStore:
    """Open the store that caches the ``reports`` written by :func:`scan_sboms`."""
    return TableStore(spark, path, {"reports": TableSpec(DOCUMENT_SCHEMA)})


def run_dependency_stage(lake: Lake, output_dir: str) -> DataFrame:
    """Run :func:`scan_sboms` on a lake. Calls with the same ``output_dir`` share a report cache."""
    cache = report_cache(lake.spark, f"{output_dir}/cache")
    run_dir = next_run_folder(lake.spark, output_dir)
    advisories = get_active_advisories(lake.advisories)
    return scan_sboms(
        lake.checked_sboms, lake.grype_reports, advisories, cache, run_dir
    )


def scan_sboms(
    sboms: DataFrame,
    reports: DataFrame,
    advisories: DataFrame,
    cache: TableStore,
    output_dir: str,
) -> DataFrame:
    """Produce findings for every SBOM and return one summary row per SBOM with their origin.

    A report with the same file name in ``reports`` or the cache is reused, even if it is stale or
    malformed. The remaining SBOMs are matched against ``advisories`` and their reports are cached,
    so a rerun scans nothing. Any of these with a ``defect`` fails instead and gets no report, so it
    is scanned once fixed. ``findings`` and ``step_results`` are written to ``output_dir``.
    """
    sboms = with_repository(
        sboms
        if "defect" in sboms.columns
        else sboms.withColumn("defect", null_string())
    )
    cache_misses = anti_join_by_key(
        sboms, union_by_name(reports, cache.read("reports")), ["file_name"]
    )
    cache_misses = materialize(cache_misses.select("file_name", "repository", "defect"))
    readable = cache_misses.where(F.col("defect").isNull())
    if not readable.isEmpty():
        repositories = readable.select("repository").distinct()
        sboms_to_scan = lookup_join(
            sboms, repositories, ["repository"], "left_semi", reread=True
        )
        report_requests = readable.withColumn(
            "written_at", timestamp_ntz_literal(utc_now())
        )
        cache.commit(
            {"reports": build_reports(report_requests, sboms_to_scan, advisories)}
        )

    # Read new reports back from the cache so that this run and the next produce the same counts.
    cached_reports = cache.read("reports").join(reports, "file_name", "left_anti")
    sbom_metadata = (
        sboms.select(
            "file_name", array_length(F.col("artifacts.id")).alias("n_packages")
        )
        .join(
            cache_misses.select("file_name", F.lit("scan").alias("origin")),
            "file_name",
            "left",
        )
        .fillna({"origin": "cache"})
    )
    scanned = union_by_name(
        normalize.scan_reports(union_by_name(reports, cached_reports)),
        get_unreadable_sboms(cache_misses),
    )
    scanned = materialize(scanned.join(sbom_metadata, "file_name"))
    outcomes = normalize.with_outcome(scanned)
    tables = write_tables(
        output_dir,
        bills=outcomes.select(
            "file_name", "origin", "status", "n_packages", "n_findings"
        ),
        findings=normalize.findings_of(scanned),
        step_results=normalize.steps_of(scanned),
    )
    return tables["bills"]


def reconcile_reports(
    sboms: DataFrame, reports: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Compare the findings in valid reports with the advisory matches for each repository's SBOM."""
    key_cols = ["repository", "vulnerability_id", "package_name", "installed_version"]
    repos_with_sbom = with_repository(sboms).select("repository").distinct()
    scanned = normalize.scan_reports(reports).where(F.col("defect").isNull())
    valid_reports = materialize(scanned.join(repos_with_sbom, "repository"))

    reported = normalize.findings_of(valid_reports).select(
        *key_cols, F.lit("reported").alias("verdict")
    )
    verdicts = join_candidate_advisories(
        extract_installed_packages(sboms), advisories
    ).select(*key_cols, "verdict")
    matched = lookup_join(
        verdicts, valid_reports.select("repository").distinct(), ["repository"]
    )

    flags = ("reported", "affected", "undecided")
    state = (
        F.when(F.col("affected") & F.col("reported"), "confirmed")
        .when(F.col("affected"), "missed")
        .when(F.col("undecided"), "undecided")
        .otherwise("report_only")
    )
    return (
        union_by_name(reported, matched)
        .groupBy(key_cols)
        .agg(*[F.bool_or(F.col("verdict") == flag).alias(flag) for flag in flags])
        .where(F.col("reported") | F.col("affected"))
        .select(*key_cols, state.alias("state"))
    )


def get_unreadable_sboms(sboms: DataFrame) -> DataFrame:
    """Return SBOMs with a ``defect`` as scanned-file rows that failed the dependency stage."""
    invalid_sboms = sboms.where(F.col("defect").isNotNull())
    return invalid_sboms.select(
        F.lit(DEPENDENCY_TOOL).alias("source_tool"), "file_name", "repository", "defect"
    )


def build_reports(
    report_requests: DataFrame, sboms: DataFrame, advisories: DataFrame
) -> DataFrame:
    """Build a JSON report for each requested ``file_name``, ``written_at`` and ``repository``.

    Only 'affected' matches are included. Duplicate entries for a package are deduplicated by
    keeping the one whose path sorts first.
    """
    packages = extract_installed_packages(sboms, "id", "locations")
    fix_state = F.when(F.col("fixed_version").isNull(), "not-fixed").otherwise("fixed")
    fix = F.struct(F.col("fix_versions").alias("versions"), fix_state.alias("state"))
    match = F.struct(
        F.struct(
            F.col("vulnerability_id").alias("id"),
            F.initcap("severity").alias("severity"),
            "description",
            F.col("cwe_ids").alias("cweIds"),
            fix.alias("fix"),
        ).alias("vulnerability"),
        F.struct(
            "id",
            F.col("package_name").alias("name"),
            F.col("installed_version").alias("version"),
            F.col("ecosystem").alias("type"),
            "locations",
        ).alias("artifact"),
    )
    path = null_if_empty(F.get("locations", 0)["path"])
    dedup_order = F.struct(path.isNull(), path, "file_name", "artifact_index")
    matches = (
        join_candidate_advisories(
            packages, advisories, "description", "cwe_ids", "fix_versions"
        )
        .where(is_affected())
        .groupBy(*MATCH_KEY)
        .agg(F.min_by(match, dedup_order).alias("match"))
        # A report is one document. Its size is proportional to its SBOM, which already fits in a row.
        .groupBy("repository")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )
    source = F.struct(F.col("written_at").cast("string").alias("written_at")).alias(
        "source"
    )
    content = F.to_json(
        F.struct(source, or_empty_array(F.col("matches")).alias("matches"))
    )
    reports = report_requests.join(matches, "repository", "left")
    return reports.select("file_name", "written_at", content.alias("content"))
