"""Scan planning: manifest loading, build system detection, coverage and pending stages."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default
from scanlake.functions.text import is_blank
from scanlake.ledger.calls import STAGES, call_failed, latest_call_value, stage_for_step
from scanlake.operators.frames import union_with_labels
from scanlake.sinks.tables import write_tables
from scanlake.sources.documents import with_repository
from scanlake.sources.lake import Lake
from scanlake.sources.manifest import filter_named_entries, with_name

# LIKE patterns for root-level files that identify a repository's language. The first match wins.
LANGUAGE_MARKERS = {
    "java": ("pom.xml", "build.gradle", "build.gradle.kts"),
    "python": ("pyproject.toml", "requirements.txt", "Pipfile", "%.py"),
}
# Root-level files that determine the build command. The first match wins.
BUILD_MARKERS = {
    "mvn compile -DskipTests -q": ("pom.xml",),
    "./gradlew compileJava -x test -q": ("gradlew", "gradlew.bat"),
    "gradle compileJava -x test -q": ("build.gradle", "build.gradle.kts"),
}
QUERY_SUITE_SUFFIX = "-code-scanning.qls"
NO_LANGUAGE_MESSAGE = "No supported language detected"


def summarize_manifest(entries: DataFrame) -> DataFrame:
    """Return one row per repository name, flagging missing or conflicting clone URLs."""
    url = F.when(~is_blank(F.col("url")), F.col("url"))
    n_urls = F.count_distinct(url)
    status = F.when(n_urls == 0, "no_url").when(n_urls == 1, "ok").otherwise("conflict")
    return (
        filter_named_entries(entries)
        .groupBy("repository")
        .agg(
            F.min(url).alias("url"),
            F.count("*").alias("n_entries"),
            n_urls.alias("n_urls"),
            status.alias("status"),
        )
    )


def load_manifest(entries: DataFrame, output: str) -> DataFrame:
    """Write and return ``repositories``; entries without a name go to ``nameless_entries``."""
    unnamed_entries = (
        with_name(entries).where(F.col("repository").isNull()).drop("repository")
    )
    tables = write_tables(
        output,
        repositories=summarize_manifest(entries),
        nameless_entries=unnamed_entries,
    )
    return tables["repositories"]


def first_marker_match(markers_by_label: Mapping[str, tuple[str, ...]]) -> Column:
    """Aggregate a repository's files to the first label with a root-level marker file, or null."""
    path = F.col("path")
    matches = [
        F.when(F.bool_or(~path.contains("/") & path.like(marker)), label)
        for label, markers in markers_by_label.items()
        for marker in markers
    ]
    return F.coalesce(*matches)


def classify_repositories(repo_files: DataFrame) -> DataFrame:
    """Detect each repository's language, build command and query suite from its root files."""
    language = first_marker_match(LANGUAGE_MARKERS)
    return repo_files.groupBy("repository").agg(
        language.alias("language"),
        first_marker_match(BUILD_MARKERS).alias("build_command"),
        F.concat(language, F.lit(QUERY_SUITE_SUFFIX)).alias("query_suite"),
        F.when(language.isNull(), NO_LANGUAGE_MESSAGE).alias("skip_reason"),
    )


def compute_scan_coverage(lake: Lake) -> DataFrame:
    """Flag each repository's manifest entry and scanner files, without reading file contents."""
    sources_by_flag = {
        "in_manifest": filter_named_entries(lake.repos),
        "has_sarif": with_repository(lake.sarif_logs),
        "has_sbom": with_repository(lake.sboms),
        "has_report": with_repository(lake.grype_reports),
    }
    return (
        union_with_labels(
            "flag",
            {flag: df.select("repository") for flag, df in sources_by_flag.items()},
        )
        .groupBy("repository")
        .agg(
            *[F.bool_or(F.col("flag") == flag).alias(flag) for flag in sources_by_flag]
        )
        .withColumn("complete", F.least(*sources_by_flag))
    )


def find_pending_stages(
    lake: Lake, only_repo: str | None = None, skip: Collection[str] = ()
) -> DataFrame:
    """Return the pending stages of each manifest repository, with their failed call counts.

    If a repository's latest clone failed, only its clone stage is reported as pending.
    """
    stage = stage_for_step(F.col("step_name"))
    attempts = (
        lake.tool_calls.groupBy(
            F.col("repo_name").alias("repository"), stage.alias("stage")
        )
        .agg(
            F.count_distinct(F.when(call_failed(), F.col("call_id"))).alias(
                "n_failed_calls"
            ),
            latest_call_value(call_failed()).alias("latest_failed"),
        )
        .where(F.col("stage").isin(*STAGES))
        .groupBy("repository")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("stage", "n_failed_calls"))
            ).alias("failed"),
            F.bool_or(F.when(F.col("stage") == "clone", F.col("latest_failed"))).alias(
                "blocked"
            ),
        )
    )

    never_cloned = F.col("blocked").isNull()
    is_blocked = or_default(F.col("blocked"), False)
    pending_conditions = {
        "clone": never_cloned | is_blocked,
        "codeql": ~is_blocked & ~F.col("has_sarif"),
        "syft": ~is_blocked & ~F.col("has_sbom"),
        "grype": ~is_blocked & ~F.col("has_report"),
    }
    pending_stages = F.array(
        *[F.when(pending_conditions[name], name) for name in STAGES if name not in skip]
    )

    manifest_repos = compute_scan_coverage(lake).where("in_manifest")
    if only_repo is not None:
        manifest_repos = manifest_repos.where(F.col("repository") == only_repo)
    n_failed_calls = or_default(F.try_element_at("failed", "stage"), 0)
    return (
        manifest_repos.join(attempts, "repository", "left")
        .withColumn("stage", F.explode(F.array_compact(pending_stages)))
        .select("repository", "stage", n_failed_calls.alias("n_failed_calls"))
    )
