"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from scanlake.advisories.feed import advisory_store, upsert_revisions
from scanlake.advisories.scan import run_dependency_stage
from scanlake.catalog import discover_queries
from scanlake.datasets.consolidate import consolidate
from scanlake.datasets.export import export_runs, write_documents
from scanlake.datasets.reader import open_dataset
from scanlake.history.issues import issue_store, upsert_issues, seed_issues
from scanlake.ledger.calls import STAGES
from scanlake.mining.archive import (
    archive_outputs,
    open_archive_store,
    collect_raw_outputs,
)
from scanlake.mining.full_run import capture_scan_and_mine
from scanlake.mining.ingest import ingest_new_files, open_ingest_store
from scanlake.mining.job import SKIPPABLE_STAGES, MiningOptions, mine
from scanlake.mining.normalize import ALL_CORRECTIONS, NO_CORRECTIONS, scan_files
from scanlake.reports.analysis import write_analysis
from scanlake.reports.dashboard import refresh_dashboard
from scanlake.reports.summary import render_latest_report
from scanlake.session import get_session
from scanlake.sources.lake import Lake
from scanlake.streaming import activity, findings, scans

LOG = logging.getLogger("scanlake")

EXIT_FAILED = 1
EXIT_INTERRUPTED = 130

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming job name -> (factory that builds the job from a Lake, names of its input streams).
STREAM_JOBS = {
    "ingest_scans": (lambda _: scans.scan_ingest(), ["sarif_logs", "grype_reports"]),
    "scan_lag": (lambda _: scans.scan_lag(), ["sboms", "grype_reports"]),
    "advisory_alerts": (lambda lake: scans.advisory_alerts(lake.sboms), ["advisories"]),
    "severity_counts": (lambda _: findings.severity_counts(), ["findings"]),
    "dedup_findings": (lambda _: findings.unique_detections(), ["findings"]),
    "daily_detections": (lambda _: findings.daily_detections(), ["findings"]),
    "first_alerts": (lambda _: findings.first_alerts(), ["findings"]),
    "run_progress": (lambda _: activity.run_progress(), ["step_results"]),
    "scan_sessions": (lambda _: activity.scan_sessions(), ["tool_calls"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    LOG.setLevel(logging.DEBUG if args.verbose else logging.INFO)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:24}{inspect.getdoc(query)}")
        return 0
    try:
        args.command(get_session(dict(args.conf)), args)
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
    except (OSError, ValueError, PySparkException) as error:
        LOG.error("%s", error, exc_info=args.verbose)
        return EXIT_FAILED
    return 0


def _mine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a findings dataset from the manifest and the scanner files."""
    if not (args.output or args.dry_run):
        raise ValueError("Give --output, or --dry-run to write nothing")
    corrections = ALL_CORRECTIONS if args.corrected else NO_CORRECTIONS
    options = MiningOptions(args.only_repo, args.skip, args.dry_run, corrections)
    job = capture_scan_and_mine if args.scan and args.output else mine
    run = job(Lake(spark, args.data, args.manifest), args.output, options)
    if args.dry_run:
        ordered_stages = F.array_intersect(F.lit(list(STAGES)), F.collect_set("stage"))
        pending_by_repo = (
            run.pending.groupBy("repository").agg(ordered_stages).orderBy("repository")
        )
        for repository, pending_stages in pending_by_repo.toLocalIterator():
            print(f"{repository}: {', '.join(pending_stages)}")
        return
    print(render_latest_report(run.findings))
    run.summary.show(truncate=False)


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scan SBOMs that have no report yet against the advisories (idempotent)."""
    scan_results = run_dependency_stage(Lake(spark, args.data), args.output)
    scan_results.groupBy("origin", "status").count().orderBy("origin", "status").show()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw tool output that is not archived yet (idempotent)."""
    lake = Lake(spark, args.data)
    store = open_archive_store(spark, args.output)
    outputs = collect_raw_outputs(lake.sarif_logs, lake.grype_reports, lake.tool_calls)
    archive_outputs(outputs, store)
    print(f"{store.read('outputs').count()} outputs are archived")


def _update_advisories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the advisory feed into a stored table (idempotent)."""
    store = advisory_store(spark, args.output)
    print(f"{upsert_revisions(Lake(spark, args.data).advisories, store)} new revisions")


def _update_issues(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert issues from the scanner files into a stored table (idempotent)."""
    lake = Lake(spark, args.data)
    store = issue_store(spark, args.output)
    if args.seed and not store.next_batch_id():
        seed_issues(lake.findings, store)
    upsert_issues(scan_files(lake.sarif_logs, lake.grype_reports), store)
    store.read("issues").groupBy("action").count().orderBy("action").show()


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the saved datasets of partial runs into one current dataset."""
    print(
        render_latest_report(
            consolidate(Lake(spark, args.data).dataset_files, args.output)
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest scanner files that the store has not fully processed yet (idempotent)."""
    lake = Lake(spark, args.data)
    store = open_ingest_store(spark, args.output)
    print(f"{ingest_new_files(lake.sarif_logs, lake.grype_reports, store)} new files")


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the analysis report for a dataset."""
    write_analysis(open_dataset(spark, args.data).findings, args.output)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard tables for the runs in a dataset."""
    refresh_dashboard(open_dataset(spark, args.data), args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export each run of a dataset as JSON Lines and print the output paths."""
    dataset = open_dataset(spark, args.data)
    if args.documents:
        write_documents(dataset, args.output, gzip=args.gzip)
        return
    export = export_runs(dataset, args.output, gzip=args.gzip)
    print("\n".join(export.locations("vulnerabilities")))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that land in the data directory."""
    lake = Lake(spark, args.data)
    job_factory, input_names = STREAM_JOBS[args.job]
    job = job_factory(lake)
    streams = [lake.stream(name, args.output) for name in input_names]
    if args.compact:
        job.store(spark, args.output).compact()
    job.start(args.output, *streams, every=args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and write its result or show the first rows."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.save(args.output, args.format, header=True)
    else:
        result.show(args.rows, truncate=60)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scanlake", description="Security-scan analytics on Spark."
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log details and tracebacks"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the data folder or dataset to read"
        )
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to write to"
        )
        subparser.set_defaults(command=command)
        return subparser

    mine_parser = add_command("mine", _mine, needs_output=False)
    mine_parser.add_argument(
        "--manifest", help="a manifest other than the data folder's own"
    )
    mine_parser.add_argument(
        "--only-repo", metavar="NAME", help="mine this repository alone"
    )
    mine_parser.add_argument(
        "--skip",
        action="append",
        choices=SKIPPABLE_STAGES,
        default=[],
        help="leave a stage out",
    )
    mine_parser.add_argument(
        "--dry-run", action="store_true", help="list what is left to scan"
    )
    mine_parser.add_argument(
        "--scan", action="store_true", help="save and scan printed bills; resumable"
    )
    mine_parser.add_argument(
        "--corrected", action="store_true", help="resolve levels and CWE ids"
    )

    add_command("ingest", _ingest)
    add_command("scan", _scan)
    add_command("archive", _archive)
    add_command("update-advisories", _update_advisories)
    issues_parser = add_command("update-issues", _update_issues)
    issues_parser.add_argument(
        "--seed", action="store_true", help="start a new table from the archive"
    )
    add_command("consolidate", _consolidate)
    add_command("analyse", _analyse)
    add_command("dashboard", _dashboard)
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--documents", action="store_true", help="write whole JSON documents"
    )
    export_parser.add_argument(
        "--gzip", action="store_true", help="write compressed .json.gz files"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )
    stream_parser.add_argument(
        "--compact", action="store_true", help="first merge the stored batches"
    )

    query_parser = add_command("query", _query, needs_output=False)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'list'"
    )
    query_parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser
