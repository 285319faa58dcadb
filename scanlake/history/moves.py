"""Track code findings across edits that change their location.

An *interval* is a span of a repository's consecutive scans in which a rule reports the same message
at the same location. When one interval ends just as another for the same rule begins, the two are
linked if they share a *match key*, such as file and message. Strong keys are tried first, and
weaker ones apply only to unmatched intervals. Links are one-to-one, and no step needs a cross join.

Each interval is assigned a numeric id once (the ``stay`` column), so linking and tracking shuffle
ids rather than names and paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default, or_empty_array
from scanlake.functions.text import base_name, parent_directories, null_if_empty
from scanlake.history.sightings import (
    collect_scan_history,
    scan_date_at,
    find_consecutive_spans,
)
from scanlake.operators.frames import union_by_name
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_as_table
from scanlake.schemas import CODE_FINDING_TYPE

_RULE_KEY = ["repository", "vulnerability_id"]
_LOCATION_KEY = [*_RULE_KEY, "location"]
_RULE_RUN_KEY = [*_RULE_KEY, "run_date"]
# Columns that distinguish a rule's intervals when they begin in the same scan.
_MATCH_ATTRIBUTES = ["location", "message", "edition"]
_LINE_NUMBER_PATTERN = r":([1-9][0-9]{0,8})\z"

# Matching passes, each listing its match keys from strongest to weakest.
_DIFF_MATCH_PASSES = ([("file", "carried_line", "message")],)
_SAME_FILE_MATCH_PASSES = ([("file", "message")], [("file", "line"), ("file",)])
_CROSS_FILE_MATCH_PASSES = (
    [("name", "line", "message"), ("folder", "line", "message"), ("name", "message")],
    [("folder", "message")],
)


def track_moves(findings: DataFrame, diffs: DataFrame | None = None) -> DataFrame:
    """Return one row per interval, with its move type and the track it belongs to.

    ``arrival`` is either 'new' or the change from ``previous_location``: 'same_place' (the message
    or other lines in the file changed), 'line_shifted', 'file_moved' or 'file_renamed'. Line
    distance only ranks candidates and never rejects a sole candidate. Linked intervals share a
    ``track_id``, and ``tracked_since`` is the first run of the earliest one.

    For scans covered by ``diffs``, locations are remapped through the diffs before match keys are
    compared, and heuristic cross-file matching is skipped.
    """
    intervals = _assign_interval_ids(_build_intervals(findings, diffs))
    passes = (
        (() if diffs is None else _DIFF_MATCH_PASSES)
        + _SAME_FILE_MATCH_PASSES
        + _CROSS_FILE_MATCH_PASSES
    )
    links = _link_intervals(_build_endpoints(intervals, diffs), passes)
    edges = links.select(F.col("before").alias("source"), F.col("stay").alias("target"))
    tracks = connected_components(edges).withColumnRenamed("node", "stay")
    origins = intervals.select("stay", F.struct("first_run", *_MATCH_ATTRIBUTES)).toDF(
        "component", "origin"
    )
    previous_locations = intervals.select("stay", "location").toDF(
        "before", "previous_location"
    )

    location = F.col("location")
    previous = F.col("previous_location")
    move_type = (
        F.when(previous.isNull(), "new")
        .when(previous == location, "same_place")
        .when(_file(previous) == _file(location), "line_shifted")
        .when(base_name(_file(previous)) == base_name(_file(location)), "file_moved")
        .otherwise("file_renamed")
    )
    origin = F.coalesce("origin", F.struct("first_run", *_MATCH_ATTRIBUTES))
    tracked_since, *origin_attrs = (
        origin[name].alias(name) for name in ("first_run", *_MATCH_ATTRIBUTES)
    )
    return (
        intervals.join(links.join(previous_locations, "before"), "stay", "left")
        .join(tracks.join(origins, "component"), "stay", "left")
        .select(
            *_LOCATION_KEY,
            "first_run",
            "last_run",
            "n_runs",
            move_type.alias("arrival"),
            previous,
            F.md5(F.to_json(F.struct(tracked_since, *_RULE_KEY, *origin_attrs))).alias(
                "track_id"
            ),
            tracked_since.alias("tracked_since"),
        )
    )


def _file(location: Column) -> Column:
    return F.regexp_replace(location, _LINE_NUMBER_PATTERN, "")


def _build_intervals(findings: DataFrame, diffs: DataFrame | None) -> DataFrame:
    """Group code findings into intervals of consecutive scans.

    Scan dates are inferred from findings of any type. An edit to a finding's file ends its interval.
    """
    key_cols = [*_RULE_KEY, *_MATCH_ATTRIBUTES]
    scans = findings.select("repository", "run_date").distinct()
    code_findings = findings.where(F.col("type") == CODE_FINDING_TYPE).withColumns(
        {"message": F.crc32(null_if_empty(F.col("description"))), "edition": F.lit(0)}
    )
    if diffs is not None:
        edits = diffs.groupBy("repository", "old_path").agg(
            F.collect_set("run_date").alias("edits")
        )
        code_findings = code_findings.select(
            *key_cols, "run_date", _file(F.col("location")).alias("old_path")
        )
        edits_to_date = F.filter(
            or_empty_array(F.col("edits")),
            lambda edit_date: edit_date <= F.col("run_date"),
        )
        code_findings = lookup_join(
            code_findings, edits, ["repository", "old_path"], "left", reread=True
        )
        code_findings = code_findings.withColumn("edition", F.array_size(edits_to_date))

    return find_consecutive_spans(
        collect_scan_history(code_findings, scans, key_cols)
    ).select(
        *key_cols,
        "n_runs",
        scan_date_at(F.col("first")).alias("first_run"),
        scan_date_at(F.col("last")).alias("last_run"),
        scan_date_at(F.col("last") + 1).alias("gone_on"),
    )


def _assign_interval_ids(intervals: DataFrame) -> DataFrame:
    """Assign each interval an id in the ``stay`` column and materialize the result.

    Ids increase by date within a rule, so a track's smallest id is its earliest interval. The sort
    order has no ties, so a retried task assigns the same ids.
    """
    ordered = intervals.orderBy(*_RULE_KEY, "first_run", *_MATCH_ATTRIBUTES)
    return materialize_as_table(
        ordered.withColumn("stay", F.monotonically_increasing_id())
    )


def _build_endpoints(intervals: DataFrame, diffs: DataFrame | None) -> DataFrame:
    """Emit a start row (``begins``) per interval and an end row at the first scan without it."""
    location = F.col("location")
    is_start = F.col("begins")
    endpoints = (
        intervals.withColumn("begins", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "run_date": F.when(is_start, F.col("first_run")).otherwise(
                    F.col("gone_on")
                ),
                "file": _file(location),
                "line": or_default(
                    F.regexp_extract(location, _LINE_NUMBER_PATTERN, 1).try_cast(
                        "bigint"
                    ),
                    0,
                ),
            }
        )
        .withColumns({"carried_line": F.col("line"), "may_guess": F.col("line") > 0})
        .where(F.col("run_date").isNotNull())
    )
    endpoints = endpoints if diffs is None else _carried(endpoints, diffs)
    return endpoints.select(
        *_RULE_RUN_KEY,
        "stay",
        "begins",
        "file",
        "line",
        "carried_line",
        "message",
        "may_guess",
    )


def _carried(endpoints: DataFrame, diffs: DataFrame) -> DataFrame:
    """Remap the file and line of end rows through the scan's diffs, dropping deleted files.

    A line that was itself rewritten gets a null ``carried_line`` and is matched near its hunk.
    """
    valid_hunks = F.filter(
        "hunks", lambda h: (h["start"] + h["removed"] + h["added"]).isNotNull()
    )
    edits = diffs.select(
        "repository",
        "run_date",
        F.col("old_path").alias("file"),
        F.lit(False).alias("begins"),
        "new_path",
        or_empty_array(F.array_distinct(valid_hunks)).alias("hunks"),
    ).distinct()
    scans_with_diffs = diffs.select(
        "repository", "run_date", F.lit(True).alias("described")
    ).distinct()
    joined = lookup_join(
        endpoints,
        edits,
        ["repository", "run_date", "file", "begins"],
        "left",
        reread=True,
    )
    joined = lookup_join(joined, scans_with_diffs, ["repository", "run_date"], "left")

    line = F.col("line")
    hunks = or_empty_array(F.col("hunks"))
    preceding_hunks = F.filter(
        hunks, lambda hunk: hunk["start"] + hunk["removed"] <= line
    )
    shifted_line = F.aggregate(
        preceding_hunks, line, lambda acc, hunk: acc + hunk["added"] - hunk["removed"]
    )
    is_rewritten = F.exists(
        hunks, lambda h: (h["start"] <= line) & (line < h["start"] + h["removed"])
    )
    return joined.where(
        F.col("hunks").isNull() | F.col("new_path").isNotNull()
    ).withColumns(
        {
            "file": F.coalesce("new_path", "file"),
            "line": F.when(line > 0, shifted_line).otherwise(0),
            "carried_line": F.when(line == 0, 0).when(~is_rewritten, shifted_line),
            "may_guess": F.col("may_guess") & F.col("described").isNull(),
        }
    )


def _link_intervals(
    endpoints: DataFrame, passes: Sequence[list[tuple[str, ...]]]
) -> DataFrame:
    """Link each interval (``stay``) to its predecessor (``before``), if it has one.

    Each pass forwards only its unmatched endpoints. Cross-file passes also filter on ``may_guess``,
    so they must come last.
    """
    unmatched, links = endpoints, []
    for match_keys in passes:
        if links:
            matched = links[-1].select(
                F.stack(F.lit(2), "before", F.lit(False), "stay", F.lit(True))
            )
            unmatched = unmatched.join(
                matched.toDF("stay", "begins"), ["stay", "begins"], "left_anti"
            )
        unmatched = materialize_as_table(
            unmatched.where("may_guess")
            if match_keys in _CROSS_FILE_MATCH_PASSES
            else unmatched
        )
        pairs = _find_candidate_pairs(unmatched, match_keys)
        pairs = (
            _keep_best_pairs("stay", _keep_best_pairs("before", pairs))
            if len(match_keys) > 1
            else pairs
        )
        links.append(materialize_as_table(pairs.select("before", "stay")))
    return union_by_name(*links)


def _find_candidate_pairs(
    endpoints: DataFrame, match_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair the end and start rows that share a match key.

    Rows are paired in line order if both sides have the same count, otherwise by nearest line.
    A key that matches several files on either side is ambiguous and produces no pairs.
    """
    is_start = F.col("begins")
    line = F.col("line")
    file = F.col("file")
    key_hashes = F.array(
        *[
            F.unhex(F.md5(F.to_json(F.struct(*_RULE_RUN_KEY, *key))))
            for key in match_keys
        ]
    )
    endpoints = endpoints.withColumns(
        {"name": base_name(file), "folder": parent_directories(file)}
    )
    endpoints = endpoints.select(
        "*", F.posexplode(key_hashes).alias("preference", "clue")
    )
    if all("file" in key for key in match_keys):
        # Each key already identifies one file, so avoid shuffling the path for the ambiguity check.
        endpoints = endpoints.withColumn("file", F.when(file.isNotNull(), True))

    group_cols = ["clue", "preference"]
    key_window = Window.partitionBy(group_cols)
    line_window = key_window.orderBy("line", "stay")
    old_file = F.when(~is_start, file)
    new_file = F.when(is_start, file)
    old_line = F.when(~is_start, line)
    has_single_file = [
        F.min(side).over(key_window) == F.max(side).over(key_window)
        for side in (old_file, new_file)
    ]
    is_balanced = F.count_if(is_start).over(key_window) == F.count_if(~is_start).over(
        key_window
    )
    ranks = [F.count_if(side).over(line_window) for side in (is_start, ~is_start)]
    line_above = F.max(old_line).over(line_window)
    line_below = F.min(old_line).over(key_window.orderBy(F.desc("line")))
    nearest_line = F.when(line_below - line < line - line_above, line_below).otherwise(
        F.coalesce(line_above, line_below)
    )
    # Both rows of a pair get the same key: their rank in the file, or the nearest old line.
    pair_key = (
        F.when(~is_balanced, nearest_line).when(is_start, ranks[0]).otherwise(ranks[1])
    )

    closest_new = F.when(
        is_start, F.struct(F.abs(line - F.col("mark")), "stay", "line", "message")
    )
    same_message = or_default(F.col("old.message") == F.col("new.message"), True)
    return (
        endpoints.withColumns(
            {"mark": pair_key, "clear": has_single_file[0] & has_single_file[1]}
        )
        .where("clear")
        .groupBy(*group_cols, "mark")
        .agg(
            F.min(F.when(~is_start, F.struct("stay", "line", "message"))).alias("old"),
            F.min(closest_new).alias("new"),
        )
        .where(same_message | (F.col("old.line") == F.col("new.line")))
        .select(F.col("old.stay").alias("before"), "new.stay", "preference")
        .dropna()
    )


def _keep_best_pairs(id_col: str, pairs: DataFrame) -> DataFrame:
    """Keep the strongest pair per ``id_col`` value, given at most one pair per id and match key."""
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy("preference"))
    return pairs.withColumn("choice", rank).where(F.col("choice") == 1).drop("choice")
