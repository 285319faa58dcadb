"""Extract rule usage, taint flows and finding density from SARIF logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.expressions import (
    array_length,
    null_string,
    or_default,
    or_empty_array,
)
from scanlake.functions.severity import DEFAULT_LEVEL
from scanlake.functions.strict_json import integer_at, array_at, text_at
from scanlake.plans.lineage import materialize
from scanlake.sources.documents import is_parsed
from scanlake.sources.sarif import find_rules, parse_logs, rule_id_of, rules_of

SOURCE_FILE_PATTERN = r"\.(?:py|java)\z"
OWN_LINES_METRIC = "/size/own-lines"


def build_rule_catalog(logs: DataFrame) -> DataFrame:
    """Return each rule's declaration and result counts and its most common default level."""
    run = F.col("run")
    declared_ids = F.array_distinct(
        F.filter(rules_of(run)["id"], lambda rule_id: rule_id != "")
    )
    fired_ids = F.transform(or_empty_array(run["results"]), rule_id_of)

    def build_declaration(rule_id: Column, rule: Column) -> Column:
        level = or_default(rule["defaultConfiguration"]["level"], DEFAULT_LEVEL)
        return F.struct(
            rule_id.alias("rule_id"), level.alias("level"), F.lit(False).alias("stray")
        )

    def build_result(rule_id: Column, rule: Column) -> Column:
        is_undeclared = rule.isNull().alias("stray")
        return F.struct(
            rule_id.alias("rule_id"), null_string().alias("level"), is_undeclared
        )

    # Combine declarations (non-null level) and results (null level) to scan the logs only once.
    rule_occurrences = F.concat(
        F.zip_with(declared_ids, find_rules(run, declared_ids), build_declaration),
        F.zip_with(fired_ids, find_rules(run, fired_ids), build_result),
    )
    is_result = F.col("level").isNull()
    most_declared = F.min(F.when(~is_result, F.struct(-F.col("n_declared"), "level")))
    return (
        parse_logs(logs)
        .select("file_name", F.explode("document.runs").alias("run"))
        .select("file_name", F.inline(rule_occurrences))
        .groupBy("rule_id", "level")
        .agg(
            F.count("level").alias("n_declared"),
            F.count_if(is_result).alias("n_results"),
            F.count_if("stray").alias("n_undeclared"),
            F.count_distinct(F.when(is_result, F.col("file_name"))).alias("n_logs_hit"),
        )
        .groupBy("rule_id")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("n_declared", "n_results", "n_undeclared", "n_logs_hit")
            ],
            most_declared["level"].alias("usual_level"),
        )
    )


def extract_taint_flows(logs: DataFrame) -> DataFrame:
    """Return one row per taint flow of each result, with its source and sink locations."""

    def location_columns(prefix: str, index: int) -> list[Column]:
        step = F.try_element_at("steps", F.lit(index))
        line = integer_at(step, "$.location.physicalLocation.region.startLine")
        return [_step_uri(step).alias(f"{prefix}_uri"), line.alias(f"{prefix}_line")]

    file_uris = F.array_distinct(F.array_compact(F.transform("steps", _step_uri)))
    return (
        parse_logs(logs, result_extras=["codeFlows"])
        .select("repository", F.explode("document.runs.results").alias("results"))
        .select("repository", F.explode("results").alias("result"))
        .withColumn("rule_id", rule_id_of(F.col("result")))
        .withColumn("flow", F.explode(array_at(F.try_parse_json("result.codeFlows"))))
        .withColumn("thread", F.explode(array_at(F.col("flow"), "$.threadFlows")))
        .withColumn("steps", array_at(F.col("thread"), "$.locations"))
        .where(F.array_size("steps") > 0)
        .select(
            "repository",
            "rule_id",
            *location_columns("source", 1),
            *location_columns("sink", -1),
            array_length(F.col("steps")).alias("n_steps"),
            array_length(file_uris).alias("n_files"),
        )
    )


def compute_finding_density(logs: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Compute each repository's results per thousand lines and share of source files analysed."""

    def extract_line_count(metric: Column) -> Column:
        is_line_count = text_at(metric, "$.ruleId").endswith(OWN_LINES_METRIC)
        return F.when(is_line_count, integer_at(metric, "$.value"))

    metrics = array_at(F.try_parse_json("run.properties"), "$.metricResults")
    artifacts = array_at(F.try_parse_json("run.artifacts"))
    runs = materialize(
        parse_logs(logs, run_extras=["artifacts", "properties"])
        .where(is_parsed())
        .select("repository", F.explode_outer("document.runs").alias("run"))
        .select(
            "repository",
            array_length(F.col("run.results")).alias("n_results"),
            F.array_max(F.transform(metrics, extract_line_count)).alias("own_lines"),
            F.transform(
                artifacts, lambda artifact: text_at(artifact, "$.location.uri")
            ).alias("paths"),
        )
    )
    analysed_files = runs.select(
        "repository", F.explode("paths").alias("path")
    ).distinct()
    source_file_counts = (
        repo_files.where(F.col("path").rlike(SOURCE_FILE_PATTERN))
        .join(
            analysed_files.withColumn("analysed", F.lit(True)),
            ["repository", "path"],
            "left",
        )
        .groupBy("repository")
        .agg(
            F.count("*").alias("n_source_files"),
            F.count("analysed").alias("n_analysed"),
        )
    )
    density = F.when(
        F.col("own_lines") > 0, 1000 * F.col("n_results") / F.col("own_lines")
    )
    return (
        runs.groupBy("repository")
        .agg(
            F.sum("n_results").alias("n_results"), F.max("own_lines").alias("own_lines")
        )
        .withColumn("per_thousand_lines", density)
        .join(source_file_counts, "repository", "left")
        .fillna(0, ["n_source_files", "n_analysed"])
        .withColumn("analysed_share", F.try_divide("n_analysed", "n_source_files"))
    )


def _step_uri(step: Column) -> Column:
    return text_at(step, "$.location.physicalLocation.artifactLocation.uri")
