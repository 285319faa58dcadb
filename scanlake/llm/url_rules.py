"""Longest-match lookup of URL rules, for rule lists of any size.

Most domains have a few rules, which are collected into a small array per host. A *hot* domain, such
as a video site with a rule per channel, has too many to fit in a row. Its URL paths are truncated
to each distinct length of its rules' paths, and those prefixes are equi-joined with the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.urls import extract_host, extract_path
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_as_table

ALLOW, BLOCK = "allow", "block"
HOT_DOMAIN_THRESHOLD = 64


@dataclass(frozen=True)
class RuleIndex:
    """Lookup tables of the ``rules`` array per host and the best ``entry`` per hot-domain URL."""

    by_host: DataFrame
    by_path: DataFrame | None

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        urls: DataFrame,
        hot_threshold: int = HOT_DOMAIN_THRESHOLD,
    ) -> RuleIndex:
        """Index ``rules`` for every ``url`` that will be looked up.

        A domain with more than ``hot_threshold`` rules is hot, which does not affect the result.
        """
        entries = materialize_as_table(_build_rule_entries(rules))
        rule_counts = entries.groupBy("domain").count()
        n_labels = F.size(F.split("domain", r"\."))
        max_labels, max_rules = rule_counts.agg(F.max(n_labels), F.max("count")).first()
        url_parts = _with_host_and_path(urls).select("host", "path")
        suffixes = F.explode(_domain_suffixes(F.col("host"), max_labels or 1)).alias(
            "domain"
        )
        hosts = url_parts.select("host").distinct().select("host", suffixes)
        if (max_rules or 0) <= hot_threshold:
            return cls(_collect_rules_by_host(hosts, entries), None)

        hot_domains = materialize_as_table(
            rule_counts.where(F.col("count") > hot_threshold).select("domain")
        )
        regular_entries, hot_entries = (
            lookup_join(entries, hot_domains, ["domain"], how, reread=True)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            _collect_rules_by_host(hosts, regular_entries),
            _find_best_rule_per_url(url_parts.select("*", suffixes), hot_entries),
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Add each ``url``'s ``host`` and ``path``, and its best rule and verdict as ``own``."""

        def matches_path(entry: Column) -> Column:
            return F.col("path").startswith(entry["path"])

        joined = lookup_join(
            _with_host_and_path(df), self.by_host, ["host"], "left", reread=True
        )
        matched = joined.withColumn(
            "own", F.get(F.filter("rules", matches_path), 0)
        ).drop("rules")
        if self.by_path is None:
            return matched
        joined = lookup_join(
            matched, self.by_path, ["host", "path"], "left", reread=True
        )
        return joined.withColumn("own", F.least("own", "entry")).drop("entry")


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return each rule's ``domain`` and an ``entry`` struct that sorts highest precedence first."""
    rule_url = F.concat(F.lit("://"), F.col("rule"))
    entry = F.struct(
        (-F.length("rule")).alias("rank"),
        "verdict",
        "rule",
        extract_path(rule_url).alias("path"),
    )
    return (
        rules.where(F.col("verdict").isin(ALLOW, BLOCK))
        .select(extract_host(rule_url).alias("domain"), entry.alias("entry"))
        .where(F.col("domain") != "")
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    def extract_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -n_labels)

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.lit(max_labels)), extract_suffix)
    )


def _collect_rules_by_host(hosts: DataFrame, entries: DataFrame) -> DataFrame:
    matches = lookup_join(hosts, entries, ["domain"])
    sorted_rules = F.sort_array(F.collect_set("entry")).alias("rules")
    return materialize_as_table(matches.groupBy("host").agg(sorted_rules))


def _find_best_rule_per_url(url_parts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the best ``entry`` per URL. A domain's longest rule bounds its ``lengths`` array."""
    rules = entries.groupBy("domain", F.col("entry.path").alias("beginning"))
    rules = materialize_as_table(rules.agg(F.min("entry").alias("entry")))
    lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("beginning")).alias("lengths")
    )
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = F.explode(
        F.transform(prefix_lengths, lambda length: F.left("path", length))
    )
    candidates = lookup_join(url_parts, lengths, ["domain"], reread=True).select(
        "host", "path", "domain", prefixes.alias("beginning")
    )
    matches = lookup_join(candidates, rules, ["domain", "beginning"], reread=True)
    return materialize_as_table(
        matches.groupBy("host", "path").agg(F.min("entry").alias("entry"))
    )
