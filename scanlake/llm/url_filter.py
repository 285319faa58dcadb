"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

Pages connected by redirects or canonical links, over any number of hops, are aliases. A page with
no matching rule is blocked if any of its aliases is blocked, unless another alias is explicitly
allowed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.url_rules import ALLOW, RuleIndex
from scanlake.llm.urls import normalize_url, extract_alias_urls, resolve
from scanlake.operators.frames import union_by_name
from scanlake.operators.graph import connected_components
from scanlake.operators.joins import lookup_join
from scanlake.plans.lineage import materialize_as_table

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "alias_rule")


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping such as ``{"example.com/ads/": BLOCK}``."""
    rule_map = F.create_map(
        *[F.lit(item) for pair in verdicts.items() for item in pair]
    )
    exploded_rules = F.explode(rule_map.cast("map<string,string>")).alias(
        "rule", "verdict"
    )
    return spark.range(0, 1, 1, 1).select(exploded_rules)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for every alias declared in a page's ``html``."""
    raw_links = pages.select(
        "url", F.explode_outer(extract_alias_urls(F.col("html"))).alias("link")
    )
    target = resolve(F.col("url"), F.col("link")).alias("target")
    return raw_links.where(F.col("link").isNotNull()).select("url", target)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to every page.

    ``rules`` has a ``rule`` (a host followed by a path prefix) and a ``verdict``. A rule matches
    URLs on its host or any subdomain whose path starts with the prefix. The longest rule wins, and
    allow wins ties. A page with no matching rule inherits the verdict of its ``alias_rule``, falling
    back to ``default``. Aliases come from the ``html`` column, if present, and from ``redirects``
    (``url`` and ``target``); they do not have to appear in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Duplicate
    rows get the same verdict. Rules with no host or an unknown verdict are ignored.
    """
    html = F.col("html") if "html" in pages.columns else F.lit(None)
    links = extract_alias_links(pages.select("url", html.cast("string").alias("html")))
    if redirects is not None:
        links = union_by_name(links, redirects.select("url", "target"))
    links = materialize_as_table(links)
    endpoints = links.select(F.explode(F.array("url", "target")).alias("url"))
    index = RuleIndex.build(rules, union_by_name(pages.select("url"), endpoints))

    node = normalize_url(F.col("url")).alias("node")
    matched_pages = index.match(pages.select(F.struct("*").alias("page"), "url", node))
    inherited_rules = materialize_as_table(
        _propagate_alias_rules(links, index.match(endpoints.select("url", node)))
    )
    passthrough_columns = [
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    return lookup_join(
        matched_pages, inherited_rules, ["node"], "left", reread=True
    ).select(
        *[F.col("page")[name].alias(name) for name in passthrough_columns],
        "host",
        "path",
        "own.rule",
        F.coalesce("own.verdict", "inherited.verdict", F.lit(default)).alias("verdict"),
        F.col("inherited.rule").alias("alias_rule"),
    )


def _propagate_alias_rules(links: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the rule each ``node`` has ``inherited`` from its component, preferring an allow."""
    edges = links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    components = connected_components(edges.toDF("source", "target"))
    best_rule = F.min(F.struct("own.verdict", "own.rule")).alias("inherited")
    component_rules = (
        endpoints.where(F.col("own").isNotNull())
        .groupBy("node")
        .agg(best_rule)
        .join(components, "node")
        .groupBy("component")
        .agg(F.min("inherited").alias("inherited"))
    )
    return lookup_join(components, component_rules, ["component"]).select(
        "node", "inherited"
    )
