from __future__ import annotations

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from scanlake.llm import queries
from scanlake.llm.url_filter import apply_url_rules, create_rules_df
from scanlake.llm.url_rules import ALLOW, BLOCK, HOT_DOMAIN_THRESHOLD, RuleIndex
from scanlake.llm.urls import resolve
from tests.llm.corpora import with_conflicting_columns

# All URLs and pages in this file are synthetic.


def pages(spark, rows):
    return spark.createDataFrame(rows, "url string, html string").coalesce(2)


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", BLOCK),
        "HTTP://A.WWW.Example.COM/en/?q=/x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/#/en/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?u=http://x.net/es/": ("example.com", "", None, ALLOW),
        "ftp://É.net/fr/": ("É.net", "/fr/", "net/fr/", BLOCK),
        "https://x.net/es": ("x.net", "/es", None, ALLOW),
        "https://x.net:80/es/": ("x.net:80", "/es/", None, ALLOW),
        f"http://{'a.' * 20_000}net/es/": (
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            BLOCK,
        ),
        "x.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in expected] * 2), "host", "node", "own"
    )
    results = apply_url_rules(
        pages_df.drop("html"), create_rules_df(spark, queries.URL_RULES)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected
    assert [row.node for row in results] == ["mine: node"] * 2 * len(expected)


def test_link_resolution_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//h.test/g",
        "?y",
        "#s",
        "../g?y#s",
        "../../../g",
        ".",
        "..",
        "x://y",
    ]
    rows = [
        (base, link)
        for base in ("http://a.test/b/c/d?q", "https://a.test")
        for link in links
    ]
    links_df = spark.createDataFrame(rows, "base string, link string")
    resolved = links_df.select(resolve(F.col("base"), F.col("link"))).collect()
    assert [row[0] for row in resolved] == [urljoin(*row) for row in rows]


def test_block_verdict_propagates_to_aliases_unless_one_is_allowed(spark):
    rules_df = create_rules_df(
        spark, {"bad.test/": BLOCK, "good.test/": ALLOW, "/": BLOCK, "a.test": "?"}
    )
    rows = [
        (
            "http://a.test/1",
            "<META content='0; URL=2?b=1&amp;utm_id=7' http-equiv=Refresh>",
        ),
        (
            "https://a.test/2?b=1#top",
            make_canonical_link_html("//bad.test/never-crawled"),
        ),
        ("http://a.test/mirror", make_canonical_link_html("http://good.test/x")),
        ("http://bad.test/x", make_canonical_link_html("http://good.test/x")),
        (
            "http://a.test/quoted",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
        ),
        ("http://a.test/self", make_canonical_link_html("/self")),
        ("http://hop.test/0", "<link " * 50_000),
        (None, make_canonical_link_html("http://bad.test/")),
    ]
    redirect_cycle = [
        (f"http://hop.test/{i}", f"http://hop.test/{(i + 1) % 9}") for i in range(9)
    ]
    redirects_df = spark.createDataFrame(
        [*redirect_cycle, ("http://bad.test/in", "http://hop.test/5"), (None, None)],
        "url string, target string",
    )
    results = apply_url_rules(pages(spark, rows), rules_df, redirects_df).collect()
    assert {row.url: (row.verdict, row.alias_rule) for row in results} == {
        "http://a.test/1": (BLOCK, "bad.test/"),
        "https://a.test/2?b=1#top": (BLOCK, "bad.test/"),
        "http://a.test/mirror": (ALLOW, "good.test/"),
        "http://bad.test/x": (BLOCK, "good.test/"),
        "http://a.test/quoted": (ALLOW, None),
        "http://a.test/self": (ALLOW, None),
        "http://hop.test/0": (BLOCK, "bad.test/"),
        None: (ALLOW, None),
    }


def test_handles_skewed_host_and_alias_target_without_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (f"http://a.test/{i}", make_canonical_link_html("/hub") if i % 2 else "")
        for i in range(300)
    ]
    rules = [
        ("a.test/hub", BLOCK),
        ("a.test/298", BLOCK),
        ("a.test/298", ALLOW),
        (None, BLOCK),
    ]
    result_df = apply_url_rules(
        pages(spark, rows), spark.createDataFrame(rules, ["rule", "verdict"])
    )
    assert {row.url: row.verdict for row in result_df.collect()} == {
        url: BLOCK if html else ALLOW for url, html in rows
    }


def find_longest_matching_rule(
    host: str, path: str, rules: list[tuple[str, str, str]]
) -> tuple | None:
    matches = [
        (-len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return min(matches)[1:] if matches else None


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hot_domain_lookup_matches_brute_force(spark, rng, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def generate_path(min_length: int) -> str:
        return "/" + "".join(rng.choices("ab/🙂", k=rng.randint(min_length, 7)))

    rule_counts = {
        "video.test": 500,
        "m.video.test": 10,
        "test": 3,
        "blog.test": HOT_DOMAIN_THRESHOLD + 1,
    }
    rules = [
        (domain, generate_path(2), rng.choice([ALLOW, BLOCK]))
        for domain, n_rules in rule_counts.items()
        for _ in range(n_rules)
    ] + [("blog.test", "", BLOCK)] * 2
    hosts = ["video.test", "m.video.test", "a.m.video.test", "blog.test", "other.test"]
    host_paths = [(rng.choice(hosts), generate_path(0)) for _ in range(800)] + [
        (host, "") for host in hosts
    ]
    urls_df = pages(
        spark,
        [(f"http://{host}{path}", None) for host, path in host_paths] + [(None, None)],
    )
    rule_rows = [(domain + prefix, verdict) for domain, prefix, verdict in rules]

    index = RuleIndex.build(
        spark.createDataFrame(rule_rows, ["rule", "verdict"]), urls_df
    )
    assert (
        max(len(row.rules) for row in index.by_host.collect()) <= HOT_DOMAIN_THRESHOLD
    )
    matched = index.match(urls_df).collect()
    assert len(matched) == len(host_paths) + 1
    for row in matched:
        actual = row.own and (row.own.verdict, row.own.rule)
        assert actual == find_longest_matching_rule(row.host, row.path, rules)


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(pages(spark, []), create_rules_df(spark, {})).collect() == []


def test_url_verdicts_match_reference_sql(spark, data_dir, stated):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == stated("url_verdicts")
