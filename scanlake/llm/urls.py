"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid)(=|$)|^$"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)"
_ALIAS_TAG_PATTERNS = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=["'\s]?([^"'\s<>]+)""",
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh)[^<>]*?\burl\s*=["'\s]?([^"'\s<>]+)""",
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or lacks ``://``.
    """
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Build a page key by dropping scheme, fragment and tracking parameters. Null if no host."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = F.concat(
        extract_host(url),
        _path_or_root(url),
        F.lit("?"),
        F.array_join(query_params, "&"),
    )
    return F.when(extract_host(url) != "", normalized)


def extract_alias_urls(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical link and meta refresh tags."""
    cleaned_html = F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = [
        F.regexp_extract(cleaned_html, pattern, 1) for pattern in _ALIAS_TAG_PATTERNS
    ]
    unescaped = [F.replace(target, F.lit("&amp;"), F.lit("&")) for target in targets]
    return F.when(
        html.rlike("|".join(_ALIAS_TAG_PATTERNS)),
        F.array_remove(F.array(*unescaped), ""),
    )


def resolve(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the page URL ``base`` to an absolute URL."""
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    base_dir = F.regexp_extract(_path_or_root(base), r"(?s)^.*/", 0)
    absolute_path = _remove_dot_segments(
        F.when(link.startswith("/"), path).otherwise(F.concat(base_dir, path))
    )
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("#"), F.concat(F.substring_index(base, "#", 1), link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base), link))
        .otherwise(
            F.concat(origin, absolute_path, F.regexp_extract(link, r"(?s)[?#].*", 0))
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _path_or_root(url: Column) -> Column:
    return F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*$", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
