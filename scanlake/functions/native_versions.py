"""Ecosystem-specific parsing and ordering of versions and version ranges.

Python follows PEP 440, Java follows Maven, and every other ecosystem Semantic Versioning 2.0.
A sort key is a struct of ``epoch``, ``release`` and ``stage`` that preserves version order, so
:func:`scanlake.functions.versions.in_range` also works with these ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.expressions import eval_once, lookup, or_default
from scanlake.functions.versions import DOTTED_NUMBERS_PATTERN, make_clause, version_key

PYTHON = "python"
MAVEN = "java-archive"
CARGO = "rust-crate"
NPM = "npm"

# Capture groups: epoch, release, qualifier, and the label after '+' (affects only Python ordering).
_VERSION_PATTERN = rf"\A[vV]?(?:([0-9]{{1,9}})!)?({DOTTED_NUMBERS_PATTERN})([-._A-Za-z][-._0-9A-Za-z]*)?(?:\+(\S+))?\z"

# Qualifier ranks in ascending order; an empty qualifier denotes the final release.
_PYTHON_PHASES = {
    "a": 1,
    "alpha": 1,
    "b": 2,
    "beta": 2,
    "c": 3,
    "rc": 3,
    "pre": 3,
    "preview": 3,
}
_PYTHON_QUALIFIER_PATTERN = (
    r"\A(?:[-._]?(alpha|a|beta|b|rc|c|preview|pre)[-._]?([0-9]*))?"
    r"(-[0-9]+|[-._]?(?:post|rev|r)[-._]?[0-9]*)?([-._]?dev[-._]?[0-9]*)?\z"
)
_MAVEN_PHASES = {
    "alpha": 1,
    "beta": 2,
    "milestone": 3,
    "rc": 4,
    "snapshot": 5,
    "ga": 6,
    "sp": 7,
}
# Normalize a Maven qualifier: expand aliases, drop trailing zero/'ga' tokens, append a terminator.
_MAVEN_QUALIFIER_REWRITES = (
    (r"\A(?=[a-z])|(?<=[a-z])(?=[0-9])|(?<=[0-9])(?=[a-z])", "~"),
    (r"\ba~", "alpha-"),
    (r"\bb~", "beta-"),
    (r"\bm~", "milestone-"),
    ("[~_]", "-"),
    (r"\bcr\b", "rc"),
    (r"\b(?:final|release)\b", "ga"),
    (r"(?:[-.](?:0+|ga)?)+(?=-|\z)", ""),
    (r"\z", "-ga"),
)

# Rewrites that convert interval and hyphen notation to comparisons, applied in order.
_RANGE_NOTATION_REWRITES = (
    (r"(?<=[\])])\s*,\s*(?=[\[(])", "||"),
    (r"\[\s*([^\s,\]]+)\s*\]", "=$1"),
    (r"[\[(]\s*,", ","),
    (r",\s*[\])]", ","),
    (r"([^\s,]+)\s*\]", "<=$1"),
    (r"([^\s,]+)\s*\)", "<$1"),
    (r"\[", ">="),
    (r"\(", ">"),
    (r"(\S+)\s+-\s+([0-9.]+)(?![^\s|])", ">=$1,<=$2.*"),
    (r"(\S+)\s+-\s+(\S+)", ">=$1,<=$2"),
    (r"([<>=~^])\s+", "$1"),
)
_OPERATOR_PATTERN = r"\A(?:~[=>]?|\^|[<>]=?|={1,3}|!=)?"
_WILDCARD_PATTERN = r"(?:\.[*xX])+\z"
_PARTIAL_VERSION_PATTERN = r"\A[vV]?[0-9]+(?:\.[0-9]+)?\z"


def native_version_key(ecosystem: Column, version: Column) -> Column:
    """Return the sort key of a version, or null if the version is invalid in its ecosystem."""
    epoch, release, qualifier, label = (
        F.regexp_extract(version, _VERSION_PATTERN, n) for n in range(1, 5)
    )

    def build_stage_key(text: Column) -> Column:
        return (
            F.when(
                ecosystem == PYTHON,
                _python_qualifier_key(F.lower(text), F.lower(label)),
            )
            .when(ecosystem == MAVEN, _maven_qualifier_key(F.lower(text)))
            .otherwise(_semver_qualifier_key(text))
        )

    key = _key(
        or_default(epoch.try_cast("int"), 0),
        version_key(release),
        eval_once(qualifier, build_stage_key),
    )
    return eval_once(
        key, lambda k: F.when(k["release"].isNotNull() & k["stage"].isNotNull(), k)
    )


def min_version_key() -> Column:
    """Return the sort key of version 0."""
    return _key(F.lit(0), F.array(F.lit(0).cast("bigint")), F.lit("~"))


def max_version_key() -> Column:
    """Return a key that sorts after every version, representing the head of a branch."""
    return _key(F.lit(2**31 - 1), F.array().cast("array<bigint>"), F.lit(""))


def parse_native_range(ecosystem: Column, constraint: Column) -> Column:
    """Parse a range into alternatives of clauses, like ``parse_range``; null if it is invalid.

    Besides comparisons, supports ``^1.2``, ``~1.2``, ``~=1.2``, ``1.2.x``, ``*``, ``!=1.2``,
    ``1.2 - 1.4`` and intervals such as ``[1.2,1.4)``. For npm and Cargo, ``1.2`` in a comparison
    means all of ``1.2.x``. A Python pre-release sorts before its release, so ``2.0rc1`` matches
    ``<2.0``: an installer would not select it, but it still lacks the fix.
    """
    normalized = reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        _RANGE_NOTATION_REWRITES,
        constraint,
    )

    def parse_alternative(text: Column) -> Column:
        terms = F.array_remove(F.split(text, r"[,\s]+"), "")
        clauses = F.flatten(
            F.transform(terms, lambda term: _parse_range_term(ecosystem, term))
        )
        return F.when(F.array_size(terms) > 0, clauses)

    alternatives = F.transform(F.split(normalized, r"\|\|"), parse_alternative)
    return eval_once(
        alternatives, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)
    )


def _key(epoch: Column, release: Column, stage: Column) -> Column:
    return F.struct(
        epoch.alias("epoch"), release.alias("release"), stage.alias("stage")
    )


def _sortable_number(text: Column) -> Column:
    """Encode the first number in ``text`` (or 0) with a length prefix so it sorts numerically."""
    digits = F.regexp_extract(text, "(?=[0-9])0*([0-9]*)", 1)
    return F.format_string("%010d%s", F.length(digits), digits)


def _sortable_parts(text: Column, separator: str, numeric_prefix: str) -> Column:
    """Encode ``text`` to sort part by part; ``numeric_prefix`` orders numbers relative to words."""

    def encode_part(part: Column) -> Column:
        number = F.concat(F.lit(numeric_prefix), _sortable_number(part))
        return F.when(part.rlike(r"\A[0-9]+\z"), number).otherwise(part)

    return F.array_join(F.transform(F.split(text, separator), encode_part), " ")


def _python_qualifier_key(qualifier: Column, label: Column) -> Column:
    phase, number, post, dev = (
        F.regexp_extract(qualifier, _PYTHON_QUALIFIER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    is_dev_only = (phase == "") & (post == "") & (dev != "")
    stage = F.concat(
        F.when(is_dev_only, 0)
        .otherwise(or_default(lookup(phase, _PYTHON_PHASES), 4))
        .cast("string"),
        _sortable_number(number),
        F.when(post == "", "!").otherwise(_sortable_number(post)),
        F.when(dev == "", "~").otherwise(_sortable_number(dev)),
        F.lit("+"),
        _sortable_parts(label, "[-._]", "{"),
    )
    return F.when(qualifier.rlike(_PYTHON_QUALIFIER_PATTERN), stage)


def _maven_qualifier_key(qualifier: Column) -> Column:
    def encode_token(token: Column) -> Column:
        # Sort order: known phases, other words, numbers after '-', then numbers after '.'.
        text = F.substr(token, F.lit(2))
        number = F.concat(F.lit("~"), F.left(token, F.lit(1)), _sortable_number(text))
        word = F.coalesce(lookup(text, _MAVEN_PHASES).cast("string"), text)
        return F.when(text.rlike("[0-9]"), number).otherwise(word)

    normalized = reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        _MAVEN_QUALIFIER_REWRITES,
        qualifier,
    )
    tokens = F.regexp_extract_all(normalized, F.lit(r"[-.]\w+"), 0)
    return F.array_join(F.transform(tokens, encode_token), " ")


def _semver_qualifier_key(qualifier: Column) -> Column:
    pre_release = _sortable_parts(F.regexp_replace(qualifier, r"\A-", ""), r"\.", "#")
    return F.when(qualifier == "", "~").when(~qualifier.startswith("."), pre_release)


def _parse_range_term(ecosystem: Column, term: Column) -> Column:
    """Parse one range term into an array of comparison clauses, or null if it is invalid."""
    raw_operator = F.regexp_extract(term, _OPERATOR_PATTERN, 0)
    default_operator = F.when(
        (ecosystem == CARGO) & ~term.rlike(_WILDCARD_PATTERN), "^"
    ).otherwise("=")
    operator = (
        F.when(raw_operator == "", default_operator)
        .when(raw_operator.startswith("="), "=")
        .otherwise(raw_operator)
    )

    version = F.regexp_replace(term, f"{_OPERATOR_PATTERN}|{_WILDCARD_PATTERN}", "")
    is_series = term.rlike(_WILDCARD_PATTERN) | (
        ecosystem.isin(NPM, CARGO) & version.rlike(_PARTIAL_VERSION_PATTERN)
    )
    segments = F.split(F.regexp_extract(version, _VERSION_PATTERN, 2), r"\.").try_cast(
        "array<bigint>"
    )
    n_segments = F.array_size(segments)
    non_zero_flags = F.transform(segments, lambda segment: segment > 0)
    first_non_zero = F.nullifzero(F.array_position(non_zero_flags, True))
    # Number of leading release segments pinned by a caret, tilde or wildcard range.
    n_pinned = (
        F.when(operator == "^", F.coalesce(first_non_zero.cast("int"), n_segments))
        .when(operator == "~", F.least(n_segments, F.lit(2)))
        .when(operator.startswith("~"), F.greatest(n_segments - 1, F.lit(1)))
        .otherwise(n_segments)
    )
    next_release = F.array_append(
        F.slice(segments, 1, n_pinned - 1), F.get(segments, n_pinned - 1) + 1
    )

    def build_clauses(key: Column) -> Column:
        # An empty stage sorts before all pre-releases of a version.
        series_start = key.withField("stage", F.lit(""))
        series_end = _key(key["epoch"], next_release, F.lit(""))
        # A Python version without a local label also matches all of its local versions.
        last_build = key.withField(
            "stage", F.regexp_replace(key["stage"], r"\+\z", "+~")
        )
        relation = F.replace(operator, F.lit("!="), F.lit("<>"))
        return (
            F.when(key.isNull(), None)
            .when(
                operator.rlike("[~^]"),
                F.array(make_clause(F.lit("="), key, series_end)),
            )
            .when(is_series, F.array(make_clause(relation, series_start, series_end)))
            .otherwise(F.array(make_clause(relation, key, last_build)))
        )

    parsed = eval_once(
        eval_once(version, lambda text: native_version_key(ecosystem, text)),
        build_clauses,
    )
    return F.when(term.isin("*", "x", "X"), F.array()).otherwise(parsed)
