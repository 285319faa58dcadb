"""Parsing and comparison of numeric versions, such as ``v4`` or ``1.2.0``, and version ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.expressions import or_default

DOTTED_NUMBERS_PATTERN = r"[0-9]{1,18}(?:\.[0-9]{1,18})*+"
_CLAUSE_PATTERN = rf"(?:[<>]=?|=)v?{DOTTED_NUMBERS_PATTERN}"
_RANGE_PATTERN = rf"\A{_CLAUSE_PATTERN}(?:(?:,|\|\|){_CLAUSE_PATTERN})*+\z"


def is_numeric_version(version: Column) -> Column:
    """Return whether the version is an optional 'v' plus dot-separated segments of 1-18 digits."""
    return or_default(version.rlike(rf"\Av?{DOTTED_NUMBERS_PATTERN}\z"), False)


def is_commit_hash(version: Column) -> Column:
    """Return whether the version is a full commit hash."""
    return or_default(version.rlike(r"\A[0-9a-f]{40}\z"), False)


def version_key(version: Column) -> Column:
    """Return the sort key of a numeric version as an integer array; null for any other version.

    Trailing zero segments are dropped so that ``v4`` and ``4.0.0`` have the same key.
    """
    normalized = F.regexp_replace(version, r"\Av|(?:\.0+)++\z", "")
    return F.when(
        is_numeric_version(version), F.split(normalized, r"\.").cast("array<bigint>")
    )


def newest_version(version: Column) -> Column:
    """Aggregate: return the highest numeric version as written; ties go to the smallest string."""
    # Negating reverses the sort order; the appended 1 makes the prefix 1.2 sort after 1.2.1.
    descending_key = F.array_append(
        F.transform(version_key(version), lambda segment: -segment), 1
    )
    candidate = F.struct(descending_key.alias("key"), version.alias("text"))
    return F.min(F.when(is_numeric_version(version), candidate))["text"]


def make_clause(operator: Column, bound: Column, upper: Column | None = None) -> Column:
    """Build a range clause from a comparison operator and the version key to compare against.

    If ``upper`` is given, all keys from ``bound`` to ``upper`` inclusive compare as equal.
    """
    upper = bound if upper is None else upper
    return F.struct(
        operator.alias("operator"), bound.alias("bound"), upper.alias("upper")
    )


def parse_range(constraint: Column) -> Column:
    """Parse a range like ``<1.2 || >=2,<2.4`` into an array of alternatives (arrays of clauses).

    Returns null if any clause is not a comparison with a numeric version.
    """
    compact = F.translate(constraint, " ", "")

    def parse_clause(text: Column) -> Column:
        return make_clause(
            F.regexp_extract(text, "^[<>=]+", 0),
            version_key(F.ltrim(text, F.lit("<>="))),
        )

    def parse_alternative(text: Column) -> Column:
        return F.transform(F.split(text, ","), parse_clause)

    return F.when(
        compact.rlike(_RANGE_PATTERN),
        F.transform(F.split(compact, r"\|\|"), parse_alternative),
    )


def in_range(key: Column, alternatives: Column) -> Column:
    """Return whether a version key satisfies every clause of at least one alternative."""

    def is_satisfied(clause: Column) -> Column:
        bound, upper = clause["bound"], clause["upper"]
        relation = (
            F.when(key < bound, "<").when(key > upper, ">").when(key <= upper, "=")
        )
        return clause["operator"].contains(relation)

    return F.exists(alternatives, lambda clauses: F.forall(clauses, is_satisfied))
