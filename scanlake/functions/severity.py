"""Normalization and ranking of severities, and normalization of CWE IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.expressions import lookup, or_default
from scanlake.functions.text import null_if_empty

# Rated severities, most severe first. A severity's index is its rank.
RATED_SEVERITIES = ("critical", "high", "medium", "low")
PRIORITY_SEVERITIES = ("critical", "high")
UNKNOWN = "unknown"

# Maps SARIF result levels to severities; a missing level defaults to 'warning'.
LEVEL_SEVERITIES = {
    "error": "high",
    "warning": "medium",
    "note": "low",
    "recommendation": "low",
}
DEFAULT_LEVEL = "warning"


def normalize_severity(severity: Column) -> Column:
    """Lowercase the severity, replacing null with 'unknown'."""
    return or_default(F.lower(severity), UNKNOWN)


def severity_of_level(level: Column) -> Column:
    """Map a SARIF level to a severity, ignoring case; unrecognized levels map to 'unknown'."""
    return or_default(
        lookup(F.lower(or_default(level, DEFAULT_LEVEL)), LEVEL_SEVERITIES), UNKNOWN
    )


def severity_rank(severity: Column) -> Column:
    """Rank a severity from 0 ('critical') to 3 ('low'), case-sensitively; 4 if other or null."""
    return or_default(
        lookup(severity, {name: rank for rank, name in enumerate(RATED_SEVERITIES)}),
        len(RATED_SEVERITIES),
    )


def severity_from_rank(rank: Column) -> Column:
    """Map a :func:`severity_rank` back to its severity name."""
    return lookup(rank, dict(enumerate((*RATED_SEVERITIES, UNKNOWN))))


def worst_severity_rank(severity: Column) -> Column:
    """Aggregate: return the rank of the group's highest severity, ignoring case."""
    return F.min(severity_rank(F.lower(severity)))


def is_critical(severity: Column) -> Column:
    """Return whether the severity is critical, ignoring case."""
    return normalize_severity(severity) == "critical"


def is_priority(severity: Column) -> Column:
    """Return whether the severity is critical or high, ignoring case."""
    return normalize_severity(severity).isin(*PRIORITY_SEVERITIES)


def canonical_cwe(cwe_id: Column) -> Column:
    """Normalize a CWE ID, e.g. 'CWE-cwe-085' to 'CWE-85'; null if it has no CWE number."""
    number = F.regexp_extract(cwe_id, r"(?i)\A(?:cwe-){1,2}0*([0-9]+)\z", 1)
    return F.concat(F.lit("CWE-"), null_if_empty(number))
