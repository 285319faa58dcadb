"""String expressions for whitespace, file names, paths and code locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
_LINE_SUFFIX_PATTERN = r":([0-9]+)\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE}]")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def repository_of(file_name: Column) -> Column:
    """Derive the repository name from a scanner file name by removing the last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def split_path(path: Column) -> Column:
    """Split a path on '/' into its non-empty segments."""
    return F.array_remove(F.split(path, "/"), "")


def base_name(path: Column) -> Column:
    """Return the last non-empty segment of a path, or null if there is none."""
    return F.try_element_at(split_path(path), F.lit(-1))


def parent_directories(path: Column) -> Column:
    """Return the names of a file's parent directories, outermost first."""
    segments = split_path(path)
    return F.slice(segments, 1, F.greatest(F.array_size(segments) - 1, F.lit(0)))


def first_location_path(locations: Column) -> Column:
    """Return the path of a package's first location, or 'unknown' if it is missing or empty."""
    return F.coalesce(null_if_empty(F.get(locations, 0)["path"]), F.lit("unknown"))


def file_of(location: Column) -> Column:
    """Extract the file path from a ``path:line`` location."""
    return F.regexp_replace(location, _LINE_SUFFIX_PATTERN, "")
