"""Small general-purpose expression builders."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a literal map, returning null if it is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def or_default(value: Column, default: object) -> Column:
    """Return ``value``, or the literal ``default`` if it is null."""
    return F.coalesce(value, F.lit(default))


def or_empty_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def array_length(items: Column) -> Column:
    """Return the size of an array as a bigint, or 0 for a null array."""
    return or_default(F.array_size(items), 0).cast("bigint")


def null_string() -> Column:
    """Return a null literal of type string."""
    return F.lit(None).cast("string")


def sum_if(condition: Column, column_name: str) -> Column:
    """Aggregate: sum ``column_name`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def null_safe_hash(*column_names: str) -> Column:
    """Return a 64-bit hash of the given columns that also accounts for which ones are null."""
    return F.xxhash64(*column_names, *[F.isnull(name) for name in column_names])
