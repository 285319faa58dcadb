"""Strict JSON parsing and lenient access to optional fields.

``from_json`` stops after the first value, so it accepts a file with trailing content as valid.
These functions wrap the text in an array whose last element is a sentinel, the hash of the text.
The sentinel is parsed as the second of two elements only if the text is exactly one JSON value,
so a single pass both validates and parses a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from scanlake.functions.expressions import eval_once
from scanlake.schemas import TEXT, build_struct

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The parser's default limits would reject a valid document containing one very large value.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# Matches a version written as a JSON number. The parser would read 1.10 as 1.1, a different version.
_UNQUOTED_VERSION_PATTERN = (
    r'(versions?"\s*:\s*\[?\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?)'
)


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinel(
    text: Column,
    element_type: DataType,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse ``[text, sentinel]`` as an array of ``element_type``; null unless it is exactly that pair."""
    sentinel = F.format_string(sentinel_template, _seal(text))
    wrapped = F.concat(F.lit('{"pair":['), text, F.lit(","), sentinel, F.lit("]}"))

    def extract_valid_pair(parsed: Column) -> Column:
        pair = parsed["pair"]
        ends_with_sentinel = (F.array_size(pair) == 2) & (
            get_sentinel(F.get(pair, 1)) == _seal(text)
        )
        return F.when(parsed["malformed"].isNull() & ends_with_sentinel, pair)

    return eval_once(
        F.from_json(
            wrapped,
            build_struct(pair=ArrayType(element_type), malformed=TEXT),
            _STRICT_JSON_OPTIONS,
        ),
        extract_valid_pair,
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with the given ``schema``.

    Returns null unless the text is exactly one JSON object whose array, object and integer fields
    match the schema. Missing fields, JSON nulls and unknown fields are all allowed.
    """
    schema_with_sentinel = build_struct(schema, _seal=TEXT)

    def parse(quoted: Column) -> Column:
        return _parse_with_sentinel(
            quoted, schema_with_sentinel, '{"_seal":"%s"}', lambda last: last["_seal"]
        )

    return F.get(
        eval_once(F.regexp_replace(text, _UNQUOTED_VERSION_PATTERN, '$1"$2"'), parse), 0
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type."""
    return _parse_with_sentinel(text, TEXT, '"%s"', lambda last: last).isNotNull()


def array_at(value: Column, path: str = "$") -> Column:
    """Extract the array at ``path`` from a variant; null if there is no array at that path."""
    return F.try_variant_get(value, path, "array<variant>")


def _scalar_at(value: Column, path: str, type_pattern: str, target_type: str) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        actual_type.rlike(f"^(?:{type_pattern})"),
        F.try_variant_get(value, path, target_type),
    )


def text_at(value: Column, path: str) -> Column:
    """Extract the scalar at ``path`` from a variant as a string; null for an array or object."""
    return _scalar_at(value, path, "STRING|BIGINT|DECIMAL|DOUBLE|BOOLEAN", "string")


def integer_at(value: Column, path: str) -> Column:
    """Extract the integer at ``path`` from a variant; null for any other type, such as ``"7"``."""
    return _scalar_at(value, path, "BIGINT", "bigint")


def number_at(value: Column, path: str) -> Column:
    """Extract the number at ``path`` from a variant as a double; null for non-numeric types."""
    return _scalar_at(value, path, "BIGINT|DECIMAL|DOUBLE", "double")
