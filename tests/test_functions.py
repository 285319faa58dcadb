from __future__ import annotations

from datetime import datetime
from itertools import pairwise, product

import pytest
from packaging.version import Version
from pyspark.sql import functions as F

from scanlake.functions import (
    native_versions,
    severity,
    strict_json,
    text,
    times,
    versions,
)
from scanlake.schemas import LONG, TEXT, build_struct, build_struct_array
from tests.builders import evaluate_column_function, make_df


def assert_function_outputs(function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(function, list(cases)), strict=True))
        == cases
    )


def test_repository_of_strips_only_last_extension():
    assert_function_outputs(
        text.repository_of, {"a.js.json": "a.js", "plain": "plain", "a.json\n": "a"}
    )


def test_base_name_returns_last_non_empty_path_segment():
    assert_function_outputs(
        text.base_name, {"a/b//": "b", " b ": " b ", "//": None, "": None, None: None}
    )


def test_strip_removes_only_spaces_tabs_and_line_endings():
    assert_function_outputs(
        text.strip, {" \t\r\na b\n": "a b", "\x0ba\xa0": "\x0ba\xa0"}
    )


def test_file_of_strips_only_trailing_line_number():
    assert_function_outputs(
        text.file_of, {"a.py:3:4": "a.py:3", "unknown": "unknown", "a.py:": "a.py:"}
    )


def test_levels_map_to_severities():
    assert_function_outputs(
        severity.severity_of_level,
        {
            "error": "high",
            "WARNING": "medium",
            "note": "low",
            "recommendation": "low",
            None: "medium",
            " error": "unknown",
        },
    )


def test_severity_rank_requires_exact_match():
    assert_function_outputs(
        severity.severity_rank,
        {"critical": 0, "low": 3, "High": 4, "negligible": 4, None: 4},
    )


def test_cwe_ids_are_normalized():
    assert_function_outputs(
        severity.canonical_cwe,
        {
            "CWE-cwe-085": "CWE-85",
            "cwe-000": "CWE-0",
            "CWE-" + "7" * 30: "CWE-" + "7" * 30,
            "CWE-CWE-CWE-1": None,
            "CWE-7\n": None,
            "CWE-": None,
        },
    )


def test_iso_timestamps_are_parsed_as_utc():
    assert_function_outputs(
        times.parse_iso_time,
        {
            "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
            "2026-03-08T02:30:00.5Z": datetime(2026, 3, 8, 2, 30, 0, 500_000),
            "2026-01-01T00:10:00+05:45": datetime(2025, 12, 31, 18, 25),
            "2026-01-01T00:10:00-00:30": datetime(2026, 1, 1, 0, 40),
            "2026-02-30T00:00:00": None,
            "2026-01-01T24:00:00": None,
            "2026-01-01T00:00:00+25:00": None,
            "2026-01-01T00:00:00.1234567": None,
            "2026-01-01": None,
        },
    )


def test_iso_timestamps_include_microseconds_only_when_nonzero():
    assert_function_outputs(
        lambda timestamp: times.format_iso_time(timestamp.cast("timestamp_ntz")),
        {
            "2026-03-08 02:30:00": "2026-03-08T02:30:00+00:00",
            "2026-03-08 02:30:00.05": "2026-03-08T02:30:00.050000+00:00",
        },
    )


def test_is_json_requires_exactly_one_value():
    valid = ["{}", " [1, 2]\n", "null", '"]"', "-1.5e3", '{"a":1,"a":2}']
    # Synthetic malformed inputs, some crafted to close the array the parser wraps them in.
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '1,"2"]} ',
        "{'a':1}",
        "NaN",
        "[1,]",
        '"\t"',
    ]
    assert_function_outputs(
        strict_json.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False),
    )


def test_parse_object_handles_very_large_string_value(spark):
    text = F.concat(F.lit('{"name":"'), F.repeat(F.lit("x"), F.col("id")), F.lit('"}'))
    name = strict_json.parse_object(text, build_struct(name=TEXT))["name"]
    assert (
        spark.range(21_000_000, 21_000_001).select(F.length(name)).first()[0]
        == 21_000_000
    )


def test_parse_object_preserves_numeric_version_literal():
    cases = {"1.10": "1.10", "1e3": "1e3", '"1.10"': "1.10", "1.2.3": None, "01": None}
    assert_function_outputs(
        lambda content: strict_json.parse_object(content, build_struct(version=TEXT))[
            "version"
        ],
        {f'{{"version": {literal}}}': version for literal, version in cases.items()},
    )


def test_parse_object_returns_null_on_schema_mismatch():
    schema = build_struct(items=build_struct_array(name=TEXT, line=LONG))
    valid = [
        "{}",
        '{"items":[null,{"name":7}],"other":[[]]}',
        '{"malformed":1,"_seal":{}}',
    ]
    # Synthetic documents, each with a value of the wrong type.
    invalid = [
        "null",
        "[{}]",
        '{"items":{}}',
        '{"items":[1]}',
        '{"items":[{"line":"1"}]}',
    ]
    assert_function_outputs(
        lambda content: strict_json.parse_object(content, schema).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_optional_field_of_wrong_type_is_null():
    def make_reader(accessor):
        return lambda content: accessor(F.parse_json(content), "$[0]")

    assert_function_outputs(
        make_reader(strict_json.integer_at),
        {"[7]": 7, '["7"]': None, "[7.0]": None, "{}": None},
    )
    assert_function_outputs(
        make_reader(strict_json.number_at),
        {"[7]": 7.0, "[0.25]": 0.25, "[1e2]": 100, "[true]": None},
    )
    assert_function_outputs(
        make_reader(strict_json.text_at),
        {'["a"]': "a", "[true]": "true", "[[]]": None, "[null]": None},
    )


@pytest.mark.parametrize(
    ("constraint", "verdicts"),
    [
        (
            ">=4.0.0,<4.1.3",
            {"4": True, "v4": True, "4.1.2.9": True, "4.1.3": False, "3.9": False},
        ),
        ("<9", {"10": False, "08": True, "trunk": None, "1" * 19: None}),
        ("<1 || > 2, <=3", {"0.9": True, "2": False, "2.0.1": True, "3.0": True}),
        ("<1 || ~2", {"0.9": None}),
        ("==1", {"1": None}),
        ("", {"1": None}),
    ],
)
def test_numeric_version_ranges(constraint, verdicts):
    parsed_range = versions.parse_range(F.lit(constraint))
    assert_function_outputs(
        lambda version: versions.in_range(versions.version_key(version), parsed_range),
        verdicts,
    )


def test_newest_version_breaks_ties_lexicographically():
    versions_df = make_df(
        "v string", [("1.9",), ("v1.10",), ("1.10.0",), ("1",), ("2rc1",), (None,)]
    )
    assert versions_df.agg(versions.newest_version(F.col("v"))).first()[0] == "1.10.0"


@pytest.mark.parametrize(
    ("ecosystem", "ascending"),
    [
        (
            "python",
            "1.0.dev1 1.0a1.dev1 1.0a1 1.0a12 1.0b2 1.0b2.post1 1.0rc1 1.0 1.0.post1.dev1 "
            "1.0.post1 1.0.1 1.10 1!0.1",
        ),
        (
            "npm",
            "1.0.0-0 1.0.0-alpha 1.0.0-alpha.1 1.0.0-alpha.beta 1.0.0-beta 1.0.0-beta.2 "
            "1.0.0-beta.11 1.0.0-rc.1 1.0.0 1.0.1-alpha",
        ),
        (
            "java-archive",
            "1-alpha-1 1-a2 1-beta 1-M3 1-rc1-SNAPSHOT 1-RC1 1-SNAPSHOT 1 1-sp1 1-jre 1.0.1",
        ),
        (
            "go-module",
            "v0.0.0-20190101120000-abcdef123456 v0.0.1 v2.0.0+incompatible v2.0.1",
        ),
    ],
)
def test_native_version_key_follows_ecosystem_ordering(ecosystem, ascending):
    keys = evaluate_column_function(
        lambda v: native_versions.native_version_key(F.lit(ecosystem), v),
        ascending.split(),
    )
    assert all(lower < higher for lower, higher in pairwise(keys))


def test_python_version_ordering_matches_packaging_library():
    parts = [
        ["", "v", "1!"],
        ["0", "1", "1.0.0", "1.0.1", "1.10"],
        ["", "a", "A1", "-beta.2", "c1", "rc10", "_preview2"],
        ["", "-1", ".post", "rev2"],
        ["", "dev", ".dev12"],
        ["", "+abc.2", "+abc.10", "+5"],
    ]
    sorted_versions = sorted(map("".join, product(*parts)), key=Version)
    keys = evaluate_column_function(
        lambda v: native_versions.native_version_key(F.lit("python"), v),
        sorted_versions,
    )
    assert keys == sorted(keys)
    assert len({str(key) for key in keys}) == len(set(map(Version, sorted_versions)))


def test_ecosystem_specific_version_ranges():
    # Each case is (ecosystem, constraint, matching versions, non-matching versions).
    cases = [
        ("npm", "^1.2.3", "1.2.3 1.9", "1.2.2 2.0.0-alpha 2"),
        ("npm", "^0.2.3", "0.2.9", "0.3"),
        ("npm", "^0.0.3", "0.0.3", "0.0.4"),
        ("npm", "~1.2.3", "1.2.9", "1.3 1.2.3-beta"),
        ("npm", "~1", "1.9", "2"),
        ("npm", "1.2.x || >=3 <4", "1.2 1.2.7 3.5", "1.3 4"),
        ("npm", "1.2 - 1.4", "1.2 1.4.9", "1.1 1.5"),
        ("npm", "*", "0 99", ""),
        ("npm", "1.2", "1.2.5", "1.3"),
        ("npm", ">=1.0 <=1.2", "1.2.5", "1.3"),
        ("npm", ">1.2 <2", "1.3.0", "1.2.5"),
        (
            "npm",
            f">1.0.0-rc.{'9' * 40}",
            f"1.0.0-rc.1{'0' * 40}",
            f"1.0.0-rc.{'9' * 39}8",
        ),
        ("python", "==1.0+xyz", "1.0+XYZ", "1.0+abc 1.0"),
        ("python", "<=1.0", "1.0+abc", "1.0.post1"),
        ("python", "!=1.2.*", "1.3rc1 1.1", "1.2.7 1.2rc1"),
        ("java-archive", ">1.0-rc1.1", "1.0-rc1.2", "1.0-rc1.1.0 1.0-rc1"),
        ("java-archive", "<=1.0-beta-1-1", "1.0-b1", "1.0-beta-1-2"),
        ("rust-crate", "1.2", "1.2 1.9", "1.1 2"),
        ("python", "~=1.4.2", "1.4.2 1.4.9", "1.5 1.4.1"),
        ("python", "~= 1.4", "1.9", "2"),
        ("python", "==1.4.*, !=1.4.2", "1.4 1.4.3", "1.4.2 1.5"),
        ("python", ">=1, <2rc1", "2b1 2.dev0", "2rc1 2 1rc1"),
        ("java-archive", "[1.0,2.0)", "1 2.0-SNAPSHOT", "2.0.Final 1.0-SNAPSHOT"),
        ("java-archive", "(,1.0],[1.2,)", "0.5 1.0 1.2 9", "1.1"),
        ("java-archive", "[1.5]", "1.5.0", "1.5.1"),
    ]
    expected = {
        (ecosystem, constraint, version): is_match
        for ecosystem, constraint, matching, non_matching in cases
        for is_match, version_list in ((True, matching), (False, non_matching))
        for version in version_list.split()
    }
    expected |= {
        ("npm", invalid_constraint, "1"): None
        for invalid_constraint in ("", "soon", "<1 ||", "^x.y")
    }

    def satisfies_constraint(ecosystem, constraint, version):
        parsed_range = native_versions.parse_native_range(ecosystem, constraint)
        return versions.in_range(
            native_versions.native_version_key(ecosystem, version), parsed_range
        )

    actual = evaluate_column_function(
        satisfies_constraint, *zip(*expected, strict=True)
    )
    assert dict(zip(expected, actual, strict=True)) == expected
