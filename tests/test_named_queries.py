"""Test every named query against the provided, edge-case and empty datasets."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from scanlake.catalog import load_expected_sql, discover_queries
from scanlake.schemas import INPUT_SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import get_physical_plan, run_duckdb_sql, write_lake

QUERIES = discover_queries()
EXPECTED_SQL = load_expected_sql()
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "given": data_dir,
        "awkward": write_lake(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_lake(
            tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case, run concurrently since one query leaves most cores idle."""

    def run_query(dataset: str, query_name: str) -> pa.Table:
        result_df = QUERIES[query_name](spark, folders[dataset])
        assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))
        return result_df.toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def normalize_rows(result: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.11g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in result.to_pylist()
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["given", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    expected = run_duckdb_sql(folders[tables], EXPECTED_SQL[name])
    actual = results[tables, name].result()
    assert actual.column_names == expected.column_names
    assert normalize_rows(actual) == normalize_rows(expected)
    assert (actual.num_rows == 0) == (tables == "empty")


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in EXPECTED_SQL])
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_reference_sql_returns_no_duplicates(results, tables, name):
    row_counts = normalize_rows(results[tables, name].result())
    assert set(row_counts.values()) <= {1}, "a row repeats"
