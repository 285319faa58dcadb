"""Row and DataFrame builders for tests. All names, IDs and text are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanlake.schemas import INPUT_SCHEMAS

NOON = datetime(2026, 3, 30, 12)

_id_counter = count(1)


def get_week_start(week_offset: int) -> date:
    return date(2026, 1, 5) + timedelta(weeks=week_offset)


def finding(**values) -> dict:
    return {
        "vulnerability_id": "ADV-1",
        "type": "dependency",
        "source_tool": "grype",
        "repository": "app",
        "location": "/deps.lock",
        "severity": "high",
        "description": "text",
        "detected_at": NOON,
        "run_date": get_week_start(0),
        "received_at": values.get("detected_at", NOON),
    } | values


def code_finding(location: str, **values) -> dict:
    defaults = {
        "vulnerability_id": "py/rule",
        "type": "codeql",
        "source_tool": "codeql",
    }
    return finding(location=location, **(defaults | values))


def step(status: str = "success", **values) -> dict:
    defaults = {
        "repo_name": "app",
        "step_name": "clone",
        "run_date": get_week_start(0),
        "logged_at": NOON,
    }
    return defaults | {"status": status} | values


def call(**values) -> dict:
    return {
        "call_id": next(_id_counter),
        "repo_name": "app",
        "step_name": "clone",
        "started_at": NOON,
        "output_existed": False,
        "timed_out": False,
        "exit_code": 0,
    } | values


def document(file_name: str, content, written_at: datetime = NOON) -> dict:
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return {"file_name": file_name, "written_at": written_at, "content": text}


def make_sarif_run(results: list, rules: list = ()) -> dict:
    return {"tool": {"driver": {"rules": list(rules)}}, "results": results}


def log(repository: str, *rule_ids: str, **values) -> dict:
    results = [{"ruleId": rule_id} for rule_id in rule_ids]
    return document(
        f"{repository}.sarif", {"runs": [make_sarif_run(results)]}, **values
    )


def report(repository: str, *vuln_ids: str, severity: str = "High", **values) -> dict:
    matches = [
        {"vulnerability": {"id": vuln_id, "severity": severity}} for vuln_id in vuln_ids
    ]
    return document(f"{repository}.json", {"matches": matches}, **values)


def artifact(name: str | None, version: str | None = "1.0", **values) -> dict:
    return {"id": name, "name": name, "version": version, "type": "python"} | values


def depends(child: str, parent: str) -> dict:
    return {"child": child, "parent": parent, "type": "dependency-of"}


def bill(repository: str, artifacts: list | None = (), **values) -> dict:
    return {
        "file_name": f"{repository}.json",
        "written_at": NOON,
        "artifacts": artifacts,
    } | values


def revision(constraint: str | None = "<2", **values) -> dict:
    return {
        "revision_id": next(_id_counter),
        "vulnerability_id": "ADV-1",
        "published_at": NOON,
        "modified_at": NOON,
        "withdrawn": False,
        "ecosystem": "python",
        "package_name": "lib",
        "version_constraint": constraint,
        "severity": "High",
    } | values


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(INPUT_SCHEMAS[name], rows), INPUT_SCHEMAS[name]
    )


def make_df(ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, records), schema
    )


def evaluate_column_function(column_fn, *columns: list) -> list:
    """Apply a column function to lists of strings, one per argument, and collect the results."""
    column_names = [f"c{index}" for index in range(len(columns))]
    input_df = make_df(
        ", ".join(f"{name} string" for name in column_names), zip(*columns, strict=True)
    )
    return [
        row[0]
        for row in input_df.select(
            column_fn(*[input_df[name] for name in column_names])
        ).collect()
    ]


def write_rows(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[name], rows), path)


def write_lake(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` into a multiset of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def run_duckdb_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive execution may not have finalized yet."""
    return df._jdf.queryExecution().executedPlan().toString()
