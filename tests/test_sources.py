from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from scanlake import Lake, schemas
from scanlake.sources.bills import explode_sbom_artifacts
from scanlake.sources.documents import list_document_files, read_folder
from scanlake.sources.manifest import get_distinct_repositories, read_manifest
from tests.builders import collect_multiset, collect_by_key, get_physical_plan


def test_read_folder_returns_one_row_per_matching_file(spark, tmp_path):
    expected_files = {
        "a b+c%.sarif": '{\n"ñ": 1}',
        "died.sarif": "",
        ".github.sarif": "1",
        "_site.sarif": "2",
    }
    ignored_files = {"notes.txt": "x", "_SUCCESS": "", ".a.sarif.crc": ""}
    for name, content in (expected_files | ignored_files).items():
        (tmp_path / name).write_text(content, "utf-8")
        os.utime(tmp_path / name, (86_400, 86_400))
    documents_df = read_folder(spark, str(tmp_path), ".sarif")
    assert collect_by_key(documents_df, "file_name", "content") == expected_files
    assert collect_by_key(documents_df, "file_name", "written_at")[
        "a b+c%.sarif"
    ] == datetime(1970, 1, 2)


def test_partition_directories_are_listed_in_parallel(spark, tmp_path):
    names = ["top.sarif", *[f"day={i % 4}/team={i}/{i}.sarif" for i in range(40)]]
    for name in [*names, "other/ignored.sarif"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    files_df = list_document_files(spark, tmp_path.as_uri(), ".sarif")
    rows = files_df.selectExpr("path", "spark_partition_id() AS task").collect()
    assert sorted(row.path for row in rows) == sorted(
        str(tmp_path / name) for name in names
    )
    assert len({row.task for row in rows}) > 3


def test_files_are_read_only_when_content_is_selected(spark, tmp_path):
    (tmp_path / "a.sarif").write_text("{}")
    documents_df = read_folder(spark, str(tmp_path), ".sarif")
    assert "ArrowEvalPython" in get_physical_plan(documents_df)
    assert "ArrowEvalPython" not in get_physical_plan(documents_df.select("file_name"))


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_directory_returns_empty_df_with_schema(spark, tmp_path, name):
    documents_df = read_folder(spark, str(tmp_path / name), ".sarif")
    assert documents_df.schema.simpleString() == schemas.DOCUMENT_SCHEMA.simpleString()
    assert documents_df.isEmpty()


def test_reads_json_manifest(spark, tmp_path):
    entries = [{"path": "clones/a/", "url": "u"}, {"path": "/"}, {"path": "b/a"}, None]
    (tmp_path / "repos.json").write_text(
        json.dumps({"repositories": entries}, indent=2)
    )
    manifest_df = Lake(spark, str(tmp_path)).repos
    assert manifest_df.count() == 4
    assert collect_multiset(get_distinct_repositories(manifest_df)) == {"a": 1}


def test_manifest_without_repositories_field_is_empty(spark, tmp_path):
    (tmp_path / "m.json").write_text("{}")
    assert read_manifest(spark, str(tmp_path / "m.json")).isEmpty()


def test_malformed_manifest_raises(spark, tmp_path):
    # Synthetic example of a truncated manifest.
    (tmp_path / "m.json").write_text('{"repositories": [')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_manifest(spark, str(tmp_path / "m.json")).collect()


@pytest.mark.parametrize("name", ["repos", "findings", "dataset_files", "advisories"])
def test_missing_input_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        getattr(Lake(spark, str(tmp_path)), name)


def test_json_sboms_load_with_table_schema(spark, tmp_path):
    raw_sbom = {
        "artifacts": [{"id": "1", "name": "lib", "foundBy": "lister", "cpes": [{}]}],
        "artifactRelationships": [{"parent": "s", "child": "1", "type": "contains"}],
        "source": {"id": "s"},
    }
    (tmp_path / "sboms").mkdir()
    (tmp_path / "sboms/app.json").write_text(json.dumps(raw_sbom, indent=1))
    # Synthetic example of a truncated SBOM.
    (tmp_path / "sboms/cut.json").write_text('{"artifacts": [')
    sboms_df = Lake(spark, str(tmp_path)).sboms
    assert sboms_df.schema.simpleString() == schemas.SBOM_SCHEMA.simpleString()
    assert collect_by_key(
        sboms_df, "file_name", "source_id", "artifacts.found_by", "relationships.type"
    ) == {
        "app.json": ("s", ["lister"], ["contains"]),
        "cut.json": (None, None, None),
    }


def test_explode_sbom_artifacts_prunes_unused_nested_fields(spark, data_dir):
    plan = get_physical_plan(
        explode_sbom_artifacts(Lake(spark, data_dir).sboms, "name", "type")
    )
    assert "artifacts:array<struct<name:string,type:string>>>" in plan
