"""Schemas and key columns of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored as UTC without a time zone, so results never depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of ``bases`` followed by ``fields``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_struct_array(*bases: StructType, **fields: DataType) -> ArrayType:
    """Build an array type whose element type comes from :func:`build_struct`."""
    return ArrayType(build_struct(*bases, **fields))


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# The two scanners and the finding type each one reports.
CODE_TOOL = "codeql"
DEPENDENCY_TOOL = "grype"
CODE_FINDING_TYPE = "codeql"
DEPENDENCY_FINDING_TYPE = "dependency"
FINDING_TYPE_BY_TOOL = {
    CODE_TOOL: CODE_FINDING_TYPE,
    DEPENDENCY_TOOL: DEPENDENCY_FINDING_TYPE,
}
# The tool that generates SBOMs.
SBOM_TOOL = "syft"

FINDING_SCHEMA = build_struct(
    vulnerability_id=TEXT,
    type=TEXT,
    source_tool=TEXT,
    repository=TEXT,
    location=TEXT,
    severity=TEXT,
    description=TEXT,
    cwe_id=TEXT,
    package_name=TEXT,
    installed_version=TEXT,
    fixed_version=TEXT,
    detected_at=TIMESTAMP,
)
ARCHIVED_FINDING_SCHEMA = build_struct(
    FINDING_SCHEMA, run_date=DATE, received_at=TIMESTAMP
)
# The issue key identifies a finding across runs; only package_name may be null.
ISSUE_KEY_COLUMNS = (
    "repository",
    "type",
    "vulnerability_id",
    "location",
    "package_name",
)

STEP_SCHEMA = build_struct(
    repo_name=TEXT, step_name=TEXT, status=TEXT, output_path=TEXT, error_message=TEXT
)
ARCHIVED_STEP_SCHEMA = build_struct(STEP_SCHEMA, run_date=DATE, logged_at=TIMESTAMP)

RUN_SUMMARY_SCHEMA = build_struct(
    run_date=DATE,
    repos_processed=LONG,
    repos_failed=LONG,
    n_steps=LONG,
    total_vulnerabilities=LONG,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
)

MANIFEST_ENTRY_SCHEMA = build_struct(path=TEXT, url=TEXT, stars=LONG)
REPO_FILE_SCHEMA = build_struct(repository=TEXT, path=TEXT, size_bytes=LONG)

TOOL_CALL_SCHEMA = build_struct(
    call_id=LONG,
    repo_name=TEXT,
    step_name=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    output_existed=BOOLEAN,
    timed_out=BOOLEAN,
    exit_code=INT,
    stderr=TEXT,
    stdout=TEXT,
)

DOCUMENT_SCHEMA = build_struct(file_name=TEXT, written_at=TIMESTAMP, content=TEXT)

ARTIFACT_SCHEMA = build_struct(
    id=TEXT,
    name=TEXT,
    version=TEXT,
    type=TEXT,
    language=TEXT,
    purl=TEXT,
    found_by=TEXT,
    locations=build_struct_array(path=TEXT),
)
SBOM_SCHEMA = build_struct(
    file_name=TEXT,
    written_at=TIMESTAMP,
    source_id=TEXT,
    artifacts=build_struct_array(ARTIFACT_SCHEMA),
    files=build_struct_array(id=TEXT, path=TEXT),
    relationships=build_struct_array(parent=TEXT, child=TEXT, type=TEXT),
)

ADVISORY_REVISION_SCHEMA = build_struct(
    revision_id=LONG,
    vulnerability_id=TEXT,
    published_at=TIMESTAMP,
    modified_at=TIMESTAMP,
    withdrawn=BOOLEAN,
    ecosystem=TEXT,
    package_name=TEXT,
    version_constraint=TEXT,
    fix_versions=TEXT_ARRAY,
    severity=TEXT,
    description=TEXT,
    cwe_ids=TEXT_ARRAY,
    aliases=TEXT_ARRAY,
)

TECHNIQUE_MAPPING_SCHEMA = build_struct(
    vulnerability_id=TEXT, package_name=TEXT, tactic_id=TEXT, technique_id=TEXT
)

CODE_FINDING_SCHEMA = build_struct(
    repository=TEXT,
    run_date=DATE,
    vulnerability_id=TEXT,
    location=TEXT,
    description=TEXT,
)
CODE_DIFF_SCHEMA = build_struct(
    repository=TEXT,
    run_date=DATE,
    old_path=TEXT,
    new_path=TEXT,
    hunks=build_struct_array(start=INT, removed=INT, added=INT),
)
PACKAGE_REF_SCHEMA = build_struct(
    ref_id=LONG, ecosystem=TEXT, package_name=TEXT, ref=TEXT, version=TEXT
)

# Schemas of the input tables in a data directory.
INPUT_SCHEMAS = {
    "repos": MANIFEST_ENTRY_SCHEMA,
    "repo_files": REPO_FILE_SCHEMA,
    "tool_calls": TOOL_CALL_SCHEMA,
    "sarif_logs": DOCUMENT_SCHEMA,
    "grype_reports": DOCUMENT_SCHEMA,
    "dataset_files": DOCUMENT_SCHEMA,
    "sboms": SBOM_SCHEMA,
    "findings": ARCHIVED_FINDING_SCHEMA,
    "step_results": ARCHIVED_STEP_SCHEMA,
    "advisories": ADVISORY_REVISION_SCHEMA,
    "techniques": TECHNIQUE_MAPPING_SCHEMA,
    "code_findings": CODE_FINDING_SCHEMA,
    "code_diffs": CODE_DIFF_SCHEMA,
    "package_refs": PACKAGE_REF_SCHEMA,
}
