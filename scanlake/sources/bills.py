"""Parsing for software bills of materials (SBOMs) in Syft's JSON format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.functions.strict_json import parse_object
from scanlake.schemas import SBOM_SCHEMA, TEXT, build_struct, build_struct_array
from scanlake.sources.documents import defect, with_repository

_SBOM_JSON_SCHEMA = build_struct(
    source=build_struct(id=TEXT),
    artifacts=build_struct_array(
        id=TEXT,
        name=TEXT,
        version=TEXT,
        type=TEXT,
        language=TEXT,
        purl=TEXT,
        foundBy=TEXT,
        locations=build_struct_array(path=TEXT),
    ),
    files=SBOM_SCHEMA["files"].dataType,
    artifactRelationships=SBOM_SCHEMA["relationships"].dataType,
)


def parse_bills(documents: DataFrame) -> DataFrame:
    """Parse JSON SBOMs into ``sboms`` rows. Malformed files get a ``defect`` and null arrays."""
    return documents.withColumn(
        "document", parse_object(F.col("content"), _SBOM_JSON_SCHEMA)
    ).select(
        "file_name",
        "written_at",
        F.col("document.source.id").alias("source_id"),
        F.col("document.artifacts")
        .cast(SBOM_SCHEMA["artifacts"].dataType)
        .alias("artifacts"),
        F.col("document.files").alias("files"),
        F.col("document.artifactRelationships").alias("relationships"),
        defect().alias("defect"),
    )


def explode_sbom_artifacts(sboms: DataFrame, *fields: str) -> DataFrame:
    """Return one row per artifact: ``file_name``, ``repository``, ``artifact_index`` and ``fields``.

    Fields are selected before the explode so that the Parquet scan can prune other nested columns.
    """
    pruned_artifacts = F.arrays_zip(
        *[F.col("artifacts")[field].alias(field) for field in fields]
    )
    exploded = F.posexplode(pruned_artifacts).alias("artifact_index", "artifact")
    return (
        with_repository(sboms)
        .select("file_name", "repository", exploded)
        .select("file_name", "repository", "artifact_index", "artifact.*")
    )
