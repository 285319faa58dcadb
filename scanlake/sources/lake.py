"""Access to the data directory that holds an organization's scan data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scanlake import filesystem
from scanlake.functions.expressions import null_string
from scanlake.operators.frames import empty_frame
from scanlake.schemas import INPUT_SCHEMAS
from scanlake.sources.bills import parse_bills
from scanlake.sources.documents import read_folder
from scanlake.sources.manifest import read_manifest
from scanlake.sources.streams import stream_folder, read_table_stream

# Inputs that can also be stored as raw files, mapped to their directory and file extension.
_RAW_FILE_SOURCES = {
    "sarif_logs": ("codeql", ".sarif"),
    "sboms": ("sboms", ".json"),
    "grype_reports": ("vulnerabilities", ".json"),
    "dataset_files": ("datasets", ".json"),
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, either a Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


@dataclass(frozen=True)
class Lake:
    """Reader for the inputs under ``root``, each loaded with its declared schema.

    Every input can be a Parquet table, ``NAME.parquet``. Scanner output can also be read in its
    raw format, one file per repository:

    ================= ===============================
    ``repos``         ``repos.json``, or ``manifest``
    ``sarif_logs``    ``codeql/*.sarif``
    ``sboms``         ``sboms/*.json``
    ``grype_reports`` ``vulnerabilities/*.json``
    ``dataset_files`` ``datasets/*.json``
    ================= ===============================

    Missing scanner output and tool calls (expected before the first scan) are read as empty, as
    are missing diffs and package refs. Any other missing input raises ``FileNotFoundError``.
    """

    spark: SparkSession
    root: str
    manifest: str | None = None

    @property
    def repos(self) -> DataFrame:
        """The manifest entries."""
        default_path = (
            get_table_path(self.root, "repos")
            if self._has("repos")
            else f"{self.root}/repos.json"
        )
        return read_manifest(self.spark, self.manifest or default_path)

    @property
    def repo_files(self) -> DataFrame:
        """The file listing of every cloned repository."""
        return self._read("repo_files")

    @property
    def tool_calls(self) -> DataFrame:
        """The external tool calls of the current run; may contain duplicate deliveries."""
        return self._read_if_there("tool_calls")

    @property
    def sarif_logs(self) -> DataFrame:
        """The static-analysis logs of the current run, unparsed."""
        return self._read("sarif_logs")

    @property
    def grype_reports(self) -> DataFrame:
        """The dependency-scan reports of the current run, unparsed."""
        return self._read("grype_reports")

    @property
    def sboms(self) -> DataFrame:
        """The stored SBOMs."""
        return self._read("sboms").drop("defect")

    @property
    def checked_sboms(self) -> DataFrame:
        """The stored SBOMs, with a ``defect`` reason for each file that failed to parse."""
        sboms = self._read("sboms")
        return (
            sboms
            if "defect" in sboms.columns
            else sboms.withColumn("defect", null_string())
        )

    @property
    def dataset_files(self) -> DataFrame:
        """Dataset documents saved by ad hoc runs, unparsed."""
        if not self._has("dataset_files"):
            filesystem.require_path(
                self.spark, f"{self.root}/datasets", "dataset documents"
            )
        return self._read("dataset_files")

    @property
    def findings(self) -> DataFrame:
        """The findings of previous runs."""
        return self._read("findings")

    @property
    def step_results(self) -> DataFrame:
        """The step results of previous runs."""
        return self._read("step_results")

    @property
    def advisories(self) -> DataFrame:
        """The full revision history of the advisory feed."""
        return self._read("advisories")

    @property
    def techniques(self) -> DataFrame:
        """The analyst-maintained mapping from advisories to attack tactics and techniques."""
        return self._read("techniques")

    @property
    def code_findings(self) -> DataFrame:
        """The code findings of development checkouts, where locations shift between scans."""
        return self._read("code_findings")

    @property
    def code_diffs(self) -> DataFrame:
        """The file diffs between scans of development checkouts."""
        return self._read_if_there("code_diffs")

    @property
    def package_refs(self) -> DataFrame:
        """The feed that maps package commits and branches to release versions."""
        return self._read_if_there("package_refs")

    def stream(self, name: str, job_folder: str) -> DataFrame:
        """Read input ``name`` as a stream of existing and newly arriving files.

        A raw file stream tracks the file names it has already seen under ``job_folder``.
        """
        return self._read(name, progress=f"{job_folder}/_seen/{name}")

    def _read_if_there(self, name: str) -> DataFrame:
        return (
            self._read(name)
            if self._has(name)
            else empty_frame(self.spark, INPUT_SCHEMAS[name])
        )

    def _has(self, name: str) -> bool:
        return filesystem.exists(self.spark, get_table_path(self.root, name))

    def _read(self, name: str, progress: str | None = None) -> DataFrame:
        if name in _RAW_FILE_SOURCES and not self._has(name):
            folder, extension = _RAW_FILE_SOURCES[name]
            read_fn = (
                partial(stream_folder, progress=progress) if progress else read_folder
            )
            documents = read_fn(self.spark, f"{self.root}/{folder}", extension)
            return parse_bills(documents) if name == "sboms" else documents

        path = get_table_path(self.root, name)
        filesystem.require_path(self.spark, path, f"{name} table")
        if progress:
            return read_table_stream(self.spark, path, INPUT_SCHEMAS[name])
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
