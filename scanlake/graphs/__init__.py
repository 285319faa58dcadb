"""Graph analysis within a single SBOM and across all repositories."""
