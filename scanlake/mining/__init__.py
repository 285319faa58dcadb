"""Build a single findings dataset from the manifest and the raw scanner output files."""
