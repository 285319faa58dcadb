"""Readers for stored tables, scanner output directories, manifests and saved datasets."""
