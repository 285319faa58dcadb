"""Ingest the vulnerability advisory feed and match it against installed packages."""
