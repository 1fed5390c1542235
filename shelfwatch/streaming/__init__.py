"""Incremental ingestion of newly landed snapshot files."""
