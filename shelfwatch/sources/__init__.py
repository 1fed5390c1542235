"""Readers and writers: warehouse tables, landed snapshots, categories, CSV reports."""
