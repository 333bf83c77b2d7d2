"""Incremental merges into warehouse tables, and change tracking."""
