"""Materialized data marts for dashboards."""
