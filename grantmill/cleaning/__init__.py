"""Transformations from raw feeds to clean tables, and related data quality checks."""
