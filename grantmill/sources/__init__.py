"""Readers and writers for feeds, delimited files, named tables and versioned tables."""
