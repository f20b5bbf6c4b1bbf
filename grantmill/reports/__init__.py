"""Outputs built from the result tables: a JSON document, text reports and dashboard panels."""
