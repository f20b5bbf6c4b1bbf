"""Analyses of the clean tables. Each returns a lazy DataFrame; limits are keyword arguments."""
