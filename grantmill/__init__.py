"""Patent analytics on Spark: builds clean tables, analyses and reports from raw grant feeds."""

__version__ = "0.1.0"
