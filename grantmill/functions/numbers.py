"""Ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, greatest, lit, replace, rint


def round_places(value: Column, places: int) -> Column:
    """Round to ``places`` decimals as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ near ties.
    """
    scale = float(10**places)
    return rint(value * scale) / scale


def floored_ratio(count: Column, baseline: Column) -> Column:
    """Return ``count / baseline``, using 1 for null or zero baselines so new keys get a ratio."""
    return count / greatest(baseline, lit(1))


def one_decimal(value: Column | str) -> Column:
    """Format a double to one decimal place, rounding its exact binary value half to even."""
    return replace(format_number(value, 1), lit(","))
