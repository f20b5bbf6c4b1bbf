"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant ``left.join(right, on, how)``, for inner and left joins.

    Spark broadcasts a side if its runtime size allows. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. Aggregating by the join key just
    before the join breaks the first condition, and doing so just after it breaks the second.
    Comparing ``greatest(key, key)`` with ``least(key, key)`` leaves the values unchanged but forces
    dedicated shuffles for the join.
    """
    keys = {key: f"{key}_of_details" for key in ([on] if isinstance(on, str) else on)}
    condition = " AND ".join(
        f"greatest({a}, {a}) = least({b}, {b})" for a, b in keys.items()
    )
    return left.join(right.withColumnsRenamed(keys), expr(condition), how).drop(
        *keys.values()
    )


def filter_by_batch_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return existing rows whose key is in ``batch``. A small batch needs a scan but no shuffle."""
    return existing.join(batch.select(key).distinct(), key, "left_semi")


def exclude_existing_keys(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``."""
    return batch.join(
        filter_by_batch_keys(existing.select(key), batch, key), key, "left_anti"
    )
