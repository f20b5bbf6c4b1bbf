"""Apply incremental batches of grant records to the stored patents without a full refresh.

There are three idempotent strategies: append new patents only, merge changes, or merge changes into
a table partitioned by grant year.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from grantmill.cleaning.rules import deduplicate_grants, parse_grants
from grantmill.operators.joins import exclude_existing_keys, filter_by_batch_keys
from grantmill.operators.rows import keep_last
from grantmill.operators.totals import sum_or_zero, union_all
from grantmill.schemas import GRANT_RECORD_SCHEMA, RESULT_TABLE_SCHEMAS
from grantmill.sources.feeds import create_empty_df
from grantmill.sources.files import read_text, write_text
from grantmill.sources.scratch import Scratch, materialize
from grantmill.sources.versioned import DELETED_COLUMN, VersionedTable

Years = list[int | None]

_VALUE_COLUMNS = GRANT_RECORD_SCHEMA.names[1:]

# Spark's directory name for a null partition value.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_changes(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute a batch's change set, using each patent's latest record as a full-row replacement.

    Returns one row per affected patent with its new values, its previous grant date as
    ``earlier_date``, and a ``change`` of ``inserted``, ``updated`` or ``deleted``.
    """
    latest_df = keep_last(parse_grants(batch_df), "patent_id")
    values = struct(*_VALUE_COLUMNS)
    existing_df = filter_by_batch_keys(target_df, batch_df, "patent_id").select(
        "patent_id", values.alias("held")
    )
    is_matched = isnotnull("held")
    is_withdrawn = col("is_withdrawn")
    change_type = (
        when(is_withdrawn, when(is_matched, DELETED_COLUMN))
        .when(~is_matched, "inserted")
        .when(col("held") != values, "updated")
    )
    return (
        latest_df.join(existing_df, "patent_id", "left")
        .select(
            "patent_id",
            *(when(~is_withdrawn, col(name)).alias(name) for name in _VALUE_COLUMNS),
            col("held.grant_date").alias("earlier_date"),
            change_type.alias("change"),
        )
        .filter(isnotnull("change"))
    )


class AppendOnlyPatents:
    """Patent table that keeps the first record per patent. Rows are never updated or deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._path = spark, f"{root}/patents"

    def create(self, patent_feed_df: DataFrame, source: str) -> None:
        """Create the table from an initial batch, tagging each row with ``source``."""
        patents_df = deduplicate_grants(patent_feed_df).withColumn(
            "source", lit(source)
        )
        patents_df.write.parquet(self._path, mode="overwrite")

    def append(self, batch_df: DataFrame, source: str) -> None:
        """Append patents that are not already in the table, without rewriting existing files."""
        new_df = exclude_existing_keys(
            deduplicate_grants(batch_df), self.read(), "patent_id"
        )
        new_df.withColumn("source", lit(source)).write.parquet(
            self._path, mode="append"
        )

    def read(self) -> DataFrame:
        """Read the stored patents, including the ``source`` of each row."""
        schema = StructType(list(GRANT_RECORD_SCHEMA)).add("source", "string")
        return self._spark.read.schema(schema).parquet(self._path)


class MergedPatents:
    """Patent table that supports upserts and deletes. An interrupted merge leaves it unchanged."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, f"{root}/patents", GRANT_RECORD_SCHEMA, key="patent_id"
        )

    def create(self, patent_feed_df: DataFrame) -> None:
        """Create the table from an initial batch."""
        self.table.replace(
            deduplicate_grants(patent_feed_df), self.table.next_version()
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Merge a batch and return every patent present before or after, with its ``change``."""
        previous_df = self.read()
        changes_df = self.table.merge(
            compute_changes(previous_df, batch_df), self.table.next_version()
        )
        unchanged_df = previous_df.join(changes_df, "patent_id", "left_anti")
        return changes_df.union(unchanged_df.withColumn("change", lit("unchanged")))

    def read(self) -> DataFrame:
        """Read the stored patents."""
        return self.table.read()


class PatentsByYear:
    """Patent table partitioned by grant year, with yearly counts.

    Overwriting multiple partitions is not atomic, so their new contents are first staged under
    ``pending`` and the affected years are recorded in a recovery log. If a merge is interrupted
    during the overwrite, the next merge completes it before processing its own batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = f"{root}/patents"
        self._counts = f"{root}/yearly_counts"
        self._pending = f"{root}/pending"
        self._due = f"{root}/years_due.json"

    def create(self, patent_feed_df: DataFrame) -> None:
        """Create the table from an initial batch."""
        self._note_due([])
        self._write(deduplicate_grants(patent_feed_df), "static")
        self._recount()

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Merge a batch, rewriting only affected partitions. Return a per-year reconciliation."""
        self._swap_in(self._years_due())
        target_df = self.read()
        with Scratch(self._spark) as scratch:
            changes_df = scratch.save(compute_changes(target_df, batch_df))
            yearly_changes_df = materialize(
                _summarize_yearly_changes(changes_df), "year-effects"
            )
            years = [row.year for row in yearly_changes_df.collect()]
            unchanged_df = target_df.filter(_year_filter(years)).join(
                changes_df, "patent_id", "left_anti"
            )
            merged_df = union_all(
                [unchanged_df, changes_df.filter(col("change") != DELETED_COLUMN)]
            )
            merged_df.select(*GRANT_RECORD_SCHEMA.names).write.parquet(
                self._pending, mode="overwrite"
            )
        self._note_due(years)
        self._swap_in(years)
        return _reconcile_yearly_counts(self.yearly_counts(), yearly_changes_df)

    def read(self) -> DataFrame:
        """Read the stored patents with their ``year``, which is null if there is no grant date."""
        schema = StructType(list(GRANT_RECORD_SCHEMA)).add("year", "integer")
        return self._spark.read.schema(schema).parquet(self._path)

    def yearly_counts(self) -> DataFrame:
        """Read the stored patent counts per year."""
        return self._spark.read.schema(RESULT_TABLE_SCHEMAS["yearly_trends"]).parquet(
            self._counts
        )

    def _note_due(self, years: Years) -> None:
        write_text(self._spark, self._due, json.dumps(years))

    def _years_due(self) -> Years:
        try:
            return json.loads(read_text(self._spark, self._due))
        except ValueError:
            # A truncated log is safe to ignore: it is only written while all partitions are intact.
            return []

    def _swap_in(self, years: Years) -> None:
        if not years:
            return
        staged_df = self._spark.read.schema(GRANT_RECORD_SCHEMA).parquet(self._pending)
        self._write(staged_df, "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        non_empty_years = {
            row[0]
            for row in staged_df.select(F.year("grant_date")).distinct().collect()
        }
        for year in set(years) - non_empty_years:
            partition_path = (
                f"{self._path}/year={_NULL_YEAR_PARTITION if year is None else year}"
            )
            create_empty_df(self._spark, GRANT_RECORD_SCHEMA).write.parquet(
                partition_path, mode="overwrite"
            )
        self._recount()
        self._note_due([])

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing coalesces a small year into one file and splits a large one across tasks.
        rebalanced_df = df.withColumn("year", F.year("grant_date")).hint(
            "rebalance", "year"
        )
        writer = rebalanced_df.write.option(
            "partitionOverwriteMode", overwrite_mode
        ).partitionBy("year")
        writer.parquet(self._path, mode="overwrite")

    def _recount(self) -> None:
        """Recompute yearly counts. Counting by the partition column reads only Parquet footers."""
        dated_df = self.read().filter(isnotnull("year"))
        counts_df = dated_df.groupBy("year").agg(count("*").alias("patent_count"))
        counts_df.write.parquet(self._counts, mode="overwrite")


def _year_filter(years: Years) -> Column:
    matches_year = col("year").isin([year for year in years if year is not None])
    return matches_year | isnull("year") if None in years else matches_year


def _summarize_yearly_changes(changes_df: DataFrame) -> DataFrame:
    """Return the net row count change and the number of changed patents for each affected year."""
    removals_df = changes_df.filter(col("change") != "inserted").select(
        "patent_id", F.year("earlier_date").alias("year"), lit(-1).alias("gain")
    )
    additions_df = changes_df.filter(col("change") != DELETED_COLUMN).select(
        "patent_id", F.year("grant_date").alias("year"), lit(1).alias("gain")
    )
    return (
        removals_df.union(additions_df)
        .groupBy("year")
        .agg(F.sum("gain").alias("gain"), count_distinct("patent_id").alias("changed"))
    )


def _reconcile_yearly_counts(
    counts_after_df: DataFrame, yearly_changes_df: DataFrame
) -> DataFrame:
    count_after = sum_or_zero("patent_count")
    changed_count = sum_or_zero("changed")
    return (
        union_all([counts_after_df, yearly_changes_df.filter(isnotnull("year"))])
        .groupBy("year")
        .agg(
            (count_after - sum_or_zero("gain")).alias("patents_before"),
            count_after.alias("patents_after"),
            changed_count.alias("changed_patents"),
            (changed_count > 0).alias("rewritten"),
        )
    )
