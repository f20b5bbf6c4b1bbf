"""Streaming patent counts that stay correct when records arrive out of order.

A patent's first record determines the groups it is counted in, such as its year. If a record with
a lower ``line_no`` arrives later, the patent must move to that record's groups. Streaming
aggregations do not support retractions, so each batch is compared with a state table of first
records (``ledger``), and only the delta is applied to the previous counts. Each batch therefore
costs one scan of that narrow table.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from grantmill.analytics.countries import COMPARISON_START_YEAR, COMPARISON_COUNTRIES
from grantmill.cleaning.rules import clean_cpc, get_non_withdrawn_grants
from grantmill.operators.joins import filter_by_batch_keys
from grantmill.operators.rows import keep_first
from grantmill.operators.totals import union_all
from grantmill.schemas import LONG, RESULT_TABLE_SCHEMAS, TEXT, columns
from grantmill.sources.scratch import materialize
from grantmill.sources.versioned import VersionedTable
from grantmill.streaming.job import StreamingJob
from grantmill.tables import REPORTING_YEARS, Tables


class _RunningCounts(StreamingJob):
    """Incrementally maintains the table named by ``result``. A cell is one row's grouping key."""

    result: str

    @cached_property
    def table(self) -> VersionedTable:
        """The counts table, with one snapshot per batch."""
        return VersionedTable(
            self.spark, f"{self.root}/table", RESULT_TABLE_SCHEMAS[self.result]
        )

    @cached_property
    def ledger(self) -> VersionedTable:
        """The state table: each patent's lowest ``line_no`` and its current and previous cells."""
        cells_type = ArrayType(
            StructType(RESULT_TABLE_SCHEMAS[self.result].fields[:-1])
        )
        schema = columns(
            patent_id=TEXT, line_no=LONG, cells=cells_type, left_cells=cells_type
        )
        return VersionedTable(
            self.spark, f"{self.root}/ledger", schema, key="patent_id"
        )

    def read(self) -> DataFrame:
        """Read the counts as of the last committed batch."""
        return self.table.read()

    def _count(
        self, stream_df: DataFrame, add_cells: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Start the query. ``add_cells`` adds the ``cells`` array to each deduplicated batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._book(add_cells(keep_first(batch_df, "patent_id")), batch_id)

        return self._launch(stream_df.writeStream.foreachBatch(process_batch))

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the state table and apply the resulting deltas to the counts.

        Prior state is read only from versions before this batch, so replays are idempotent.
        """
        state_df = filter_by_batch_keys(
            self.ledger.read(before=batch_id), batch_df, "patent_id"
        ).select(
            "patent_id",
            col("line_no").alias("held_line_no"),
            col("cells").alias("left_cells"),
        )
        is_new_or_earlier = isnull("held_line_no") | (
            col("line_no") < col("held_line_no")
        )
        upserts_df = batch_df.join(state_df, "patent_id", "left").filter(
            is_new_or_earlier
        )
        changes_df = self.ledger.merge(upserts_df, batch_id)
        counts_and_deltas = [
            self.table.read(before=batch_id),
            changes_df.select(inline("cells"), lit(1).alias("patent_count")),
            changes_df.select(inline("left_cells"), lit(-1).alias("patent_count")),
        ]
        group_columns = self.table.schema.names[:-1]
        counts_df = (
            union_all(counts_and_deltas)
            .groupBy(*group_columns)
            .agg(F.sum("patent_count").alias("patent_count"))
        )
        self.table.replace(counts_df.filter(col("patent_count") > 0), batch_id)


def _select_grant_years(patent_feed: DataFrame) -> DataFrame:
    year = F.year("grant_date").alias("year")
    return get_non_withdrawn_grants(patent_feed).select("line_no", "patent_id", year)


def _make_cell_transform(cells: Column) -> Callable[[DataFrame], DataFrame]:
    return lambda batch_df: batch_df.withColumn("cells", cells)


class YearlyCounts(_RunningCounts):
    """Incrementally maintains ``yearly_trends``."""

    result = "yearly_trends"

    def start(
        self, patent_feed: DataFrame, years: tuple[int, int] = REPORTING_YEARS
    ) -> StreamingQuery:
        """Start the query on a stream of grant records."""
        cells = when(col("year").between(*years), array(struct("year")))
        return self._count(
            _select_grant_years(patent_feed), _make_cell_transform(cells)
        )


class TechnologyCounts(_RunningCounts):
    """Incrementally maintains ``technology_share``."""

    result = "technology_share"

    def start(self, cpc_feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of CPC classification records."""
        primary_cpc_df = clean_cpc(cpc_feed).filter(col("cpc_sequence") == 0)
        stream_df = primary_cpc_df.select("line_no", "patent_id", "technology_area")
        return self._count(
            stream_df, _make_cell_transform(array(struct("technology_area")))
        )


class RaceCounts(_RunningCounts):
    """Incrementally maintains ``country_race``, the patent counts by year and country."""

    result = "country_race"

    def start(
        self,
        patent_feed: DataFrame,
        tables: Tables,
        countries: Sequence[str] = COMPARISON_COUNTRIES,
        first_year: int = COMPARISON_START_YEAR,
    ) -> StreamingQuery:
        """Start the query, joining grants to a snapshot of the inventor countries in ``tables``."""
        patent_countries_df = (
            tables.patent_countries.filter(col("country").isin(*countries))
            .groupBy("patent_id")
            .agg(collect_set("country").alias("countries"))
        )
        # Materialize once at startup to avoid rerunning inventor cleaning in every batch.
        patent_countries_df = materialize(patent_countries_df, "race-origins")
        country_cells = transform(
            "countries", lambda code: struct("year", code.alias("country"))
        )
        cells = when(col("year") >= first_year, country_cells)

        def add_cells(batch_df: DataFrame) -> DataFrame:
            batch_countries_df = filter_by_batch_keys(
                patent_countries_df, batch_df, "patent_id"
            )
            return batch_df.join(batch_countries_df, "patent_id", "left").withColumn(
                "cells", cells
            )

        return self._count(_select_grant_years(patent_feed), add_cells)
