"""The six clean tables and the derived DataFrames shared across analyses.

::

    inventors 1--* patent_inventors *--1 patents 1--* patent_companies *--1 companies
                                            1--* cpc_classifications

Withdrawn records are filtered out of ``patents`` only. An analysis that does not join it therefore
also counts links to withdrawn and unknown patents.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, datediff

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import keep_first
from grantmill.session import run_concurrently
from grantmill.sources.scratch import Scratch

# The first and last complete grant year of the feeds.
REPORTING_YEARS = (1976, 2025)


def _table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda tables: tables.open_table(name))


class Tables:
    """The clean tables, each loaded lazily through ``open_table`` on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self.open_table = open_table
        self._scratch: Scratch | None = None

    patents = _table("patents")
    inventors = _table("inventors")
    patent_inventors = _table("patent_inventors")
    companies = _table("companies")
    patent_companies = _table("patent_companies")
    cpc_classifications = _table("cpc_classifications")

    def share(self, scratch: Scratch, **columns: Sequence[str]) -> None:
        """Materialize the named DataFrames for reuse, pruned to the given columns."""
        self._scratch = scratch

        def materialize(name: str) -> None:
            setattr(self, name, self.keep(getattr(self, name).select(*columns[name])))

        run_concurrently(scratch.spark, materialize, columns)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to scratch storage, if set, so join planning uses its actual size."""
        return self._scratch.save_compact(df) if self._scratch else df

    @cached_property
    def grants(self) -> DataFrame:
        """``patents`` without the ``abstract`` and ``filing_date`` columns."""
        return self.patents.drop("abstract", "filing_date")

    @cached_property
    def inventor_mentions(self) -> DataFrame:
        """``patent_inventors`` for analyses that tolerate duplicate links."""
        return self.patent_inventors

    @cached_property
    def owner_mentions(self) -> DataFrame:
        """``patent_companies`` for analyses that tolerate duplicate links."""
        return self.patent_companies

    def grant_years(self, min_year: int = 1, max_year: int = 9999) -> DataFrame:
        """Return (patent_id, year) for patents granted within the inclusive year range."""
        return self.grants.select("patent_id", "year").filter(
            f"year BETWEEN {min_year:d} AND {max_year:d}"
        )

    @cached_property
    def grant_lags(self) -> DataFrame:
        """Patents granted on or after their filing date, with the difference in ``lag_days``."""
        lag = datediff("grant_date", "filing_date")
        return self.patents.withColumn("lag_days", lag).filter("lag_days >= 0")

    @cached_property
    def primary_cpc(self) -> DataFrame:
        """Each patent's first classification at sequence 0. Patents without one are excluded."""
        candidates_df = self.cpc_classifications.filter("cpc_sequence = 0")
        return keep_first(candidates_df, "patent_id").drop("line_no", "cpc_sequence")

    @cached_property
    def patent_subclasses(self) -> DataFrame:
        """Distinct (patent_id, cpc_subclass), from CPC codes at any sequence."""
        return _distinct_per_patent(self.cpc_classifications, "cpc_subclass")

    @cached_property
    def team_members(self) -> DataFrame:
        """Distinct (patent_id, inventor_id), from links at any position."""
        return _distinct_per_patent(self.inventor_mentions, "inventor_id")

    @cached_property
    def holdings(self) -> DataFrame:
        """Distinct (patent_id, company_id), from links at any position."""
        return _distinct_per_patent(self.owner_mentions, "company_id")

    @cached_property
    def inventor_countries(self) -> DataFrame:
        """(inventor_id, country) for inventors with a non-null country."""
        return self.inventors.select("inventor_id", "country").filter(
            "country IS NOT NULL"
        )

    @cached_property
    def linked_countries(self) -> DataFrame:
        """Distinct (patent_id, country) from the inventor links, including null patent ids."""
        joined_df = skew_join(
            self.inventor_mentions, self.inventor_countries, "inventor_id"
        )
        return joined_df.select("patent_id", "country").distinct()

    @cached_property
    def patent_countries(self) -> DataFrame:
        """Distinct (patent_id, country), from inventors at any position."""
        return self.linked_countries.filter("patent_id IS NOT NULL")

    @cached_property
    def inventor_counts(self) -> DataFrame:
        """(inventor_id, name, country, patent_count); two positions on a patent count twice."""
        return _count_links_per_entity(
            self.inventors, self.patent_inventors, "inventor_id"
        )

    @cached_property
    def company_counts(self) -> DataFrame:
        """(company_id, name, country, patent_count); two positions on a patent count twice."""
        return _count_links_per_entity(
            self.companies, self.patent_companies, "company_id"
        )


def _distinct_per_patent(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(f"patent_id IS NOT NULL AND {column} IS NOT NULL")
    return non_null_df.select("patent_id", column).distinct()


def _count_links_per_entity(
    entities_df: DataFrame, links_df: DataFrame, join_key: str
) -> DataFrame:
    # Pre-aggregating leaves one row per key on both sides, so hot keys cannot skew the join.
    counts_df = links_df.groupBy(join_key).agg(count("patent_id").alias("patent_count"))
    return entities_df.select(join_key, "name", "country").join(counts_df, join_key)
