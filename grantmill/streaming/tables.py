"""Clean tables maintained incrementally from streaming feeds."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, max_by, min_by, struct, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from grantmill.cleaning import rules
from grantmill.operators.rows import deduplicate_within_batches
from grantmill.operators.totals import union_all
from grantmill.schemas import (
    BOOLEAN,
    CLEAN_TABLE_SCHEMAS,
    GRANT_RECORD_SCHEMA,
    LONG,
    RESULT_TABLE_SCHEMAS,
    columns,
)
from grantmill.sources.versioned import VersionedTable
from grantmill.streaming.job import StreamingJob


class ClassificationLog(StreamingJob):
    """Append-only ``cpc_classifications`` table, written exactly once by Spark's file sink."""

    def start(self, cpc_feed: DataFrame) -> StreamingQuery:
        """Start a query that cleans, labels and appends incoming classification records."""
        writer = rules.clean_cpc(cpc_feed).writeStream.format("parquet")
        return self._launch(writer.option("path", f"{self.root}/table"))

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        schema = CLEAN_TABLE_SCHEMAS["cpc_classifications"]
        return self.spark.read.schema(schema).parquet(f"{self.root}/table")


class _KeyedTable(StreamingJob):
    """A table with one row per key, upserted from a streaming aggregation.

    Spark's state store holds each key's current aggregate and emits only the keys a micro-batch
    updated, so the cost of a batch depends on its own size, not on the size of the table.
    """

    schema: StructType

    @cached_property
    def table(self) -> VersionedTable:
        """The target table, with one version per micro-batch."""
        return VersionedTable(
            self.spark, f"{self.root}/table", self.schema, self.schema.names[0]
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def _upsert(self, updates_df: DataFrame) -> StreamingQuery:
        return self._launch(
            updates_df.writeStream.outputMode("update").foreachBatch(self._store)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)


def _first_by_line_no(record: str) -> Column:
    """Aggregate to the ``record`` struct with the lowest ``line_no``, ignoring null structs."""
    return min_by(record, f"{record}.line_no").alias(record)


class AssembledPatents(_KeyedTable):
    """The ``patents`` table, merged from separate grant, abstract and application streams."""

    schema = CLEAN_TABLE_SCHEMAS["patents"]

    def start(
        self,
        patent_feed: DataFrame,
        abstract_feed: DataFrame,
        application_feed: DataFrame,
    ) -> StreamingQuery:
        """Upsert each patent when its grant arrives, and again on each later record for it."""
        sources = {
            "grant": rules.get_non_withdrawn_grants(patent_feed),
            "text": rules.parse_abstracts(abstract_feed),
            "filing": rules.parse_filings(application_feed),
        }
        records_df = union_all(
            df.select("patent_id", struct(*df.drop("patent_id").columns).alias(name))
            for name, df in sources.items()
        )
        return self._upsert(
            records_df.filter(isnotnull("patent_id"))
            .groupBy("patent_id")
            .agg(*map(_first_by_line_no, sources))
            .filter(isnotnull("grant"))
            .select("patent_id", "grant.*", "text.abstract", "filing.filing_date")
            .withColumn("year", year("grant_date"))
        )


class LatestPatents(_KeyedTable):
    """The latest version of each patent in an update stream, including withdrawn patents."""

    schema = StructType(
        [
            *GRANT_RECORD_SCHEMA,
            *columns(is_withdrawn=BOOLEAN, last_line_no=LONG, versions=LONG),
        ]
    )

    def start(self, patent_updates: DataFrame) -> StreamingQuery:
        """Deduplicate and upsert updates. An older record never overwrites a newer one."""
        versions_df = rules.parse_grants(patent_updates).filter(isnotnull("patent_id"))
        record = struct(*versions_df.drop("patent_id").columns)
        return self._upsert(
            deduplicate_within_batches(versions_df)
            .dropDuplicates(["line_no"])
            .groupBy("patent_id")
            .agg(
                max_by(record, "line_no").alias("newest"), count("*").alias("versions")
            )
            .select("patent_id", "newest.*", "versions")
            .withColumnRenamed("line_no", "last_line_no")
        )


class InventorRegistry(_KeyedTable):
    """Every inventor's name, country and running patent count."""

    schema = RESULT_TABLE_SCHEMAS["top_inventors"]

    def start(
        self, inventor_feed: DataFrame, location_feed: DataFrame
    ) -> StreamingQuery:
        """Upsert from a stream of inventor records; ``location_feed`` is a static DataFrame."""
        # A duplicate link adds nothing to the count, but may still be the inventor's first record.
        deduped_df = deduplicate_within_batches(
            inventor_feed.select("patent_id", "inventor_id", "inventor_sequence")
        )
        links_df = rules.inventor_links(deduped_df).select("inventor_id", "patent_id")
        record = struct(
            "line_no",
            "disambig_inventor_name_first",
            "disambig_inventor_name_last",
            "location_id",
        )
        records_df = inventor_feed.filter(isnotnull("inventor_id"))
        inventors_df = (
            union_all(
                [links_df, records_df.select("inventor_id", record.alias("record"))]
            )
            .groupBy("inventor_id")
            .agg(_first_by_line_no("record"), count("patent_id").alias("patent_count"))
            .select("inventor_id", "record.*", "patent_count")
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(rules.enrich_inventors(batch_df, location_feed), batch_id)

        return self._launch(
            inventors_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
