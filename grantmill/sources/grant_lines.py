"""Parse grant records delivered as raw tab-separated text, one record per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from grantmill.functions.parsing import parse_as
from grantmill.functions.records import is_well_formed, split_fields, unquote
from grantmill.functions.text import blank_to_null
from grantmill.schemas import DATE, INT, TEXT
from grantmill.sources.feeds import read_feed
from grantmill.sources.warehouse import Warehouse

# Maps each output column to its zero-based field index and data type.
FIELDS = {
    "patent_id": (0, TEXT),
    "patent_type": (1, TEXT),
    "grant_date": (2, DATE),
    "title": (3, TEXT),
    "num_claims": (5, INT),
    "withdrawn": (6, INT),
}


def parse_grant_lines(lines_df: DataFrame) -> DataFrame:
    """Parse (line_no, raw_text) rows into typed columns. Invalid input never fails the job.

    ``status`` is ``ok``, ``blank``, or ``malformed`` (invalid quoting); only ``ok`` records have
    parsed values. Missing fields are null and extra fields are ignored.
    """
    text = col("raw_text")
    status = (
        when(blank_to_null(text).isNull(), "blank")
        .when(is_well_formed(text, "\t"), "ok")
        .otherwise("malformed")
    )
    return (
        lines_df.withColumn("status", status)
        .withColumn("fields", when(col("status") == "ok", split_fields(text, "\t")))
        .withColumns(
            {name: unquote(get("fields", index)) for name, (index, _) in FIELDS.items()}
        )
        .withColumns(
            {name: parse_as(col(name), dtype) for name, (_, dtype) in FIELDS.items()}
        )
        .select("line_no", "status", *FIELDS, "raw_text")
    )


def parse_patent_lines(
    spark: SparkSession, feed_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the ``patent_lines`` feed and quarantine malformed records with their raw text."""
    parsed_df = parse_grant_lines(read_feed(spark, feed_dir, "patent_lines"))
    malformed_df = parsed_df.filter(col("status") == "malformed").select(
        "line_no", "raw_text"
    )
    Warehouse(spark, out_dir).quarantine("patent_lines", malformed_df)
    return parsed_df.drop("raw_text")
