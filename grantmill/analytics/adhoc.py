"""Ad hoc Spark SQL queries, with the clean tables registered as temporary views.

``questions/`` contains the built-in queries. Unlike the DataFrame leaderboards, they include
inventors and companies with incomplete name or country data, and return all tied leaders.
"""

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from grantmill.schemas import CLEAN_TABLE_SCHEMAS
from grantmill.tables import Tables


def get_question_sql(name: str) -> str:
    """Return the SQL text of a built-in query."""
    return (
        files(__package__)
        .joinpath("questions", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def run_sql(spark: SparkSession, tables: Tables, query: str) -> DataFrame:
    """Run SQL over the clean tables. Only the tables named in the query need to exist."""
    for name in CLEAN_TABLE_SCHEMAS:
        if re.search(rf"\b{name}\b", query, re.IGNORECASE):
            tables.open_table(name).createOrReplaceTempView(name)
    return spark.sql(query)
