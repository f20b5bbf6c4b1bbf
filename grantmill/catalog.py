"""Registry of named jobs that run on a directory of Parquet feeds as ``job(spark, feed_dir)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from grantmill.analytics import queries as analytics
from grantmill.cleaning import queries as cleaning
from grantmill.models import queries as models
from grantmill.network import queries as network
from grantmill.plans import queries as plans
from grantmill.reports import queries as reports
from grantmill.sources.grant_lines import parse_patent_lines

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES: dict[str, Query] = {
    "parse_patent_lines": parse_patent_lines,
    **_discover_queries(cleaning),
    **_discover_queries(analytics),
    **_discover_queries(network),
    **_discover_queries(models),
    **_discover_queries(reports),
    **_discover_queries(plans),
}
