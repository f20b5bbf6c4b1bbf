"""Test that shared relations are computed only once when writing all result tables."""

import pytest

from grantmill.cleaning.rules import MAIN_FEED
from grantmill.cleaning.views import clean_tables
from grantmill.reports.results import store_all_results
from grantmill.sources.feeds import read_feed
from tests.traffic import traffic


def test_clean_tables_are_not_recomputed_for_each_result(spark, warehouse, sample_dir):
    input_count = sum(
        read_feed(spark, sample_dir, feed).count() for feed in set(MAIN_FEED.values())
    )
    with traffic(spark) as metrics:
        store_all_results(warehouse, clean_tables(spark, sample_dir))
    assert input_count < metrics.rows_read < 5 * input_count
