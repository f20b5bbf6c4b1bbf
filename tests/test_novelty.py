"""Test novelty scores on synthetic data with long CPC code lists and skewed code frequencies."""

import random

import pytest

from grantmill.analytics.technology import novelty
from grantmill.cleaning.views import clean_tables
from grantmill.definitions import get_sql_definition
from tests.compare import assert_matches_sql
from tests.feeds import cpc_classification, grant, write_feeds
from tests.traffic import traffic

SIZES = [0, 1, 2, 127, 128, 129, 300, *[30] * 400]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    rng, grants, cpc_rows = random.Random(3), [], []
    for i, size in enumerate(SIZES):
        grants.append(grant(str(i), f"{rng.randrange(1990, 2020)}-01-01"))
        groups = rng.sample(range(4), 1 + i % 3) * 2 + rng.sample(range(4, 2000), size)
        cpc_rows += [
            cpc_classification(str(i), "G", cpc_group=f"G{group}") for group in groups
        ]
    return write_feeds(
        tmp_path_factory.mktemp("codes"), patent_feed=grants, cpc_feed=cpc_rows
    )


def test_code_pairs_are_not_shuffled_as_individual_rows(spark, feed_dir):
    with traffic(spark) as metrics:
        scores_df = novelty(clean_tables(spark, feed_dir))
        assert_matches_sql(scores_df, feed_dir, get_sql_definition("patent_novelty"))
    assert 0 < metrics.shuffled < 25 * sum(size * (size - 1) // 2 for size in SIZES)


@pytest.mark.parametrize("crowd", [0, 7, 100])
def test_scores_are_independent_of_skew_threshold(spark, feed_dir, crowd):
    scores_df = novelty(clean_tables(spark, feed_dir), crowd)
    assert_matches_sql(scores_df, feed_dir, get_sql_definition("patent_novelty"))
