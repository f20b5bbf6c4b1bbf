"""Tests for report exports and the dashboard, using small synthetic result tables."""

import json
from pathlib import Path

import pytest

from grantmill.errors import MissingInputError
from grantmill.reports import queries
from grantmill.reports.dashboard import Dashboard
from grantmill.reports.publication import open_latest_version, publish_results
from grantmill.schemas import RESULT_TABLE_SCHEMAS, SUMMARY_TABLE, SUMMARY_SCHEMA
from grantmill.sources.feeds import create_empty_df
from grantmill.sources.grant_lines import parse_patent_lines
from grantmill.sources.warehouse import Warehouse
from tests.compare import rows_of
from tests.feeds import ALPHA, grant, write_feeds

RESULTS = {
    "top_inventors": [("b", ALPHA * 40, "NA", 7), ("a", 'Ada "Q"', "US", 1234567)],
    "top_countries": [(f"C{number:02}", 1000 * number) for number in range(1, 15)],
    "yearly_trends": [(2024, 1500), (1999, 2)],
    "innovation_velocity": [("Acme", 9001, 4, 2250.25)],
    "country_race": [(2024, "US", 3), (2024, "CN", 4), (2025, "US", 1200)],
    "technology_share": [("Physics", 3), ("Other", 1)],
    "technology_trends": [(1999, "Physics", 2), (2024, "Other", 1)],
    "country_specialisation": [("US", "Physics", 3)],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("results")))
    for name, rows in RESULTS.items():
        warehouse.save(name, spark.createDataFrame(rows, RESULT_TABLE_SCHEMAS[name]))
    return warehouse


@pytest.fixture
def summary(spark):
    column_names = [
        "total_patents",
        "total_inventors",
        "total_companies",
        "first_year",
        "last_year",
    ]
    return spark.createDataFrame([(1234567, 2, 0, 1999, 2024)], column_names)


def test_country_pie_excludes_countries_outside_top_n(stored):
    assert rows_of(Dashboard(stored, top_n=12).country_pie())[-1][:3] == (
        11,
        "Others",
        7000,
    )
    assert Dashboard(stored, top_n=5).country_pie().count() == 5


def test_panels_are_empty_for_missing_result_tables(stored, warehouse):
    panel_counts_df = (
        Dashboard(stored, 5, (1976, 2000)).charts().groupBy("panel").count()
    )
    assert dict(panel_counts_df.collect()) == {
        "top_inventors": 2,
        "top_countries": 5,
        "country_pie": 5,
        "innovation_velocity": 1,
        "yearly_trends": 1,
    }
    assert Dashboard(warehouse).charts().isEmpty()
    assert Dashboard(warehouse).technology_trends().isEmpty()


def test_country_race_and_technology_panels(stored):
    dashboard = Dashboard(stored)
    assert dashboard.whole("country_race").collect() == sorted(RESULTS["country_race"])
    assert rows_of(dashboard.crossover()) == [(2024, 3, 4)]
    assert rows_of(dashboard.technology_pie()) == [
        (1, "Physics", 3, 75.0),
        (2, "Other", 1, 25.0),
    ]
    assert rows_of(dashboard.technology_trends())[0][:5] == (
        2024,
        "Physics",
        0,
        "Other",
        1,
    )
    assert rows_of(dashboard.specialisation(), "country", "physics", "other") == [
        ("US", 3, 0)
    ]


@pytest.mark.parametrize(
    "choice",
    [dict(top_n=4), dict(top_n=51), dict(years=(1975, 2000)), dict(years=(2010, 2000))],
)
def test_dashboard_rejects_out_of_range_options(warehouse, choice):
    with pytest.raises(ValueError):
        Dashboard(warehouse, **choice)


def test_patent_documents_preserve_null_fields_and_empty_arrays(
    spark, warehouse, tmp_path
):
    feed_dir = write_feeds(tmp_path, patent_feed=[grant("1", None, None)])
    queries.patent_documents(spark, feed_dir, warehouse.root)
    (file,) = Path(warehouse.path("exports", "patent_documents")).glob("*.json")
    empty_arrays = dict(inventor_ids=[], company_ids=[], cpc_groups=[])
    assert json.loads(file.read_text()) == dict(
        patent_id="1", title=None, year=None, **empty_arrays
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, warehouse, tmp_path):
    lines = [dict(raw_text=raw) for raw in ("1\tutility", '"2\tbroken', "")]
    parse_patent_lines(spark, write_feeds(tmp_path, patent_lines=lines), warehouse.root)
    quarantined_df = spark.read.parquet(warehouse.path("quarantine", "patent_lines"))
    assert rows_of(quarantined_df) == [(2, '"2\tbroken')]


def test_failed_publish_keeps_serving_previous_version(spark, tmp_path):
    publish_dir = str(tmp_path / "store")

    def make_result_loader(patent_count, failing_table=None):
        def load_result(name):
            if name == failing_table:
                raise OSError("power cut")
            if name == SUMMARY_TABLE:
                return spark.createDataFrame(
                    [(patent_count, 0, 0, None, None)], SUMMARY_SCHEMA
                )
            return create_empty_df(spark, RESULT_TABLE_SCHEMAS[name])

        return load_result

    def get_published_patent_count():
        overview_df = Dashboard(open_latest_version(spark, publish_dir)).overview()
        return overview_df.filter("label = 'Total Patents'").first().value

    with pytest.raises(MissingInputError, match="nothing has been published"):
        get_published_patent_count()
    publish_results(spark, make_result_loader(1), publish_dir)
    with pytest.raises(OSError, match="power cut"):
        publish_results(
            spark, make_result_loader(2, failing_table="country_race"), publish_dir
        )
    assert get_published_patent_count() == 1
    publish_results(spark, make_result_loader(3), publish_dir)
    assert get_published_patent_count() == 3
