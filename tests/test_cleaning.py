"""Test the cleaning rules and data quality checks on small synthetic feeds."""

from datetime import date

from grantmill.cleaning import queries
from grantmill.cleaning.views import clean_tables
from grantmill.schemas import CLEAN_TABLE_SCHEMAS
from tests.compare import rows_of
from tests.feeds import (
    cpc_classification,
    grant,
    inventor,
    locations,
    assignee,
    write_feeds,
)


def test_clean_tables_match_declared_schemas(spark, empty_dir):
    tables = clean_tables(spark, empty_dir)
    for name, schema in CLEAN_TABLE_SCHEMAS.items():
        assert tables.open_table(name).schema.simpleString() == schema.simpleString()


def test_filters_withdrawn_equal_to_one_before_deduplicating(tables_of):
    records = [
        grant("gone", withdrawn=1),
        grant("007", withdrawn=None),
        grant("7", title="first", withdrawn=1),
        grant("7", title="second"),
        grant("7", title="third"),
        grant(""),
    ]
    patents_df = tables_of(patent_feed=records).patents
    assert rows_of(patents_df, "patent_id", "title") == [
        ("007", "Widget"),
        ("7", "second"),
    ]


def test_later_duplicates_do_not_fill_nulls(tables_of):
    tables = tables_of(
        patent_feed=[grant("1", "2020-02-30"), grant("1"), grant("2", "1074-08-14")],
        abstract_feed=[
            dict(patent_id="1"),
            dict(patent_id="1", patent_abstract="late"),
        ],
        application_feed=[
            dict(patent_id="1", filing_date=raw_date)
            for raw_date in ("?", "2019-01-01")
        ],
    )
    assert rows_of(
        tables.patents, "patent_id", "abstract", "filing_date", "grant_date"
    ) == [
        ("1", None, None, None),
        ("2", None, None, date(1074, 8, 14)),
    ]


def test_inventor_country_comes_from_first_record(tables_of):
    tables = tables_of(
        inventor_feed=[
            inventor(None, "a", place="NA"),
            inventor("1", "a"),
            inventor("1", "b", place=""),
        ],
        location_feed=[
            *locations("NA", "US"),
            dict(location_id="NA", disambig_country="JP"),
            dict(location_id="", disambig_country="DE"),
        ],
    )
    assert rows_of(tables.inventors, "inventor_id", "country") == [
        ("a", "NA"),
        ("b", None),
    ]


def test_deduplicates_links_on_all_three_columns(tables_of):
    records = [
        assignee("1", "c"),
        assignee("1", "c"),
        assignee("1", "c", 1),
        assignee("1", None),
    ]
    records += [assignee("", "c", None), assignee(None, "c", None)]
    links_df = tables_of(assignee_feed=records).patent_companies
    assert rows_of(links_df) == [(None, "c", None), ("1", "c", 0), ("1", "c", 1)]


def test_primary_cpc_is_first_valid_code_at_sequence_zero(tables_of):
    records = [
        cpc_classification("1", None),
        cpc_classification("1", "A", 1),
        cpc_classification("1", "H"),
        cpc_classification("1", "G"),
        cpc_classification("2", "G", 1),
    ]
    primary_cpc_df = tables_of(cpc_feed=records).primary_cpc
    assert rows_of(primary_cpc_df, "patent_id", "technology_area") == [
        ("1", "Electricity")
    ]


def test_cleaning_overwrites_existing_table(spark, tmp_path, warehouse):
    for patent_id in ("old", "new"):
        feed_dir = write_feeds(tmp_path / patent_id, patent_feed=[grant(patent_id)])
        queries.clean_patents(spark, feed_dir, warehouse.root)
    assert rows_of(warehouse.table("patents"), "patent_id") == [("new",)]


def test_quarantines_rejected_records_with_raw_values(spark, tmp_path, warehouse):
    records = [grant("1"), grant("1", "bad date"), grant("", withdrawn=1), grant(None)]
    queries.rejected_rows(
        spark, write_feeds(tmp_path, patent_feed=records), warehouse.root
    )
    quarantined_df = spark.read.parquet(warehouse.path("quarantine", "patent_feed"))
    assert rows_of(quarantined_df, "line_no", "patent_id", "patent_date", "reason") == [
        (2, "1", "bad date", "duplicate"),
        (3, "", "2020-06-15", "withdrawn"),
        (4, None, "2020-06-15", "missing_id"),
    ]


def test_profiles_every_column_of_empty_feeds(spark, empty_dir):
    profile_df = queries.feed_profile(spark, empty_dir).drop("feed", "column_name")
    assert rows_of(profile_df) == [(0, 0, 0, None)] * 36
