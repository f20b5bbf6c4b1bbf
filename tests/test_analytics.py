"""Test the analytics functions against hand-computed results, and their keyword options against SQL."""

from functools import partial

import pytest

from grantmill.analytics import companies, countries, inventors, patents, technology
from grantmill.analytics.adhoc import get_question_sql, run_sql
from grantmill.cleaning.views import clean_tables
from grantmill.schemas import RESULT_TABLE_SCHEMAS
from tests.compare import rows_of
from tests.feeds import cpc_classification, grant, inventor, locations, assignee


def make_inventor_records(inventor_id, count, **kwargs):
    return [inventor(f"p{i}", inventor_id, **kwargs) for i in range(count)]


def test_inventor_at_two_sequences_counts_twice_but_country_counts_once(tables_of):
    records = [inventor("1", "a"), inventor("1", "a"), inventor("1", "a", 1)]
    records.append(inventor(None, "b", place="JP"))
    tables = tables_of(inventor_feed=records, location_feed=locations("US", "JP"))
    top_inventors_df = inventors.top_inventors(tables)
    assert rows_of(top_inventors_df, "inventor_id", "patent_count") == [
        ("a", 2),
        ("b", 0),
    ]
    assert rows_of(countries.top_countries(tables)) == [("JP", 0), ("US", 1)]


def test_only_sql_top_inventors_keeps_null_country(spark, tables_of):
    tables = tables_of(
        inventor_feed=make_inventor_records("a", 3, place=None)
        + make_inventor_records("b", 1),
        location_feed=locations("US"),
    )
    assert rows_of(inventors.top_inventors(tables), "inventor_id") == [("b",)]
    assert (
        run_sql(spark, tables, get_question_sql("top_inventors")).first().inventor_id
        == "a"
    )


def test_inventor_rankings_handle_ties(spark, tables_of):
    records = (
        make_inventor_records("b", 3)
        + make_inventor_records("a", 3)
        + make_inventor_records("c", 2)
    )
    tables = tables_of(inventor_feed=records, location_feed=locations("US"))
    assert rows_of(
        inventors.country_leaders(tables), "inventor_id", "country_total"
    ) == [("a", 8)]
    sql_leaders_df = run_sql(spark, tables, get_question_sql("country_leaders"))
    assert rows_of(sql_leaders_df, "inventor_id") == [("a",), ("b",)]
    ranking_df = inventors.inventor_ranking(tables, n=2)
    assert (
        rows_of(ranking_df, "overall_rank", "rank_in_country", "pct_of_all")
        == [(1, 1, 37.5)] * 2
    )


@pytest.mark.parametrize(
    "analysis",
    [
        partial(inventors.top_inventors, keep_unknown=True),
        partial(companies.top_companies, keep_unknown=True),
        partial(inventors.country_leaders, all_ties=True, keep_nameless=True),
        partial(inventors.inventor_ranking, keep_nameless=True),
    ],
    ids=lambda analysis: analysis.func.__name__,
)
def test_keyword_options_reproduce_sql_results(spark, awkward_dir, analysis):
    tables = clean_tables(spark, awkward_dir)
    expected_df = run_sql(spark, tables, get_question_sql(analysis.func.__name__))
    assert analysis(tables).collect() == expected_df.collect()


def test_withdrawn_patent_counts_for_inventor_but_not_in_yearly_country_totals(
    tables_of,
):
    tables = tables_of(
        patent_feed=[grant("p0", withdrawn=1), grant("p1", "2031-01-01")],
        inventor_feed=make_inventor_records("a", 2, place="JP"),
        location_feed=locations("JP"),
    )
    assert inventors.top_inventors(tables).first().patent_count == 2
    assert rows_of(countries.country_race(tables, ["JP"])) == [(2031, "JP", 1)]


def test_year_bounds_are_inclusive(tables_of):
    records = [grant(str(year), f"{year}-06-15") for year in (1975, 1976, 2025, 2026)]
    tables = tables_of(patent_feed=[*records, grant("undated", "2020-02-30")])
    assert patents.yearly_trends(tables).collect() == [(1976, 1), (2025, 1)]
    assert patents.yearly_trends(tables, (2026, 2030)).collect() == [(2026, 1)]
    assert patents.dataset_summary(tables).collect() == [(5, 0, 0, 1976, 2025)]


def test_multiple_leads_fan_out_join_and_preview_limits_by_row(tables_of):
    tables = tables_of(
        patent_feed=[grant("10"), grant("2"), grant("3")],
        inventor_feed=[
            inventor("2", "a"),
            inventor("2", "b", first="Bo"),
            inventor("2", "c", 1),
        ],
        assignee_feed=[assignee("2", "x"), assignee("2", "y", organization=None)],
    )
    assert patents.patent_leads(tables).count() == 6
    preview_df = patents.patent_leads_preview(tables, n=3)
    assert preview_df.select(
        "patent_id", "inventor_name", "company_name"
    ).collect() == [
        ("10", None, None),
        ("2", "Ada Quill", None),
        ("2", "Ada Quill", "Acme"),
    ]


def test_velocity_groups_by_company_name_and_rounds_half_to_even(tables_of):
    counts_by_company = {
        "few": (49, 0),
        "even": (51, 24),
        "slow": (203, 200),
        "twin1": (25, 0),
        "twin2": (25, 0),
    }
    grants, assignees = [], []
    for company_id, counts in counts_by_company.items():
        for year, count in zip((2015, 2014), counts, strict=True):
            patent_ids = [f"{company_id}-{year}-{i}" for i in range(count)]
            grants += [grant(patent_id, f"{year}-01-01") for patent_id in patent_ids]
            assignees += [
                assignee(patent_id, company_id, organization=company_id[:4])
                for patent_id in patent_ids
            ]
    tables = tables_of(patent_feed=grants, assignee_feed=assignees)
    assert companies.innovation_velocity(tables).collect() == [
        ("twin", 50, 0, 50.0),
        ("even", 51, 24, 2.12),
        ("slow", 203, 200, 1.01),
    ]


def test_specialisation_counts_only_lead_inventors(tables_of):
    tables = tables_of(
        cpc_feed=[cpc_classification("1", "G")],
        inventor_feed=[inventor("1", "a", 0, "CA"), inventor("1", "b", 1, "US")],
        location_feed=locations("CA", "US"),
    )
    assert technology.country_specialisation(tables).isEmpty()
    assert rows_of(technology.country_specialisation(tables, ["CA"])) == [
        ("CA", "Physics", 1)
    ]


def test_crossover_requires_both_countries_and_includes_ties(spark):
    rows = [
        (2000, "CN", 5),
        (2001, "US", 2),
        (2001, "CN", 1),
        (2002, "US", 2),
        (2002, "CN", 2),
    ]
    yearly_counts_df = spark.createDataFrame(rows, RESULT_TABLE_SCHEMAS["country_race"])
    assert rows_of(countries.crossover_year(yearly_counts_df)) == [(2002, 2, 2)]
    assert countries.crossover_year(yearly_counts_df.filter("year < 2002")).isEmpty()


def test_latest_count_defaults_to_zero_for_missing_country(spark):
    yearly_counts_df = spark.createDataFrame(
        [(2024, "US", 3), (2025, "US", 2)], RESULT_TABLE_SCHEMAS["country_race"]
    )
    assert rows_of(countries.latest_by_country(yearly_counts_df)) == [
        ("CN", None, 0),
        ("US", 2025, 2),
    ]


def test_trend_matrix_selects_top_areas_across_all_years(spark):
    rows = [(1980, "Physics", 9), (2001, "Other", 2), (2002, "Electricity", 1)]
    trends_df = spark.createDataFrame(rows, RESULT_TABLE_SCHEMAS["technology_trends"])
    assert rows_of(technology.trend_matrix(trends_df, k=2)) == [
        (2001, "Physics", 0, "Other", 2),
        (2002, "Physics", 0, "Other", 0),
    ]
    assert (
        rows_of(technology.trend_matrix(trends_df), "area_4", "patents_4")
        == [(None, None)] * 2
    )


def test_share_change_is_null_after_missing_decade(spark):
    rows = [
        (1985, "Physics", 1),
        (2001, "Physics", 1),
        (2001, "Other", 3),
        (2019, "Other", 2),
    ]
    shift_df = technology.decade_shift(
        spark.createDataFrame(rows, RESULT_TABLE_SCHEMAS["technology_trends"])
    )
    physics_df = shift_df.filter("technology_area = 'Physics'")
    assert rows_of(physics_df, "decade", "share", "share_change") == [
        (1980, 1.0, None),
        (2000, 0.25, None),
        (2010, 0.0, -0.25),
    ]


@pytest.mark.parametrize("n", [1, 7, 60])
def test_preview_matches_first_n_rows_of_sorted_patent_leads(spark, awkward_dir, n):
    tables = clean_tables(spark, awkward_dir)
    preview_df = patents.patent_leads_preview(tables, n)
    assert preview_df.collect() == rows_of(patents.patent_leads(tables))[:n]
