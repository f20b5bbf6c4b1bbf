"""Test the CLI end to end on small synthetic feeds."""

import pytest

from grantmill.cli import main
from grantmill.plans.deliveries import AppendOnlyPatents, MergedPatents, PatentsByYear
from tests.compare import rows_of
from tests.feeds import (
    cpc_classification,
    grant,
    inventor,
    locations,
    assignee,
    write_tsv_feeds,
)


@pytest.fixture
def raw_dir(tmp_path):
    return write_tsv_feeds(
        tmp_path / "raw",
        patent_feed=[grant("1"), grant("2", "2021-01-01")],
        inventor_feed=[inventor("1", "a"), inventor("2", "a")],
        assignee_feed=[assignee("1", "c")],
        location_feed=locations("US"),
        cpc_feed=[cpc_classification("1", "G")],
    )


def test_refresh_then_query_report_and_publish(
    spark, raw_dir, warehouse, tmp_path, capsys
):
    out_args = ["--out", warehouse.root]
    assert main(["refresh", "--raw", raw_dir, *out_args]) == 0
    stdout = capsys.readouterr().out
    assert "technology_trends" in stdout and "LATEST YEAR OF EACH" in stdout

    assert main(["sql", *out_args, "SELECT upper(name) FROM top_companies"]) == 0
    assert "ACME" in capsys.readouterr().out

    assert main(["dashboard", *out_args, "--years", "2021", "2025"]) == 0
    stdout = capsys.readouterr().out
    assert "|2021 " in stdout and "|2020 " not in stdout

    assert main(["report", *out_args, "--brief"]) == 0
    assert "  CN:          0 patents" in capsys.readouterr().out

    store_path = str(tmp_path / "published")
    assert main(["publish", *out_args, "--store", store_path]) == 0
    assert main(["dashboard", "--out", store_path, "--panel", "overview"]) == 0
    assert main(["report", "--out", store_path]) == 0
    stdout = capsys.readouterr().out
    assert "|Unique Inventors" in stdout and "Total Patents          : 2" in stdout

    result_path = str(tmp_path / "careers")
    assert (
        main(
            ["query", "inventor_careers", "--data", warehouse.root, "--to", result_path]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(result_path)) == [("a", 2, 2, 2020, 2021, 2, 2)]


def test_land_then_stream(spark, raw_dir, warehouse, tmp_path):
    assert main(["land", "--raw", raw_dir, "--out", warehouse.root]) == 0
    path_args = ["--feeds", warehouse.path("landed"), "--out", str(tmp_path / "race")]
    assert (
        main(["stream", "country-race", *path_args, "--to", str(tmp_path / "answer")])
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2020, "US", 1),
        (2021, "US", 1),
    ]


@pytest.mark.parametrize(
    ("policy", "table", "title"),
    [
        ("append", AppendOnlyPatents, "old"),
        ("merge", MergedPatents, "new"),
        ("by-year", PatentsByYear, "new"),
    ],
)
def test_deliver_applies_incremental_load_policy(spark, tmp_path, policy, table, title):
    table_path = str(tmp_path / "patents")
    for batch_name, flags in (("old", ["--first"]), ("new", [])):
        feed_dir = write_tsv_feeds(
            tmp_path / batch_name, patent_feed=[grant("1", title=batch_name)]
        )
        assert (
            main(["deliver", policy, "--grants", feed_dir, "--out", table_path, *flags])
            == 0
        )
    assert rows_of(table(spark, table_path).read(), "title") == [(title,)]


def test_failed_stage_is_logged_and_returns_nonzero_exit_code(spark, warehouse, caplog):
    assert main(["refresh", "--stage", "analysis", "--out", warehouse.root]) == 1
    assert "stage 'analysis' failed" in caplog.text
