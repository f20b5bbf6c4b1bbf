"""Check Spark execution plans for the optimizations needed on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from grantmill.analytics import queries as analytics
from grantmill.analytics.patents import patent_leads_preview
from grantmill.catalog import QUERIES
from grantmill.definitions import get_sql_definition
from grantmill.schemas import CLEAN_TABLE_SCHEMAS
from tests.compare import assert_matches_sql, rows_of
from tests.feeds import grant, inventor, locations, assignee, write_feed, write_feeds
from tests.traffic import traffic

ANALYSES = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_multipart_feed(path, name, records, parts):
    """Replace a feed file with a directory of part files so that multiple tasks read it."""
    path.unlink()
    numbered_records = [
        {"line_no": line_no, **record} for line_no, record in enumerate(records)
    ]
    for part in range(parts):
        write_feed(path / f"{part}.parquet", name, numbered_records[part::parts])


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, configure, sample_dir, name
):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("EvalPython|InPandas|InArrow|CartesianProduct|Broadcast", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(analytics.grant_lag_by_area(spark, sample_dir))
    scans = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall("struct<(.*)>", plan)
    }
    assert scans == {
        ("line_no", "patent_id", "patent_date", "withdrawn"),
        ("line_no", "patent_id", "filing_date"),
        ("line_no", "patent_id", "cpc_sequence", "cpc_section"),
    }
    assert "EqualTo(cpc_sequence,0)" in plan and "Not(EqualTo(cpc_section,))" in plan


def test_top_n_per_group_is_limited_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(analytics.subclass_leaders(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize(
    ("name", "hot"),
    [
        ("top_countries", "inventor"),
        ("team_trends", "inventor"),
        ("inventor_careers", "patent"),
        ("patent_leads", "patent"),
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, configure, tmp_path, name, hot):
    def make_key(entity, i):
        return "hot" if entity == hot and i % 3 == 0 else str(i * 7919)

    feed_dir = write_feeds(
        tmp_path,
        patent_feed=[grant(make_key("patent", i)) for i in range(300)],
        assignee_feed=[assignee("hot", "c")],
        location_feed=locations("US"),
    )
    # Spark detects skew by compressed partition size, so the inventor names must be distinct.
    records = [
        inventor(make_key("patent", i), make_key("inventor", i), last=str(i * 104729))
        for i in range(30_000)
    ]
    write_multipart_feed(
        tmp_path / "inventor_feed.parquet", "inventor_feed", records, parts=8
    )
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    result_df = QUERIES[name](spark, feed_dir)
    assert_matches_sql(result_df, feed_dir, get_sql_definition(name))
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    join_type = "LeftOuter" if name == "patent_leads" else "Inner"
    joins = re.findall(
        rf"(?:SortMerge|ShuffledHash)Join(\S*) \[[^\]]*{hot}_id.*, {join_type}",
        final_plan,
    )
    assert joins and set(joins) == {"(skew=true)"}


def test_patent_leads_join_fan_out_is_spread_across_partitions(spark, tmp_path):
    feed_dir = write_feeds(
        tmp_path,
        patent_feed=[grant("hot"), grant("plain")],
        inventor_feed=[inventor("hot", f"i{i}") for i in range(2000)],
        assignee_feed=[assignee("hot", f"c{i}") for i in range(2000)],
    )
    counts_df = (
        analytics.patent_leads(spark, feed_dir).groupBy(spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in counts_df.collect()]
    assert sum(row_counts) == 2000 * 2000 + 1 and max(row_counts) < sum(row_counts) / 4


@pytest.fixture
def stored_tables(spark, warehouse):
    """Store 50,000 patents whose inventor and assignee use the patent ID as their ID and name."""
    string_columns = ["patent_id", "inventor_id", "company_id", "name"]
    df = spark.range(100_000, 150_000).selectExpr(
        *(f"string(id) AS {name}" for name in string_columns),
        "'US' AS country",
        "0 AS inventor_sequence",
        "0 AS assignee_sequence",
    )
    for name in CLEAN_TABLE_SCHEMAS:
        warehouse.save(name, df)
    return warehouse.tables()


def test_patent_leads_preview_shuffles_only_returned_rows(
    spark, configure, scratch, stored_tables
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    stored_tables.share(scratch)
    with traffic(spark) as metrics:
        preview_df = patent_leads_preview(stored_tables, n=20)
        preview_rows = rows_of(preview_df, "patent_id", "inventor_name", "company_name")
    assert preview_rows == [(str(i),) * 3 for i in range(100_000, 100_020)]
    assert metrics.shuffled < 50_000


def test_shared_relations_are_stored_compactly(spark, scratch, stored_tables):
    expected = rows_of(stored_tables.inventor_countries)
    with traffic(spark) as metrics:
        stored_tables.share(scratch, inventor_countries=["*"])
    assert rows_of(stored_tables.inventor_countries) == expected
    assert 0 < metrics.written < len(expected)
