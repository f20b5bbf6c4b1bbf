"""Test that streaming output matches batch output regardless of batching, order and restarts."""

import random
import re
from pathlib import Path

import pytest

from grantmill.cleaning.views import clean_tables
from grantmill.definitions import get_sql_definition
from grantmill.errors import MissingInputError
from grantmill.sources.feeds import read_feed, stream_feed
from grantmill.streaming.counts import RaceCounts, TechnologyCounts, YearlyCounts
from grantmill.streaming.tables import (
    AssembledPatents,
    ClassificationLog,
    InventorRegistry,
    LatestPatents,
)
from tests.compare import assert_matches_sql, rows_of
from tests.feeds import (
    generate_edge_case_feeds,
    grant,
    inventor,
    locations,
    write_feed,
    write_feeds,
)

# Maps each job class to its SQL definition name and the feeds it streams.
JOBS = {
    ClassificationLog: ("clean_cpc", ["cpc_feed"]),
    AssembledPatents: (
        "clean_patents",
        ["patent_feed", "abstract_feed", "application_feed"],
    ),
    LatestPatents: ("newest_updates", ["patent_updates"]),
    InventorRegistry: ("inventor_counts", ["inventor_feed"]),
    YearlyCounts: ("yearly_trends", ["patent_feed"]),
    TechnologyCounts: ("technology_share", ["cpc_feed"]),
    RaceCounts: ("country_race", ["patent_feed"]),
}


def delete_batch_commit(job, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between the write and the commit."""
    for file in Path(job.root, "checkpoint", "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize("kind", JOBS)
def test_output_matches_sql_after_each_batch_restart_and_replay(spark, tmp_path, kind):
    definition_name, feed_names = JOBS[kind]
    feeds = generate_edge_case_feeds(seed=3)
    rng = random.Random(0)
    job = kind(spark, str(tmp_path / "job"))
    batches = {
        name: [(rng.randrange(3), record) for record in feeds[name]]
        for name in feed_names
    }

    for current_batch in range(3):
        for name in feed_names:
            new_records = [
                record for batch, record in batches[name] if batch == current_batch
            ]
            write_feed(tmp_path / name / f"{current_batch}.parquet", name, new_records)
            feeds[name] = [
                record for batch, record in batches[name] if batch <= current_batch
            ]
        cumulative_dir = write_feeds(tmp_path / f"so-far-{current_batch}", **feeds)
        inputs = [stream_feed(spark, str(tmp_path / name), name) for name in feed_names]
        if kind is InventorRegistry:
            inputs.append(read_feed(spark, cumulative_dir, "location_feed"))
        if kind is RaceCounts:
            inputs.append(clean_tables(spark, cumulative_dir))

        job.start(*inputs).awaitTermination()
        assert_matches_sql(
            job.read(), cumulative_dir, get_sql_definition(definition_name)
        )
        if current_batch == 1:
            delete_batch_commit(job, batch_id=1)


def test_late_record_with_lower_line_no_updates_counts_without_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = YearlyCounts(spark, str(tmp_path / "job"), every="100 milliseconds")
    job.ledger.compact_after = 2
    steps = [
        (grant("1", "2001-01-01", line_no=50), [(2001, 1)]),
        (grant("1", "2002-01-01", line_no=60), [(2001, 1)]),
        (grant("1", "2003-01-01", line_no=40), [(2003, 1)]),
        (grant("1", "no date", line_no=30), []),
    ]
    query = job.start(stream_feed(spark, str(input_dir), "patent_feed"))
    try:
        for record, expected in steps:
            write_feed(input_dir / "_arriving", "patent_feed", [record])
            (input_dir / "_arriving").rename(input_dir / f"{record['line_no']}.parquet")
            wait_for_batch(query, job)
            assert rows_of(job.read()) == expected
    finally:
        query.stop()


def wait_for_batch(query, job):
    file_count = len(list(Path(job.root).parent.glob("inbox/*.parquet")))
    while job.table.next_version() < file_count:
        query.processAllAvailable()


def test_no_data_loss_on_crash_between_ledger_and_count_writes(
    spark, tmp_path, monkeypatch
):
    def fail_write(df, version):
        raise OSError("power cut")

    write_feed(
        tmp_path / "inbox" / "0.parquet", "patent_feed", [grant("1"), grant("2")]
    )
    job = YearlyCounts(spark, str(tmp_path / "job"))
    grants_df = stream_feed(spark, str(tmp_path / "inbox"), "patent_feed")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(job.table, "replace", fail_write)
        job.start(grants_df).awaitTermination()
    job.start(grants_df).awaitTermination()
    assert rows_of(job.read()) == [(2020, 2)]


def test_start_raises_if_table_exists_without_checkpoint(spark, tmp_path):
    (tmp_path / "job" / "table").mkdir(parents=True)
    grants_df = stream_feed(spark, str(tmp_path), "patent_feed")
    with pytest.raises(MissingInputError, match="checkpoint"):
        YearlyCounts(spark, str(tmp_path / "job")).start(grants_df)


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            conf_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    write_feed(tmp_path / "inbox" / "0.parquet", "patent_updates", [grant("1")])
    job = LatestPatents(session, str(tmp_path / "job"), partitions=2)
    job.start(
        stream_feed(session, str(tmp_path / "inbox"), "patent_updates")
    ).awaitTermination()
    offset_log = Path(job.root, "checkpoint", "offsets", "0").read_text()
    assert re.findall(r"\w+StateStoreProvider", offset_log) == [
        chosen or "RocksDBStateStoreProvider"
    ]
    assert bool(session.conf.get(conf_key, None)) == bool(chosen)


def test_race_counts_reads_inventors_only_at_startup(spark, tmp_path):
    feeds = dict(inventor_feed=[inventor("1", "a")], location_feed=locations("US"))
    tables = clean_tables(spark, write_feeds(tmp_path, **feeds))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RaceCounts(spark, str(tmp_path / "job"), every="100 milliseconds")
    query = job.start(stream_feed(spark, str(input_dir), "patent_feed"), tables)
    try:
        (tmp_path / "inventor_feed.parquet").write_text(
            "unreadable, made up for the test"
        )
        write_feed(tmp_path / "arriving.parquet", "patent_feed", [grant("1")])
        (tmp_path / "arriving.parquet").rename(input_dir / "0.parquet")
        query.processAllAvailable()
        assert rows_of(job.read()) == [(2020, "US", 1)]
    finally:
        query.stop()
