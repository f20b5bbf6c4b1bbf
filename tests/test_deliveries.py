"""Tests for incremental loads: appends, merges and partition overwrites."""

from itertools import count

import pytest
from pyspark.sql.functions import raise_error

from grantmill.plans.deliveries import AppendOnlyPatents, MergedPatents, PatentsByYear
from grantmill.sources.feeds import read_feed
from tests.compare import assert_matches_sql, rows_of
from tests.feeds import grant, write_feed


@pytest.fixture
def delivery(spark, tmp_path):
    delivery_ids = count()

    def make_delivery(*records):
        feed_dir = tmp_path / f"delivery-{next(delivery_ids)}"
        write_feed(feed_dir / "patent_updates.parquet", "patent_updates", records)
        return read_feed(spark, str(feed_dir), "patent_updates")

    return make_delivery


@pytest.fixture
def root(tmp_path):
    return tmp_path / "table"


def snapshot_part_files(directory):
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("part-*")}


def test_append_inserts_new_patents_once_and_preserves_existing_files(
    spark, root, delivery
):
    patents = AppendOnlyPatents(spark, str(root))
    patents.create(
        delivery(grant("kept", title="old"), grant("back", withdrawn=1)), "first"
    )
    files_before = snapshot_part_files(root)
    updates_df = delivery(
        grant("kept", title="new"),
        grant("back", title="one"),
        grant("back", title="two"),
    )
    for source in ("second", "third"):
        patents.append(updates_df, source)
    assert files_before < snapshot_part_files(root)
    assert rows_of(patents.read(), "patent_id", "title", "source") == [
        ("back", "one", "second"),
        ("kept", "old", "first"),
    ]


@pytest.mark.parametrize("policy", [MergedPatents, PatentsByYear])
def test_merge_is_idempotent_and_matches_sql_definition(
    spark, root, awkward_dir, policy
):
    patents = policy(spark, str(root))
    patents.create(read_feed(spark, awkward_dir, "patent_feed"))
    updates_df = read_feed(spark, awkward_dir, "patent_updates")
    for _ in range(2):
        result_df = patents.merge(updates_df)
        assert_matches_sql(
            patents.read().drop("year"), awkward_dir, "FROM ${merged_patents}"
        )
    has_changed = "rewritten" if policy is PatentsByYear else "change != 'unchanged'"
    assert result_df.filter(has_changed).isEmpty()


@pytest.mark.parametrize("policy", [MergedPatents, PatentsByYear])
def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, root, delivery, policy
):
    patents = policy(spark, str(root))
    patents.create(delivery(grant("1", title="old")))
    df = delivery(grant("1", title="new"))
    with pytest.raises(Exception, match="disk lost"):
        patents.merge(
            df.withColumn("patent_title", raise_error("disk lost").cast("string"))
        )
    assert rows_of(patents.read(), "title") == [("old",)]
    patents.merge(df)
    assert rows_of(patents.read(), "title") == [("new",)]


class TestPatentsByYear:
    @pytest.fixture
    def patents(self, spark, root, delivery):
        patents = PatentsByYear(spark, str(root))
        dates = {
            "same": "2001-01-01",
            "moved": "2002-01-01",
            "gone": "2003-01-01",
            "undated": None,
        }
        retained_grant = grant("stays", "2003-05-05")
        patents.create(
            delivery(retained_grant, *(grant(key, date) for key, date in dates.items()))
        )
        return patents

    @pytest.fixture
    def later(self, delivery):
        return delivery(
            grant("same", "2001-01-01"),
            grant("moved", "2004-01-01"),
            grant("gone", withdrawn=1),
            grant("undated", "2004-02-02"),
        )

    def test_merge_rewrites_only_changed_partitions_and_drops_empty_ones(
        self, spark, patents, root, later
    ):
        files_before = snapshot_part_files(root / "patents/year=2001")
        assert rows_of(patents.merge(later)) == [
            (2001, 1, 1, 0, False),
            (2002, 1, 0, 1, True),
            (2003, 2, 1, 1, True),
            (2004, 0, 2, 2, True),
        ]
        assert snapshot_part_files(root / "patents/year=2001") == files_before
        stored_df = spark.read.parquet(str(root / "patents"))
        assert rows_of(stored_df, "year") == [(2001,), (2003,), (2004,), (2004,)]
        assert rows_of(patents.yearly_counts()) == [(2001, 1), (2003, 1), (2004, 2)]

    def test_merge_recovers_from_interrupted_partition_swap(
        self, patents, root, later, monkeypatch
    ):
        def fail_between_delete_and_rename(df, overwrite):
            for file, _ in snapshot_part_files(root / "patents/year=2003"):
                file.unlink()
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(patents, "_write", fail_between_delete_and_rename)
            patents.merge(later)
        patents.merge(later)
        assert rows_of(patents.read(), "year", "patent_id") == [
            (2001, "same"),
            (2003, "stays"),
            (2004, "moved"),
            (2004, "undated"),
        ]
        assert rows_of(patents.yearly_counts()) == [(2001, 1), (2003, 1), (2004, 2)]
