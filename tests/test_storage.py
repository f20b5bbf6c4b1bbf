"""Tests for the warehouse, versioned tables and scratch directories."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from grantmill.errors import MissingInputError
from grantmill.schemas import (
    CLEAN_TABLE_SCHEMAS,
    INT,
    RESULT_TABLE_SCHEMAS,
    TEXT,
    columns,
)
from grantmill.sources.scratch import CHECKPOINT_DIR_KEY, Scratch, get_checkpoint_dir
from grantmill.sources.versioned import VersionedTable
from grantmill.sources.warehouse import Warehouse
from tests.compare import rows_of


@pytest.fixture
def listed(spark):
    return spark.createDataFrame(
        [("NA", 1), ("US", 9), ("CN", 9)], RESULT_TABLE_SCHEMAS["top_countries"]
    )


def test_clean_csv_is_gzipped_unless_compression_is_disabled(spark, warehouse):
    links_df = spark.createDataFrame(
        [("007", "a,b", 0)], CLEAN_TABLE_SCHEMAS["patent_inventors"]
    ).coalesce(1)
    expected = b'patent_id,inventor_id,inventor_sequence\n007,"a,b",0\n'
    output_dir = Path(warehouse.path("clean", "patent_inventors"))
    warehouse.save_clean_csv("patent_inventors", links_df)
    assert [
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("part*")
    ] == [expected]
    uncompressed_warehouse = Warehouse(spark, warehouse.root, clean_compression=None)
    uncompressed_warehouse.save_clean_csv("patent_inventors", links_df)
    assert [file.read_bytes() for file in output_dir.glob("part*")] == [expected]


def test_result_is_exported_as_single_file_in_display_order(warehouse, listed):
    warehouse.save("top_countries", listed.repartition(3))
    assert warehouse.export("top_countries") == 3
    (file,) = Path(warehouse.path("exports", "top_countries")).glob("*.csv")
    assert file.read_text() == "country,patent_count\nCN,9\nUS,9\nNA,1\n"


def test_missing_result_is_empty_and_corrupt_result_raises(warehouse, listed):
    assert warehouse.result("top_countries").dtypes == listed.dtypes
    assert warehouse.result("top_countries").isEmpty()
    with pytest.raises(MissingInputError, match="top_countries"):
        warehouse.table("top_countries")
    warehouse.save("top_countries", listed)
    # Simulate a corrupt Parquet file.
    Path(warehouse.location("top_countries"), "part-9.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.result("top_countries").collect()


def test_failed_overwrite_leaves_previous_version_readable(warehouse, listed):
    warehouse.save("top_countries", listed)
    failing_df = listed.selectExpr(
        "country", "bigint(raise_error('power cut')) AS patent_count"
    )
    with pytest.raises(Exception, match="power cut"):
        warehouse.save("top_countries", failing_df)
    assert rows_of(warehouse.result("top_countries")) == rows_of(listed)
    previous_location = warehouse.location("top_countries")
    warehouse.save(
        "top_countries", warehouse.table("top_countries").filter("country = 'US'")
    )
    assert rows_of(warehouse.result("top_countries")) == [("US", 9)]
    assert warehouse.superseded() == [previous_location]


def test_stored_tables_are_queryable_by_name_in_sql(spark, warehouse, listed):
    warehouse.save("top_countries", listed)
    assert warehouse.sql("SELECT sum(patent_count) FROM top_countries").first()[0] == 19
    warehouse.publish("published")
    assert spark.table("published.top_countries").count() == 3
    warehouse.save("top_countries", listed.filter("country = 'US'"))
    warehouse.publish("published")
    assert rows_of(spark.table("published.top_countries")) == [("US", 9)]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, scratch):
    outer_df = scratch.save(spark.range(3))
    with Scratch(spark) as inner_scratch:
        path = inner_scratch.new_path()
        spark.range(1).write.parquet(path)
    assert path.startswith(get_checkpoint_dir(spark)) and not Path(path).exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), columns(id=TEXT, n=INT), "id", compact_after=3
        )
        table.replace(spark.createDataFrame([("a", 1), ("b", 1)], table.schema), 0)
        return table

    @staticmethod
    def merge(table, version, *rows):
        table.merge(
            table.spark.createDataFrame(rows, "id string, n int, change string"),
            version,
        )

    def test_read_applies_latest_change_per_key(self, table):
        self.merge(table, 1, ("a", None, "deleted"), ("c", 1, "inserted"))
        self.merge(table, 2, ("a", 2, "inserted"), ("c", None, "updated"))
        assert rows_of(table.read(before=2)) == [("b", 1), ("c", 1)]
        assert rows_of(table.read()) == [("a", 2), ("b", 1), ("c", None)]

    def test_committed_version_is_not_overwritten(self, table):
        self.merge(table, 1, ("a", 2, "updated"))
        self.merge(table, 1, ("a", 3, "updated"))
        assert rows_of(table.read()) == [("a", 2), ("b", 1)]

    def test_uncommitted_version_is_ignored_and_overwritten(self, table, tmp_path):
        self.merge(table, 1, ("a", 2, "updated"))
        (tmp_path / "changes/version=1/_SUCCESS").unlink()
        assert rows_of(table.read()) == [("a", 1), ("b", 1)]
        self.merge(table, table.next_version(), ("b", 5, "updated"))
        assert rows_of(table.read()) == [("a", 1), ("b", 5)]

    def test_change_sets_are_compacted_into_snapshot(self, table):
        for version in range(1, 5):
            self.merge(
                table, version, ("a", version, "updated"), ("b", None, "deleted")
            )
        assert rows_of(table.read()) == [("a", 4)]
        active_dirs = {
            "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
        }
        assert active_dirs == {"snapshots/version=3", "changes/version=4"}
        superseded_dirs = {
            "/".join(Path(path).parts[-2:]) for path in table.superseded()
        }
        assert superseded_dirs == {
            "snapshots/version=0",
            *(f"changes/version={n}" for n in (1, 2, 3)),
        }


def test_tables_use_zstd_compression_unless_codec_is_configured(
    warehouse, listed, configure
):
    def save_and_get_codec():
        warehouse.save("top_countries", listed.coalesce(1))
        (file,) = Path(warehouse.location("top_countries")).glob("part*")
        return pq.read_metadata(file).row_group(0).column(0).compression

    assert save_and_get_codec() == "ZSTD"
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert save_and_get_codec() == "SNAPPY"


@pytest.mark.parametrize("name", ["patent_inventors", "patent_companies"])
def test_link_table_csv_is_sorted_by_inventor_or_company_id(spark, warehouse, name):
    links = [("3", "b", 0), ("2", "a", 1), (None, "b", None), ("1", "a", 0)]
    warehouse.save_clean_csv(
        name, spark.createDataFrame(links, CLEAN_TABLE_SCHEMAS[name]).coalesce(1)
    )
    (file,) = Path(warehouse.path("clean", name)).glob("part*")
    assert gzip.decompress(file.read_bytes()).split()[1:] == [
        b"1,a,0",
        b"2,a,1",
        b",b,",
        b"3,b,0",
    ]
