"""A Parquet table stored as immutable versions, so an interrupted write cannot corrupt it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from grantmill.operators.rows import keep_last
from grantmill.sources.feeds import create_empty_df
from grantmill.sources.files import list_committed_folders, is_committed

DELETED_COLUMN = "deleted"


class VersionedTable:
    """A merge-on-read table made of versioned snapshots and change sets.

    A merge writes only the changed rows. A version becomes visible once committed and is never
    rewritten, so retries after a crash are idempotent. Every ``compact_after`` change sets are
    compacted into a new snapshot to keep reads cheap. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str | None = None,
        compact_after: int = 32,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self.compact_after = compact_after

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        return (
            max(self._versions("snapshots") + self._versions("changes"), default=-1) + 1
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``."""
        snapshot_versions, change_versions = self._parts(before)
        not_deleted = col("change") != DELETED_COLUMN
        if change_versions and not snapshot_versions:
            # With no snapshot yet, use the first change set (e.g. a stream's backlog) as the base.
            base_df = self._scan(
                "changes", [change_versions.pop(0)], self._change_schema()
            ).filter(not_deleted)
        else:
            base_df = self._scan("snapshots", snapshot_versions, self.schema)
        if not change_versions:
            return base_df.select(*self.schema.names)
        changes_df = self._scan("changes", change_versions, self._change_schema())
        upserts_df = keep_last(changes_df, self.key, "version").filter(not_deleted)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.select(*self.schema.names).union(
            upserts_df.select(*self.schema.names)
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing a full snapshot."""
        self._write_once(df.to(self.schema), "snapshots", version)

    def merge(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Write a change set, which must have one row per key, and return the stored rows.

        Each row is upserted by key, or deletes that key if its ``change`` column is ``deleted``.
        """
        if "change" not in changes_df.columns:
            changes_df = changes_df.withColumn("change", lit("upserted"))
        self._write_once(changes_df.to(self._change_schema()), "changes", version)
        if len(self._parts(before=version + 1)[1]) >= self.compact_after:
            self.replace(self.read(before=version + 1), version)
        return self._scan("changes", [version], self._change_schema()).drop("version")

    def superseded(self) -> list[str]:
        """List directories safe to expire: unused by current reads or a retry of the last write."""
        snapshot_versions, _ = self._parts(before=self.next_version() - 1)
        base_version = max(snapshot_versions, default=-1)
        return [
            *(
                self._folder("snapshots", v)
                for v in self._versions("snapshots")
                if v < base_version
            ),
            *(
                self._folder("changes", v)
                for v in self._versions("changes")
                if v <= base_version
            ),
        ]

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it."""
        snapshot_versions = self._versions("snapshots", before)[-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            v for v in self._versions("changes", before) if v > base_version
        ]

    def _versions(self, subdir: str, before: int | None = None) -> list[int]:
        dir_names = list_committed_folders(self.spark, f"{self.root}/{subdir}")
        versions = sorted(int(name.removeprefix("version=")) for name in dir_names)
        return [v for v in versions if before is None or v < before]

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.root}/{subdir}/version={version}"

    def _change_schema(self) -> StructType:
        return StructType(list(self.schema)).add("change", "string")

    def _scan(self, subdir: str, versions: list[int], schema: StructType) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{subdir}"
        )
        return reader.parquet(*(self._folder(subdir, version) for version in versions))

    def _write_once(self, df: DataFrame, subdir: str, version: int) -> None:
        if is_committed(self.spark, self._folder(subdir, version)):
            # A replayed micro-batch must still be fully consumed for Spark to commit its state.
            df.write.format("noop").mode("append").save()
        else:
            df.write.mode("overwrite").parquet(self._folder(subdir, version))
