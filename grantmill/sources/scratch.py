"""Scratch directories under ``spark.checkpoint.dir``, for data that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from grantmill.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grantmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/grantmill/{prefix}-{uuid.uuid4().hex}"
    )


def write_and_read(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: str
) -> DataFrame:
    """Write ``df`` as Parquet with the given writer ``options`` and read it back.

    This truncates the lineage and gives the planner an accurate size for choosing join strategies.
    """
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` under the checkpoint directory, without automatic cleanup."""
    return write_and_read(df, new_scratch_path(df.sparkSession, prefix))


class Scratch:
    """A temporary directory for a job's intermediate tables, deleted on context manager exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the ``with`` block exits."""
        return write_and_read(df, self.new_path())

    def save_compact(self, df: DataFrame) -> DataFrame:
        """Like ``save``, but with zstd compression and delta encoding.

        This roughly halves the size of strings and increasing numbers.
        """
        encoding_options = {"parquet.writer.version": "v2"}
        return write_and_read(
            df, self.new_path(), compression="zstd", **encoding_options
        )
