"""Run NumPy kernels over size-bounded Arrow batches and materialize a job's intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantmill.llm.arrays import lengths_to_offsets, run_starts
from grantmill.sources.files import resolve_hadoop_path
from grantmill.sources.scratch import Scratch, materialize, new_scratch_path

Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text per kernel call, small enough for the kernel's arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONTEXTS_WITH_LIBRARY = WeakSet()


class Workspace(Scratch):
    """Scratch tables for a job in which each step shuffles roughly the size of the corpus.

    A materialized table does not need shuffle files for recovery, but by default Spark deletes them
    only at the next JVM garbage collection. This class deletes them as soon as a step is written.
    """

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``; the result is readable until the ``with`` block exits."""
        with self._freeing_shuffles():
            return super().save(df)

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` to a shared directory that outlives the ``with`` block."""
        with self._freeing_shuffles():
            return materialize(df, label)

    @contextmanager
    def _freeing_shuffles(self) -> Iterator[None]:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_LIBRARY:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/grantmill-{uuid.uuid4().hex}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(archive.getvalue())
    sc.addPyFile(fs.makeQualified(hadoop_path).toString())
    _CONTEXTS_WITH_LIBRARY.add(sc)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) where the ID is not null, dropping other columns to avoid conflicts."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.where(col("doc_id").isNotNull())


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``kernel``, which yields columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    run.__name__ = kernel.__name__
    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of whole rows, each with about ``slice_bytes`` in ``column``."""

    def run(batches):
        return (
            kernel(chunk)
            for batch in batches
            for chunk in slice_batch(batch, column, slice_bytes)
        )

    run.__name__ = kernel.__name__
    return map_partitions(df, run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group):
        columns = kernel(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    run.__name__ = kernel.__name__
    return df.groupBy(*keys).applyInArrow(run, schema)


def slice_batch(
    batch: pa.RecordBatch, column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``slice_bytes`` in ``column``."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``column.flatten()``, treating null rows as empty."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
