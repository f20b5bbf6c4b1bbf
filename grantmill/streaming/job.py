"""Base class and default configuration for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grantmill.errors import MissingInputError
from grantmill.sources.files import exists

# With no watermark, state grows with the number of patents and must be stored off-heap. These
# defaults apply only to settings that the session has not already configured.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamingJob:
    """A streaming job that stores its output and checkpoint under ``root``.

    ``every`` is the trigger interval. If unset, the job processes the available data and stops.

    Spark permanently fixes the number of state partitions on the first run, so choose
    ``partitions`` for the eventual state size. It defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    root: str
    every: str | None = None
    partitions: int | None = None

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_dir = f"{self.root}/checkpoint"
        if exists(self.spark, f"{self.root}/table") and not exists(
            self.spark, checkpoint_dir
        ):
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise MissingInputError(
                f"{checkpoint_dir} is gone; start the job on a new root"
            )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
        conf = self.spark.conf
        overrides = {
            name: value
            for name, value in STATE_DEFAULTS.items()
            if not conf.get(name, None)
        }
        if self.partitions:
            overrides["spark.sql.shuffle.partitions"] = self.partitions
        original_settings = {name: conf.get(name, None) for name in overrides}
        # The query copies the session config on start, so the overrides can be reverted afterwards.
        self._apply(overrides)
        try:
            return writer.start()
        finally:
            self._apply(original_settings)

    def _apply(self, settings: Mapping[str, str | int | None]) -> None:
        for name, value in settings.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)
