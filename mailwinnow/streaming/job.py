"""Base class and default settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailwinnow.plans.scratch import materialize, scratch_scope

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under `folder`.

    Table writes are idempotent: each is tagged with its batch id, which a table commits only once.
    A batch retried after an interruption therefore performs only its uncommitted writes.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored results with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def hold(self, batch: DataFrame) -> DataFrame:
        """Prepare a micro-batch for `store`. By default, materialise it for repeated reads."""
        return materialize(batch, self.spark)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute".

        Without an interval, the query processes all available input and stops.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(self.hold(batch), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _stream_defaults(self.spark):
            return (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available input and stop."""
        self.start().awaitTermination()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them at startup."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    defaults = {
        # Late mail is never dropped, so state never expires and would outgrow the JVM heap.
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        # Avoid launching a separate listing task for every new file.
        _LISTING_PARALLELISM_SETTING: cores,
        # This permanently sets the state store partition count, so allow for cluster growth.
        _SHUFFLE_PARTITIONS_SETTING: (
            cores if sc.master.startswith("local") else max(cores, 200)
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
