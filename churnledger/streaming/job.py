"""Base class for streaming jobs: a checkpointed query that passes each micro-batch to an idempotent writer.

No job sets a watermark, because late rows must never be dropped. State therefore grows with
the number of keys seen, and is stored in RocksDB or in tables rather than on the executor heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnledger.sources import files

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that stores its checkpoint and its own tables under ``folder``, which must be on shared storage.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Every
    ``write_batch`` is idempotent, so no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, **definition: object) -> None:
        """``definition`` holds the settings that the stored state depends on. They cannot change for a given folder."""
        self.spark = spark
        self.folder = folder
        self._definition = f"{type(self).__name__} {definition}"

    def initialise(self) -> None:
        """Populate any tables that need initial data. Runs before the first batch in a new folder."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform``'s output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or else process available input and stop."""
        self._claim_folder()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        with _default_state_store_settings(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _claim_folder(self) -> None:
        definition_path = f"{self.folder}/definition"
        stored_definition = files.read_text(self.spark, definition_path)
        if not stored_definition:
            self.initialise()
            files.write_text(self.spark, definition_path, self._definition)
        elif stored_definition != self._definition:
            raise ValueError(
                f"{self.folder} holds the state of {stored_definition}; use a new folder for {self._definition}"
            )


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
