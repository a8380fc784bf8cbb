"""Reader for a folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnledger import schemas
from churnledger.sources.customer_files import conform_customers
from churnledger.sources.usage_files import conform_feed, conform_usage

BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with explicit schemas and conforms them."""

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    def as_streams(self, batch_bytes: int = BATCH_BYTES) -> "Dataset":
        """Return a copy that reads each table as a stream of its existing and newly arriving files.

        A backlog is processed in micro-batches of about ``batch_bytes`` to limit reprocessing after a restart.
        """
        return replace(self, batch_bytes=batch_bytes)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def as_delivered(self, table: str) -> DataFrame:
        """Read a raw table without applying a declared schema or conforming its values."""
        return self.spark.read.parquet(self.path(table))

    def customers(self) -> DataFrame:
        return conform_customers(self._read("subscribers", schemas.SUBSCRIBERS))

    def usage(self) -> DataFrame:
        return conform_usage(self._read("usage_events", schemas.USAGE_EXPORT))

    def feed(self) -> DataFrame:
        return conform_feed(self._read("usage_feed", schemas.FEED_EXPORT))

    def customer_lines(self) -> DataFrame:
        return self._read("customer_file_lines", schemas.FILE_LINES)

    def score_log(self) -> DataFrame:
        return self._read("score_log", schemas.SCORE_LOG)

    def responses(self) -> DataFrame:
        return self._read("narrative_responses", schemas.RESPONSES)

    def checks(self) -> DataFrame:
        return self._read("quality_checks", schemas.CHECKS)

    def scorecard_terms(self) -> DataFrame:
        return self._read("scorecard_terms", schemas.SCORECARD_TERMS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self.batch_bytes is None:
            return self.spark.read.schema(schema).parquet(self.path(table))
        # The file stream source rejects a single-file path, but accepts a glob pattern that matches it.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(pattern)
        )
