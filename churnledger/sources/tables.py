"""Plain Parquet tables that are overwritten in full or by date partition.

Every write is idempotent: rerunning it after a failure at any point produces the same table as
running it once. Writes are not isolated, so a table supports only one writer at a time.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    input_file_name,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from churnledger.runtime import (
    checkpoint,
    create_isolated_session,
    get_shuffle_partitions,
    run_concurrently,
    create_small_dataframe,
)
from churnledger.schemas import DATE, INT, schema
from churnledger.sources import files

COMPRESSION = "zstd"

_KEY_VIOLATION_MESSAGE = "a key is null, repeated or outside the dates being written"
_AMENDMENT_PREFIX = "_amendments/amendment-"
_MIN_FOLDED, _MAX_AMENDMENTS = 4, 256
_MIN_FILE_ROWS = 10_000
_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
}
_AGGREGATION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.files.openCostInBytes": "512k",
}


class KeyViolationError(ValueError):
    """Raised when a write violates a key constraint. The table is unchanged."""


class IncompleteRewriteError(RuntimeError):
    """Raised when a rewrite is unfinished. The table may be missing rows until that job is rerun."""


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema. It reads as empty until the first write creates it."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self._read(self.path)

    def replace(self, df: DataFrame) -> None:
        self._conform(df).write.mode("overwrite").parquet(self.path)

    def _read(self, *folders: str) -> DataFrame:
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        if not existing_folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_folders).select(*self.schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by date, so that reads and writes touch only the partitions they need."""

    date_column: str

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing the rest of the table."""
        return self._read(*map(self._folder, sorted(set(days))))

    def dates(self) -> list[date]:
        """Return the dates of all written partitions, including empty ones."""
        folders = files.glob(self.spark, f"{self.path}/{self.date_column}=[0-9]*")
        days = (date.fromisoformat(folder.rpartition("=")[2]) for folder in folders)
        return sorted(filter(self.has_date, days))

    def has_date(self, day: date) -> bool:
        return self._first_file(day) is not None

    def row_counts(self, days: Collection[date]) -> dict[date, int]:
        counts_by_date = dict(
            self.read_dates(days).groupBy(self.date_column).count().collect()
        )
        return {day: counts_by_date.get(day, 0) for day in sorted(days)}

    def replace(self, df: DataFrame, from_files: bool = False) -> None:
        """Overwrite the table with ``df``. Set ``from_files`` for a plain file scan to avoid shuffling most rows."""
        if self._pending():
            files.write_text(self.spark, self._pending_file, "")
        self._write(
            self._with_strays_clustered(df) if from_files else self._clustered(df),
            "static",
        )

    def replace_dates(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, emptying any that receive no rows.

        Other partitions are unchanged. ``df`` must not be read from this table; use ``rewrite`` for that.
        """
        self.recover()
        prepared_df = self._admit(df, days)
        with _translate_key_errors():
            self._swap_in(
                self._clustered(prepared_df) if len(set(days)) > 1 else prepared_df,
                days,
            )

    def rewrite(
        self, retained_df: DataFrame, new_df: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the partitions for ``days`` with ``retained_df``, read from this table, plus ``new_df``.

        Overwriting a partition is not atomic, and its old files are the only source of the retained rows.
        Those rows are therefore staged next to the table, partitioned by date without a shuffle, and their
        files are then moved into place, so they are written only once. If this is interrupted, ``recover``
        completes it. Call ``recover`` before reading the rows to rewrite.
        """
        with files.staging_folder(
            self.spark, self._staging_root
        ) as staging_path, _translate_key_errors():
            run_concurrently(
                self.spark,
                lambda: self._admit(new_df, days).write.parquet(f"{staging_path}/new"),
                lambda: self._writer(retained_df).parquet(f"{staging_path}/kept"),
            )
            files.write_text(
                self.spark, f"{staging_path}/dates", " ".join(map(str, days))
            )
            files.write_text(
                self.spark, self._pending_file, staging_path.rpartition("/")[2]
            )
            self.recover()

    def recover(self) -> None:
        """Complete a rewrite that is staged but not yet fully committed."""
        if pending := self._pending():
            staging_path = f"{self._staging_root}/{pending}"
            if not files.exists(self.spark, f"{staging_path}/swapped"):
                days = [
                    date.fromisoformat(day)
                    for day in files.read_text(
                        self.spark, f"{staging_path}/dates"
                    ).split()
                ]
                new_df = self.spark.read.schema(self.schema).parquet(
                    f"{staging_path}/new"
                )
                # Range partitioning splits large dates and spreads the many dates with few corrections across all tasks.
                repartitioned_df = new_df.repartitionByRange(
                    get_shuffle_partitions(self.spark),
                    self.date_column,
                    *new_df.columns,
                )
                self._swap_in(repartitioned_df, days)
                files.write_text(self.spark, f"{staging_path}/swapped", "")
            for path in files.glob(self.spark, f"{staging_path}/kept/*/*.parquet"):
                files.move(self.spark, path, f"{self.path}/{path.split('/')[-2]}")
            files.write_text(self.spark, self._pending_file, "")

    @property
    def _staging_root(self) -> str:
        return f"{self.path}.staging"

    @property
    def _pending_file(self) -> str:
        return f"{self._staging_root}/pending"

    def _pending(self) -> str:
        return files.read_text(self.spark, self._pending_file)

    def _read(self, *folders: str) -> DataFrame:
        if self._pending():
            raise IncompleteRewriteError(
                f"a rewrite of {self.path} has not finished; run its job again"
            )
        return super()._read(*folders)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day.isoformat()}"

    def _first_file(self, day: date) -> str | None:
        return next(files.glob(self.spark, f"{self._folder(day)}/*.parquet"), None)

    def _admit(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Prepare rows for writing by conforming them to the table schema."""
        return self._conform(df)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance into few, evenly sized files per date: AQE splits large partitions and coalesces small ones."""
        return df.hint("rebalance", self.date_column)

    def _with_strays_clustered(self, df: DataFrame) -> DataFrame:
        """Shuffle only the (source file, date) groups that are too small for an output file of their own."""
        tagged_df = self._conform(df).withColumn(
            "_piece", xxhash64(input_file_name(), self.date_column)
        )
        group_counts = tagged_df.groupBy("_piece").count()
        # Count eagerly: if an unreadable date failed both joins at once, Spark would mask it with a generic error.
        large_groups = broadcast(
            checkpoint(
                group_counts.filter(col("count") >= _MIN_FILE_ROWS).select("_piece")
            )
        )
        large_df, small_df = (
            tagged_df.join(large_groups, "_piece", how).drop("_piece")
            for how in ("left_semi", "left_anti")
        )
        return large_df.union(self._clustered(small_df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            self._conform(df)
            .write.partitionBy(self.date_column)
            .option("compression", COMPRESSION)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)

    def _swap_in(self, df: DataFrame, days: Collection[date]) -> None:
        # Dynamic overwrite keeps the old rows until all new ones are written, but skips partitions that receive
        # no rows. File names are unique per write, so an unchanged file name identifies a skipped partition.
        previous_files = {day: self._first_file(day) for day in days}
        self._write(df, "dynamic")
        for day in previous_files:
            if self._first_file(day) == previous_files[day]:
                empty_df = create_small_dataframe(self.spark, [], self.schema).drop(
                    self.date_column
                )
                empty_df.write.mode("overwrite").parquet(self._folder(day))


@dataclass(frozen=True)
class SnapshotTable(DatePartitionedTable):
    """A date-partitioned table that raises ``KeyViolationError`` unless ``key`` is non-null and unique per date."""

    key: tuple[str, ...]

    def upsert(self, df: DataFrame, days: Collection[date], scope: DataFrame) -> None:
        """Upsert ``df`` into the partitions for ``days``, replacing rows that match ``scope`` and keeping the rest.

        ``scope`` holds values of the date or key columns. Existing rows in scope with no
        match in ``df`` are deleted.
        """
        self.recover()
        replaced_keys = scope.union(df.select(*scope.columns))
        self.rewrite(
            self.read_dates(days).join(replaced_keys, scope.columns, "left_anti"),
            df,
            days,
        )

    def amend(self, df: DataFrame, day: date, customer_ids: DataFrame) -> None:
        """Upsert the given ``customer_ids`` into one existing partition, writing only their rows.

        Amendments go to hidden folders in the partition and are merged on read. They are compacted once they
        exceed the size of the base files or become too numerous, so the cost scales with the volume of changes.
        """
        self.recover()
        prefix = f"{self._folder(day)}/{_AMENDMENT_PREFIX}"
        versions = files.list_folder_numbers(self.spark, prefix)
        exceeds_base_size = files.size(self.spark, f"{prefix}*") > files.size(
            self.spark, f"{self._folder(day)}/*.parquet"
        )
        if len(versions) >= (_MIN_FOLDED if exceeds_base_size else _MAX_AMENDMENTS):
            self.upsert(df, [day], customer_ids)
            return
        version = max(versions, default=0) + 1
        # A row with a null date is a tombstone for that customer's earlier rows.
        amendment = self._admit(df, [day]).unionByName(
            customer_ids, allowMissingColumns=True
        )
        with _translate_key_errors():
            amendment.withColumns(
                {"amended": lit(day), "number": lit(version)}
            ).write.parquet(f"{prefix}{version}")
        files.mark_complete(self.spark, f"{prefix}{version}")

    def _read(self, *folders: str) -> DataFrame:
        base_df = super()._read(*folders)
        partitions = [f"{self.path}/*"] if folders == (self.path,) else folders
        paths = [
            path
            for folder in partitions
            for path in files.complete_folders(
                self.spark, f"{folder}/{_AMENDMENT_PREFIX}*"
            )
        ]
        if not paths:
            return base_df
        amendments = self.spark.read.schema(
            schema(self.schema, amended=DATE, number=INT)
        ).parquet(*paths)
        is_latest = col("number") == F.max("number").over(
            Window.partitionBy("amended", "customer_id")
        )
        latest_df = amendments.withColumn(
            "counts", is_latest & isnotnull(self.date_column)
        ).filter("counts")
        replaced_keys = amendments.select(
            col("amended").alias(self.date_column), "customer_id"
        )
        return self._conform(
            base_df.join(replaced_keys, replaced_keys.columns, "left_anti")
        ).union(self._conform(latest_df))

    def _admit(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        # Validating during the write needs no extra pass, and no shuffle if the rows are already grouped by key.
        key_columns = [self.date_column, *self.key]
        is_valid = col(self.date_column).isin(list(days)) & (col("_copies") == 1)
        for name in self.key:
            is_valid &= isnotnull(name)
        error_message = concat(
            lit(f"{_KEY_VIOLATION_MESSAGE}: "), struct(*key_columns).cast("string")
        )
        counted_df = self._conform(df).withColumn(
            "_copies", count("*").over(Window.partitionBy(*key_columns))
        )
        validated_date = when(is_valid, col(self.date_column)).otherwise(
            raise_error(error_message)
        )
        return counted_df.withColumn(self.date_column, validated_date).drop("_copies")


def create_copy_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for reading files to copy into a ``DatePartitionedTable``.

    By default, Spark sorts each task's rows by date before writing, spilling them all. In this session, a task
    keeps one writer open per date instead, and its input is small enough to sort in memory if it spans many dates.
    """
    return _create_session_with_settings(spark, _COPY_SETTINGS)


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for aggregating a ``DatePartitionedTable`` to one row per customer.

    Each task shuffles one row per customer it reads, so partial aggregation barely helps a task that reads
    a single date. In this session, a task reads its core's entire share of the dates, up to 512 MB.
    """
    return _create_session_with_settings(spark, _AGGREGATION_SETTINGS)


def _create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    session = create_isolated_session(spark)
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def _translate_key_errors() -> Iterator[None]:
    try:
        yield
    except SparkRuntimeException as error:
        if _KEY_VIOLATION_MESSAGE not in str(error):
            raise
        raise KeyViolationError(error.getMessageParameters()["errorMessage"]) from error
