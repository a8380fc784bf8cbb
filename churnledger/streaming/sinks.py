"""Idempotent Parquet sinks for micro-batches. Each batch writes to its own folder, which a replay overwrites."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint
from churnledger.schemas import BIGINT, schema
from churnledger.sources import files
from churnledger.sources.tables import Table

_PAGE_ROWS = 1000
_MAX_LISTED_CUSTOMERS = 1000
_MAX_PUSHDOWN_LIST_SIZE = 10
_MAX_BATCHES_PER_GENERATION = 1024

# Merges rows from multiple batches, each tagged with its ``batch_id``, into a table's current rows.
MergeRule = Callable[[DataFrame], DataFrame]


def aggregate_by_key(agg_func: Callable[[str], Column], *keys: str) -> MergeRule:
    """Build a merge rule that groups by ``keys`` and aggregates the other columns, e.g. with ``F.sum`` or ``F.max``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name in df.drop(*keys, "batch_id").columns)
        )

    return merge


@dataclass(frozen=True)
class CustomerSortedTable(Table):
    """A table sorted by customer and stored in small Parquet pages. Assumes a bounded number of rows per customer."""

    def replace(self, df: DataFrame) -> None:
        sorted_df = (
            self._conform(df)
            .repartitionByRange("customer_id")
            .sortWithinPartitions("customer_id")
        )
        sorted_df.write.mode("overwrite").option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        ).parquet(self.path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table to which each micro-batch is written exactly once."""

    spark: SparkSession
    path: str
    schema: StructType
    in_customer_order: bool = False

    def append(self, df: DataFrame, batch_id: int) -> None:
        table_class = CustomerSortedTable if self.in_customer_order else Table
        table_class(
            self.spark, f"{self.path}/batch_id={batch_id}", self.schema
        ).replace(df)

    def read(self) -> DataFrame:
        """Read all rows, each with the ``batch_id`` that appended it."""
        return Table(self.spark, self.path, schema(self.schema, batch_id=BIGINT)).read()


@dataclass(frozen=True)
class SomeCustomers:
    """The customers in a batch, used to look up their rows in a ``CustomerSortedTable``.

    For a small set, predicate pushdown lets Parquet skip pages without those customers. A large set
    would touch most pages anyway, so it falls back to a full scan.
    """

    ids: DataFrame
    on_their_pages: Column

    @classmethod
    def of(cls, df: DataFrame) -> "SomeCustomers":
        ids = checkpoint(df.select("customer_id").distinct())
        collected_ids = [
            customer_id for (customer_id,) in ids.take(_MAX_LISTED_CUSTOMERS + 1)
        ]
        return cls(
            ids,
            (
                _build_id_filter(collected_ids)
                if len(collected_ids) <= _MAX_LISTED_CUSTOMERS
                else lit(True)
            ),
        )

    def their(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter(self.on_their_pages), self.ids, ["customer_id"], "left_semi"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with the number of changed rows.

    Batches append their changes, and reads apply the ``merge`` rule. Once at least ``compact_every`` batches
    have been written and the table has doubled in size, it is compacted into a new generation
    folder, which bounds the read cost. The previous generation is deleted if this run created it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeRule
    compact_every: int = 16
    in_customer_order: bool = False
    _created: set[int] = field(default_factory=set)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        generation = self._generation()
        if self._is_due(generation, batch_id):
            self._append(batch_id, self.read(before=batch_id), batch_id - 1)
            files.mark_complete(self.spark, self._log(batch_id).path)
            if generation in self._created:
                files.remove_own_folder(self.spark, self._log(generation).path)
            generation = batch_id
        self._append(generation, changes, batch_id)

    def read(
        self, before: int | None = None, among: SomeCustomers | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` the batch being written."""
        df = self._log(self._generation()).read()
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return self.merge(among.their(df) if among else df).select(*self.schema.names)

    def _is_due(self, generation: int, batch_id: int) -> bool:
        if batch_id - generation < self.compact_every:
            return False
        folder = self._log(generation).path
        has_doubled = files.size(self.spark, folder) >= 2 * files.size(
            self.spark, f"{folder}/*={generation - 1}"
        )
        return has_doubled or batch_id - generation >= _MAX_BATCHES_PER_GENERATION

    def _append(self, generation: int, df: DataFrame, batch_id: int) -> None:
        if not files.exists(self.spark, self._log(generation).path):
            self._created.add(generation)
        self._log(generation).append(df, batch_id)

    def _generation(self) -> int:
        """Return the first batch ID of the latest complete generation."""
        return max(
            files.list_folder_numbers(
                self.spark, f"{self.path}/generation-", complete_only=True
            ),
            default=0,
        )

    def _log(self, generation: int) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/generation-{generation}",
            self.schema,
            self.in_customer_order,
        )


def _build_id_filter(ids: list[str]) -> Column:
    """Build a balanced OR tree of short IN lists, because Spark pushes only a long list's min/max down to Parquet."""
    if len(ids) <= _MAX_PUSHDOWN_LIST_SIZE:
        return col("customer_id").isin(ids)
    return _build_id_filter(ids[: len(ids) // 2]) | _build_id_filter(
        ids[len(ids) // 2 :]
    )
