"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive: an insert adds a document's count, a delete subtracts it, and an update does both.
The cost of a batch therefore depends only on its own documents, not on the size of the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, octet_length

from churnledger.llm.batches import rechunk_batches
from churnledger.llm.vocabulary import Vocabulary
from churnledger.runtime import create_small_dataframe
from churnledger.sources import files

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)
_BATCH_ID_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_COMMIT_FILE_PATTERN = re.compile(
    r"(?P<version>\d+)-(?P<attempt>[0-9a-f]+)-(?P<batch_id>.+)\.commit"
)


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return one row per document and tokenizer with ``doc_id``, ``GROUP_COLUMNS`` and ``MEASURE_COLUMNS``.

    Null text is treated as empty and has no tokens. A null ``source`` or ``lang`` forms its own group. Every
    row is counted, including duplicates. Other columns are ignored, and empty input returns no rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {
            vocabulary.version: vocabulary.encoder() for vocabulary in vocabularies
        }
        for chunk in rechunk_batches(batches):
            texts, metadata = chunk["text"].to_pylist(), chunk.drop_columns("text")
            for version, encoder in encoders.items():
                n_tokens = pa.array(
                    [len(encoder.encode(text)) for text in texts], pa.int64()
                )
                with_version = metadata.append_column(
                    "tokenizer_version", pa.repeat(version, len(texts))
                )
                yield with_version.append_column("n_tokens", n_tokens)

    text = coalesce(col("text").cast("string"), lit(""))
    input_df = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    schema = "doc_id long, source string, lang string, n_bytes long, tokenizer_version string, n_tokens long"
    counts = input_df.mapInArrow(count_partition, schema).withColumn(
        "n_documents", lit(1).cast("long")
    )
    return counts.select("doc_id", *GROUP_COLUMNS, *MEASURE_COLUMNS)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the counts of inserted documents."""
    return counts.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return counts.select(
        *GROUP_COLUMNS, *((-col(name)).alias(name) for name in MEASURE_COLUMNS)
    )


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose text, source, language or tokenizer has changed."""
    return build_delete_deltas(old_counts).union(build_insert_deltas(new_counts))


@dataclass(frozen=True, order=True)
class _Commit:
    version: int
    attempt: str
    batch_id: str


@dataclass(frozen=True)
class TokenLedger:
    """A directory that stores each batch's net deltas and a snapshot of the resulting totals.

    A commit writes both to a new location, then an empty marker file whose name records the batch and
    that location. A run that fails before writing the marker leaves the ledger unchanged.

    Concurrent writers need no lock. A commit's version is the number of commits it saw plus one, which reveals
    whether its snapshot missed a concurrent batch. If so, readers replay the deltas on the last complete snapshot.
    """

    spark: SparkSession
    folder: str

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply the deltas unless the batch is already committed, and return whether they were applied.

        Groups whose totals reach zero are dropped, and null measures count as 0. A batch that would
        remove more than a group contains is rejected entirely and can be retried once corrected.
        This validation and the return value reflect only commits that completed before this one started.
        """
        batch_id, commits = str(batch_id), self._commits()
        if not _BATCH_ID_PATTERN.fullmatch(batch_id):
            raise ValueError(
                f"a batch id consists of letters, digits, '_', '.' and '-', unlike {batch_id!r}"
            )
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        commit = _Commit(len(commits) + 1, uuid4().hex, batch_id)
        _aggregate_deltas(deltas).write.parquet(self._path("deltas", commit))
        totals_and_deltas = self._totals_at(commits).union(self._read("deltas", commit))
        _aggregate_deltas(totals_and_deltas).write.parquet(self._path("totals", commit))

        invalid_row = (
            self._read("totals", commit)
            .filter((least(*MEASURE_COLUMNS) < 0) | (col("n_documents") == 0))
            .first()
        )
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} removes what was never added: {invalid_row.asDict()}"
            )
        files.write_text(
            self.spark,
            f"{self.folder}/commits/{commit.version}-{commit.attempt}-{batch_id}.commit",
            "",
        )
        return True

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(_deduplicate_commits(self._commits()))

    def totals(self, after_batch: str | int | None = None) -> DataFrame:
        """Return the ``MEASURE_COLUMNS`` totals per group, either current or as of a committed batch."""
        commits = self._commits()
        if after_batch is None:
            return self._totals_at(commits)
        as_of_commit = _deduplicate_commits(commits).get(str(after_batch))
        if as_of_commit is None:
            raise KeyError(f"batch {after_batch} is not committed")
        return self._totals_at([commit for commit in commits if commit <= as_of_commit])

    def _commits(self) -> list[_Commit]:
        paths = files.glob(self.spark, f"{self.folder}/commits/*.commit")
        matches = (
            _COMMIT_FILE_PATTERN.fullmatch(path.rpartition("/")[2]) for path in paths
        )
        return sorted(
            _Commit(int(match["version"]), match["attempt"], match["batch_id"])
            for match in matches
        )

    def _path(self, table: str, commit: _Commit) -> str:
        return f"{self.folder}/{table}/{commit.version}-{commit.attempt}"

    def _read(self, table: str, *commits: _Commit) -> DataFrame:
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            *(self._path(table, commit) for commit in commits)
        )

    def _totals_at(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            return create_small_dataframe(self.spark, [], _TOTALS_SCHEMA)
        snapshot_commit = max(
            commit
            for position, commit in enumerate(commits, 1)
            if commit.version == position
        )
        commits_to_replay = [
            commit
            for commit in _deduplicate_commits(commits).values()
            if commit > snapshot_commit
        ]
        totals = self._read("totals", snapshot_commit)
        return (
            _aggregate_deltas(totals.union(self._read("deltas", *commits_to_replay)))
            if commits_to_replay
            else totals
        )


def _deduplicate_commits(commits: Sequence[_Commit]) -> dict[str, _Commit]:
    first_commit_by_batch = {}
    for commit in commits:
        first_commit_by_batch.setdefault(commit.batch_id, commit)
    return first_commit_by_batch


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the measures per group and drop groups whose sums are all zero."""
    sums = (
        coalesce(F.sum(name), lit(0)).cast("long").alias(name)
        for name in MEASURE_COLUMNS
    )
    totals = deltas.groupBy(
        *(col(name).cast("string").alias(name) for name in GROUP_COLUMNS)
    ).agg(*sums)
    return totals.filter(
        (least(*MEASURE_COLUMNS) != 0) | (greatest(*MEASURE_COLUMNS) != 0)
    )
