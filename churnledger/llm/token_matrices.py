"""Pack token ids into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it is longer than a row. Each task packs its own partition, one bounded-size
shard at a time, so no shuffle is needed and a failed task can simply be retried.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from churnledger.llm.batches import rechunk_batches
from churnledger.llm.documents import select_id_and_text
from churnledger.llm.ragged import Ragged, concat_ranges
from churnledger.llm.vocabulary import Encoder, Vocabulary

SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)

_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class MatrixLayout:
    """Layout of packed rows of ``row_tokens`` ids. ``end_id`` is both the end-of-document and padding token.

    Ids and positions are little-endian unsigned integers of ``id_bytes`` bytes. A task packs about
    ``shard_tokens`` tokens at a time.
    """

    end_id: int
    row_tokens: int = 2048
    id_bytes: int = 2
    shard_tokens: int = 1 << 23

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a stored ``input_ids`` or ``position_ids`` column into a two-dimensional array."""
        return np.frombuffer(b"".join(column.to_pylist()), self.dtype).reshape(
            -1, self.row_tokens
        )


def pack_token_matrices(
    documents: DataFrame, vocabulary: Vocabulary, layout: MatrixLayout
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence with the columns of ``SCHEMA``.

    ``cu_seqlens`` is 0 followed by the end offset of each segment. ``position_ids`` reset at each segment
    and are 0 in the padding. Segment ``i`` holds the tokens of ``doc_ids[i]`` starting at ``doc_starts[i]``, so
    every document can be reconstructed. ``sequence_id`` is unique but not consecutive.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and rows with a
    null ``doc_id``. Segments of equal length keep their input order. Other columns are ignored, and
    empty input returns no rows.
    """
    max_value = max(
        vocabulary.encoder().n_ids - 1, layout.end_id, layout.row_tokens - 1
    )
    if layout.row_tokens < 1 or max_value > np.iinfo(layout.dtype).max:
        raise ValueError(
            f"rows need at least one token, and ids and positions that fit {layout.id_bytes} bytes"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _iter_shards(batches, vocabulary.encoder(), layout):
            for batch in _pack_shard(doc_ids, tokens, layout):
                yield batch.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(batch)))
                )
                next_id += len(batch)

    return select_id_and_text(documents).mapInArrow(pack_partition, SCHEMA)


def write_token_matrices(
    documents: DataFrame, vocabulary: Vocabulary, layout: MatrixLayout, path: str
) -> DataFrame:
    """Write the output of ``pack_token_matrices`` to a new Parquet directory and read it back."""
    pack_token_matrices(documents, vocabulary, layout).write.parquet(path)
    return documents.sparkSession.read.schema(SCHEMA).parquet(path)


class _FreeSpaceIndex:
    """Index of rows by free space, backed by a segment tree that stores the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._rows = defaultdict(list)

    def add(self, row: list[int], free_space: int) -> None:
        self._rows[free_space].append(row)
        self._update(free_space)

    def take_tightest(self, size: int) -> tuple[list[int], int] | None:
        """Pop the best-fit row for ``size`` and return it with its free space, or None if no row has room."""
        if self._most_free[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < size)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._update(free_space)
        return row, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._rows[free_space] else 0
        while node and self._most_free[node] != max_free:
            self._most_free[node] = max_free
            max_free = max(max_free, self._most_free[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest row with room for it. Return the item indices per row."""
    rows, open_rows = [], _FreeSpaceIndex(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        row, free_space = open_rows.take_tightest(sizes[item]) or ([], capacity)
        if not row:
            rows.append(row)
        row.append(item)
        open_rows.add(row, free_space - sizes[item])
    return rows


def _iter_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, layout: MatrixLayout
) -> Iterator[tuple[pa.Array, Ragged]]:
    chunks = rechunk_batches(batches)
    while True:
        doc_ids, token_ids, sizes = [], [], []
        for chunk in chunks:
            tokens = encoder.documents(chunk["text"], layout.end_id)
            doc_ids += chunk["doc_id"].to_pylist()
            token_ids.append(tokens.values.astype(layout.dtype))
            sizes.append(tokens.sizes)
            if sum(map(len, token_ids)) >= layout.shard_tokens:
                break
        if not token_ids:
            return
        yield pa.array(doc_ids, pa.int64()), Ragged.of_sizes(
            np.concatenate(token_ids), np.concatenate(sizes)
        )


def _pack_shard(
    doc_ids: pa.Array, tokens: Ragged, layout: MatrixLayout
) -> Iterator[pa.RecordBatch]:
    seq_len = layout.row_tokens
    n_segments = -(-tokens.sizes // seq_len)
    doc_indices = np.repeat(np.arange(len(tokens)), n_segments)
    doc_starts = seq_len * concat_ranges(0, n_segments)
    segment_sizes = np.minimum(tokens.sizes[doc_indices] - doc_starts, seq_len)
    packed_rows = best_fit_decreasing(segment_sizes.tolist(), seq_len)

    rows_per_batch = max(1, _TOKENS_PER_BATCH // seq_len)
    for batch_start in range(0, len(packed_rows), rows_per_batch):
        batch = packed_rows[batch_start : batch_start + rows_per_batch]
        segments = np.fromiter(chain.from_iterable(batch), np.int64)
        rows = Ragged.of_sizes(
            segment_sizes[segments], np.array([len(row) for row in batch])
        )
        n_tokens = rows.sums()
        positions = concat_ranges(0, rows.values)
        token_indices = (
            np.repeat(
                tokens.offsets[doc_indices[segments]] + doc_starts[segments],
                rows.values,
            )
            + positions
        )
        segment_ends = np.cumsum(rows.values) - np.repeat(
            np.cumsum(n_tokens) - n_tokens, rows.sizes
        )
        cu_seqlens = Ragged.of_sizes(
            np.insert(segment_ends, rows.starts, 0).astype(np.int32), rows.sizes + 1
        )
        yield pa.record_batch(
            {
                "n_tokens": n_tokens.astype(np.int32),
                "input_ids": _pad_rows(
                    tokens.values[token_indices], n_tokens, layout.end_id, layout
                ),
                "position_ids": _pad_rows(positions, n_tokens, 0, layout),
                "cu_seqlens": cu_seqlens.to_arrow(),
                "doc_ids": rows.holding(doc_ids.take(doc_indices[segments])).to_arrow(),
                "doc_starts": rows.holding(doc_starts[segments]).to_arrow(),
            }
        )


def _pad_rows(
    values: np.ndarray, n_tokens: np.ndarray, pad_value: int, layout: MatrixLayout
) -> pa.Array:
    matrix = np.full((len(n_tokens), layout.row_tokens), pad_value, layout.dtype)
    matrix[np.arange(layout.row_tokens) < n_tokens[:, None]] = values
    return Ragged.of_sizes(
        matrix.ravel(), np.full(len(matrix), layout.row_tokens)
    ).to_binary()
