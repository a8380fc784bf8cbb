"""Sequence packing in Hilbert curve order, which keeps similar documents adjacent.

Each document's hashed word counts are projected onto the corpus's top principal components, and the
resulting point's Hilbert index is the sort key. A single shuffle range-partitions the texts; each task
then tokenizes its sorted partition and splits it into fixed-length sequences.

All sums are exact integer sums and range bounds come from hash-based sampling, so the output does not depend
on the input partitioning. This makes training runs reproducible and lets lost output be recomputed.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from churnledger.llm.batches import rechunk_batches, make_text_udf
from churnledger.llm.documents import select_id_and_text
from churnledger.llm.ragged import Ragged
from churnledger.llm.vocabulary import Vocabulary
from churnledger.llm.words import tokenize_whitespace
from churnledger.operators.ordering import with_running_totals
from churnledger.runtime import checkpoint

SEQUENCE_TOKENS = 1024
DIMENSIONS = 4
PARTITION_BYTES = 16 << 20
MAX_PARTITIONS = 1 << 18

_NUM_HASH_FEATURES = 128
_KEY_BITS = 63
_MAX_AXIS_BITS = 20
_MIN_VARIANCE = 1e-9
# The slope at which the logistic function best approximates the normal CDF.
_LOGISTIC_SLOPE = 1.702
# Vectors and axes are scaled to these norms and rounded to integers, which keeps their products exact in doubles.
_VECTOR_NORM = 1 << 10
_AXIS_NORM = 1 << 20
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64
# Use at least this many partitions even for a small corpus, provided each still gets this many bytes.
_FEW_STRETCHES, _SMALL_STRETCH_BYTES = 8, 1 << 20
_SAMPLES_PER_PARTITION = 128
_SAMPLING_HASH_RANGE = 1 << 40


def pack_by_hilbert_curve(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    dimensions: int = DIMENSIONS,
    stretch_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Pack documents into sequences in Hilbert curve order, returning one row per document segment.

    A document is encoded as its token IDs followed by ``eos_id``, ``doc_tokens`` in total. A segment covers
    ``length`` tokens from ``start`` and sits at ``offset`` in sequence ``sequence_id``; ``ids`` holds its tokens
    as little-endian uint32. ``sequence_id`` increases with ``curve_key`` but is not consecutive. Every sequence is
    full except the last in each partition. A partition holds about ``stretch_bytes`` of text: more if the partition
    count would exceed ``MAX_PARTITIONS``, and less if a small corpus would otherwise run on too few tasks.

    Ties on ``curve_key`` are broken by ``doc_id``, which also spreads large groups of duplicates across tasks.
    A null or empty text encodes to just ``eos_id``. Every row is packed, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and an empty input returns no rows.
    """
    if sequence_tokens < 1 or stretch_bytes < 1 or not 1 <= dimensions <= 8:
        raise ValueError(
            "sequences and stretches need a size of at least 1, and the curve one to eight dimensions"
        )
    texts = select_id_and_text(documents).fillna({"text": ""})
    moments, total_bytes = _compute_corpus_stats(texts)
    projection = Projection.of(moments, dimensions)
    bounds = _sample_partition_bounds(
        texts, projection, total_bytes, _num_partitions(total_bytes, stretch_bytes)
    )
    assigned_texts = _assign_curve_partitions(texts, projection, bounds)
    sorted_texts = assigned_texts.repartitionById(
        len(bounds) + 1, "stretch"
    ).sortWithinPartitions("curve_key", "doc_id", "text")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_packed_tokens = vocabulary.encoder(), 0
        for chunk in rechunk_batches(batches):
            tokens = encoder.documents(chunk["text"], eos_id)
            sequence_starts = np.arange(
                -n_packed_tokens % sequence_tokens, len(tokens.values), sequence_tokens
            )
            segments = Ragged(
                tokens.values, np.union1d(tokens.offsets, sequence_starts)
            )
            doc_indices = np.searchsorted(tokens.offsets, segments.starts, "right") - 1
            sequence_indices, offsets = np.divmod(
                n_packed_tokens + segments.starts, sequence_tokens
            )
            n_packed_tokens += len(tokens.values)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": segments.starts - tokens.offsets[doc_indices],
                    "length": segments.sizes,
                    "doc_tokens": tokens.sizes[doc_indices],
                    "sequence_id": (chunk["stretch"][0].as_py() << 32)
                    + sequence_indices,
                    "offset": offsets,
                    "curve_key": chunk["curve_key"].take(doc_indices),
                    "ids": segments.to_binary(),
                }
            )

    return sorted_texts.mapInArrow(
        pack_partition,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, "
        "ids binary",
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its segments' ``doc_ids`` and ``offsets``, and unpadded ``ids``."""
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


@dataclass(frozen=True)
class Projection:
    """PCA projection of the hashed vectors: principal axes, with the corpus mean and standard deviation along each."""

    axes: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray, dimensions: int) -> "Projection":
        """Fit the projection from the upper triangle of the second-moment matrix of vectors augmented with a 1."""
        mean = moments[:-1, -1]
        variances, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean), "U")
        top_indices = np.argsort(-variances, kind="stable")[:dimensions]
        axes = np.rint(_AXIS_NORM * axes[:, top_indices])
        return cls(
            axes,
            mean @ axes,
            _AXIS_NORM * np.sqrt(np.maximum(variances[top_indices], _MIN_VARIANCE)),
        )

    def curve_keys(self, texts: pa.Array) -> pa.Array:
        """Return each text's Hilbert index. A logistic transform spreads the coordinates evenly over the grid."""
        points = (_hash_vectorize(texts) @ self.axes - self.centre) / self.spread
        bits = min(_KEY_BITS // points.shape[1], _MAX_AXIS_BITS)
        cdf_values = (1 + np.tanh(_LOGISTIC_SLOPE / 2 * points)) / 2
        return pa.array(
            hilbert_keys(
                (cdf_values * ((1 << bits) - 1)).round().astype(np.int64), bits
            )
        )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & (low_bits_mask * (1 - is_set))
            axes[0] ^= swap_mask | (low_bits_mask * is_set)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys


def _compute_corpus_stats(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Compute the ``Projection`` moments and the corpus size in bytes in one scan, collecting only a small matrix."""
    upper_indices = np.triu_indices(_NUM_HASH_FEATURES + 1)
    n_cells = len(upper_indices[0]) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_cells, np.int64)
        for chunk in rechunk_batches(batches):
            vectors = np.column_stack(
                [_hash_vectorize(chunk["text"]), np.ones(len(chunk))]
            )
            sums[:-1] += (vectors.T @ vectors)[upper_indices].astype(np.int64)
            sums[-1] += pc.sum(
                pc.binary_length(chunk["text"])
            ).as_py() + _ROW_BYTES * len(chunk)
        yield pa.record_batch({"cell": np.arange(n_cells), "value": sums})

    partial_sums = texts.select("text").mapInArrow(
        aggregate_partition, "cell long, value long"
    )
    global_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(n_cells, np.int64)
    moments = np.zeros((_NUM_HASH_FEATURES + 1, _NUM_HASH_FEATURES + 1))
    totals[global_sums["cell"].to_numpy()] = global_sums["value"].to_numpy()
    moments[upper_indices] = totals[:-1]
    return moments / max(moments[-1, -1], 1), int(totals[-1])


def _num_partitions(total_bytes: int, stretch_bytes: int) -> int:
    min_partitions = min(total_bytes // _SMALL_STRETCH_BYTES, _FEW_STRETCHES)
    return min(max(-(-total_bytes // stretch_bytes), min_partitions), MAX_PARTITIONS)


def _sample_partition_bounds(
    texts: DataFrame, projection: Projection, total_bytes: int, n_partitions: int
) -> list[tuple[int, int]]:
    """Return up to ``n_partitions - 1`` lower bounds as ``(curve_key, doc_id)``, one per partition after the first.

    Rows are hash-sampled in proportion to their byte size, and only the sample is projected. Each partition gets
    about the same total sample weight (``marks``). The bounds only balance the load; every row is packed regardless.
    """
    if n_partitions <= 1:
        return []
    samples_per_byte = _SAMPLES_PER_PARTITION * n_partitions / total_bytes
    uniform_hash = (
        pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_HASH_RANGE))
        / _SAMPLING_HASH_RANGE
    )
    weighted_texts = texts.withColumn(
        "marks",
        floor((octet_length("text") + _ROW_BYTES) * samples_per_byte + uniform_hash),
    )
    samples = weighted_texts.filter("marks > 0").withColumn(
        "curve_key", make_text_udf(projection.curve_keys, "long")("text")
    )
    sort_keys = ["curve_key", "doc_id"]
    key_weights = checkpoint(
        samples.fillna({"doc_id": 0})
        .groupBy(sort_keys)
        .agg(F.sum("marks").alias("marks"))
    )
    partition_id = floor(col("marks_before") * n_partitions / col("marks_total")).alias(
        "stretch"
    )
    lower_bounds = (
        with_running_totals(key_weights, [], sort_keys, ["marks"])
        .groupBy(partition_id)
        .agg(F.min(struct(sort_keys)).alias("first"))
    )
    return sorted(
        map(tuple, lower_bounds.filter("stretch > 0").select("first.*").collect())
    )


def _assign_curve_partitions(
    texts: DataFrame, projection: Projection, bounds: list[tuple[int, int]]
) -> DataFrame:
    """Add each row's Hilbert index (``curve_key``) and range partition ID (``stretch``)."""

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            curve_keys = projection.curve_keys(chunk["text"])
            sort_keys = zip(
                curve_keys.to_pylist(),
                chunk["doc_id"].fill_null(0).to_pylist(),
                strict=True,
            )
            partition_ids = pa.array(
                [bisect_right(bounds, sort_key) for sort_key in sort_keys], pa.int32()
            )
            yield chunk.append_column("curve_key", curve_keys).append_column(
                "stretch", partition_ids
            )

    return texts.mapInArrow(
        assign_partitions, "doc_id long, text string, curve_key long, stretch int"
    )


def _hash_vectorize(texts: pa.Array) -> np.ndarray:
    """Build fixed-norm vectors with signed feature hashing, taking square roots of counts to downweight frequent words."""
    word_hashes = tokenize_whitespace(texts)
    bucket_indices = word_hashes.row_numbers() * (2 * _NUM_HASH_FEATURES) + (
        word_hashes.values.view(np.int64) & (2 * _NUM_HASH_FEATURES - 1)
    )
    sqrt_counts = np.sqrt(
        np.bincount(bucket_indices, minlength=len(word_hashes) * 2 * _NUM_HASH_FEATURES)
    ).reshape(-1, 2, _NUM_HASH_FEATURES)
    vectors = sqrt_counts[:, 0] - sqrt_counts[:, 1]
    return np.rint(
        _VECTOR_NORM
        * vectors
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
