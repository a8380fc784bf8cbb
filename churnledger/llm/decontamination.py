"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

At each word position in each document, a SimHash fingerprint is computed for one sliding window per item
length. A multi-index search returns all items of that length within a Hamming radius, and each candidate
is verified using the exact weighted similarity of the two shingle sets. The corpus is scanned without a shuffle.

Changing a single word can move a fingerprint outside the radius, so each item is also indexed by the
fingerprints of its segments, at least one of which stays intact after a few edits. The window around a
matching segment is clipped to the document boundaries, so copies missing leading or trailing words can also match.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from churnledger.llm.batches import rechunk_batches
from churnledger.llm.documents import SHINGLE_WORDS, select_id_and_text, exclude_doc_ids
from churnledger.llm.ragged import Ragged, look_up, concat_ranges
from churnledger.llm.simhash import HammingIndex, fingerprint, iter_window_fingerprints
from churnledger.llm.words import (
    tokenize_alphanumeric,
    rolling_shingle_hashes,
    shingle_sets,
)
from churnledger.runtime import checkpoint

# Windows are fingerprinted in tiles that fit in the CPU cache, then searched in larger spans.
_TILE_WORDS = 1 << 14
_SPAN_WORDS = 1 << 18
_VERIFY_BATCH_SIZE = 512

# A batch of candidate windows: (passage size, document rows, starts, ends, passage indices, Hamming distances).
_Candidates = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    ``radius`` is the maximum Hamming distance between 64-bit fingerprints for a candidate match.
    ``min_similarity`` is the minimum weighted Dice similarity between the window and item shingles. Items
    longer than ``passage_words`` are split into overlapping passages of that length, and a match on any
    passage counts as a leak. Each task loads about ``shard_passages`` passages; a larger benchmark needs
    one corpus scan per shard but gives the same result.
    """

    radius: int = 7
    min_similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    passage_words: int = 127
    shard_passages: int = 40_000

    @property
    def stride(self) -> int:
        """The offset in words between consecutive passages.

        Any passage-length excerpt uses at most half of the nearest passage's tolerance for missing shingles.
        """
        return max(self._spare_shingles(self.passage_words), 1)

    def probes(self, n_words: int) -> list[range]:
        """Return the word ranges to fingerprint: the full passage and its segments.

        There is one more segment than the number of edits ``min_similarity`` allows, and always at least
        two, since an edit near either end changes few shingles. A copy may be truncated at both ends, so
        the two-segment case also includes the middle range that every sufficiently similar excerpt contains.
        """
        n_segments = max(self._spare_shingles(n_words) // self.shingle_words + 1, 2)
        size = max(n_words // n_segments, self.shingle_words)
        starts = (min(segment * size, n_words - size) for segment in range(n_segments))
        probes = [range(n_words), *(range(start, start + size) for start in starts)]
        if n_segments == 2:
            min_overlap_ratio = self.min_similarity / (2 - self.min_similarity)
            margin = int(
                round((1 - min_overlap_ratio) * (n_words - self.shingle_words + 1), 9)
            )
            margin = min(margin, (n_words - self.shingle_words) // 2)
            probes.append(range(margin, n_words - margin))
        return list(dict.fromkeys(probes))

    def _spare_shingles(self, n_words: int) -> int:
        """Return how many of a passage's shingles a window of the same size can miss and still match."""
        return int(
            round((1 - self.min_similarity) * (n_words - self.shingle_words + 1), 9)
        )


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the best matching window for each ``benchmark`` item (``item_id``, ``text``) found in each document.

    The output columns are ``doc_id``, ``item_id``, ``first_word`` (0-based), ``n_words``, ``distance`` (the
    minimum over the window and its segments) and ``similarity``. Ties go to the earliest window. Case and
    punctuation are ignored. A shingle shared by ``n`` items has weight ``1 / (1 + ln n)`` in those items,
    which down-weights template text; all other shingles have weight 1.

    Null texts are treated as empty. Items shorter than one shingle are too short to indicate a leak and
    never match. Rows with the same ``doc_id`` or ``item_id``, including null, are grouped together. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if not 1 <= config.shingle_words <= config.passage_words:
        raise ValueError("a passage must hold at least one shingle")
    texts = select_id_and_text(documents)
    passages = checkpoint(_split_into_passages(benchmark, config))
    item_shingles = passages.select(
        "item_key", explode("shingles").alias("shingle")
    ).distinct()
    shared_shingle_counts = item_shingles.groupBy("shingle").count().filter("count > 1")
    n_shards = passages.count() // config.shard_passages + 1

    def scan_shard(shard_id: int) -> DataFrame:
        shard = passages.filter(
            pmod(xxhash64("item_id", "shingles"), lit(n_shards)) == shard_id
        )
        shard_counts = shared_shingle_counts.join(
            _explode_shingles(shard).distinct(), "shingle", "left_semi"
        )
        return checkpoint(
            _select_best_windows(
                _find_matching_windows(texts, shard, shard_counts, config)
            )
        )

    return _select_best_windows(
        reduce(DataFrame.union, map(scan_shard, range(n_shards)))
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Summarise benchmark contamination for each input row.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, the highest ``similarity`` (0 if nothing
    matches) and its ``item_id``. Ties go to the smallest ``item_id``. Edge cases are handled as in ``find_leaks``.
    """
    leak_stats = (
        find_leaks(documents, benchmark, config)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count("*").alias("n_items"),
            F.max("similarity").alias("similarity"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        )
    )
    doc_ids = select_id_and_text(documents).select("doc_id")
    return doc_ids.join(
        leak_stats, col("doc_id").eqNullSafe(col("leaking_id")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
        "item_id",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows with the same ``doc_id`` are kept or dropped together. Rows with a null ``doc_id`` are keyed by text hash.
    """
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    keyed = documents.select(doc_key.alias("doc_id"), struct("*").alias("document"))
    leaks = find_leaks(keyed.select("doc_id", "document.text"), benchmark, config)
    return exclude_doc_ids(keyed, leaks).select("document.*")


def _split_into_passages(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            tokens = tokenize_alphanumeric(chunk["text"])
            excess_words = np.maximum(tokens.sizes - config.passage_words, 0)
            passage_counts = np.where(
                tokens.sizes < config.shingle_words,
                0,
                1 - (-excess_words // config.stride),
            )
            item_rows = np.repeat(np.arange(len(tokens)), passage_counts)
            sizes = np.minimum(tokens.sizes[item_rows], config.passage_words)
            offsets = np.minimum(
                config.stride * concat_ranges(0, passage_counts),
                tokens.sizes[item_rows] - sizes,
            )
            passages = Ragged.of_sizes(
                tokens.values[concat_ranges(tokens.starts[item_rows] + offsets, sizes)],
                sizes,
            )
            fingerprints = [
                [
                    fingerprint(passages[row][probe]).view(np.int64)
                    for probe in config.probes(size)
                ]
                for row, size in enumerate(sizes.tolist())
            ]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_rows),
                    "item_key": chunk["item_key"].take(item_rows),
                    "n_words": sizes,
                    "fingerprints": pa.array(fingerprints, pa.list_(pa.int64())),
                    "shingles": shingle_sets(passages, config.shingle_words).to_arrow(),
                }
            )

    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    schema = f"{_item_id_field(items)}, item_key long, n_words long, fingerprints array<long>, shingles array<long>"
    return items.withColumn("item_key", xxhash64("item_id", "text")).mapInArrow(
        split_items, schema
    )


def _item_id_field(items: DataFrame) -> str:
    return f"item_id {items.schema['item_id'].dataType.simpleString()}"


def _explode_shingles(passages: DataFrame) -> DataFrame:
    return passages.select(explode("shingles").alias("shingle"))


def _select_best_windows(windows: DataFrame) -> DataFrame:
    window = struct("first_word", "n_words", "distance", "similarity")
    best = min_by(window, struct(-col("similarity"), window)).alias("best")
    return (
        windows.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


class _PassageGroup:
    """Passages of equal length, with their fingerprints, shingles and weights stored as padded matrices."""

    def __init__(self, passages: pa.Table, shingle_counts: pa.Table, n_shingles: int):
        self.item_ids = passages["item_id"].combine_chunks()
        self.fingerprints = Ragged.from_arrow(passages["fingerprints"]).values.reshape(
            len(passages), -1
        )
        shingles = Ragged.from_arrow(passages["shingles"])
        weights = np.ones(len(shingles.values))
        shared_idx, count_idx = look_up(
            shingle_counts["shingle"].to_numpy(), shingles.values
        )
        weights[shared_idx] = 1 / (
            1 + np.log(shingle_counts["count"].to_numpy()[count_idx])
        )
        valid_mask = np.arange(n_shingles) < shingles.sizes[:, None]
        self._shingles = np.zeros(valid_mask.shape, np.int64)
        self._weights = np.zeros(valid_mask.shape)
        self._shingles[valid_mask], self._weights[valid_mask] = shingles.values, weights

    def similarities(
        self,
        passage_idx: np.ndarray,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        text_shingles: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Dice similarity between each passage and its candidate window.

        Each window covers ``text_shingles`` from ``first_idx`` to ``last_idx``, inclusive.
        """
        positions = np.minimum(
            first_idx[:, None] + np.arange(self._shingles.shape[1]), last_idx[:, None]
        )
        windows = np.sort(text_shingles[positions])
        weights = self._weights[passage_idx]
        is_shared = (
            self._shingles[passage_idx][:, :, None] == windows[:, None, :]
        ).any(axis=2) & (weights > 0)
        shared_weight = (weights * is_shared).sum(axis=1)
        n_window_only = (
            1 + np.count_nonzero(np.diff(windows), axis=1) - is_shared.sum(axis=1)
        )
        return 2 * shared_weight / (weights.sum(axis=1) + shared_weight + n_window_only)


class _ProbeGroup(NamedTuple):
    """A Hamming index of equal-length probes, with each probe's passage size, passage index and word offset."""

    index: HammingIndex
    sizes: np.ndarray
    passages: np.ndarray
    first_words: np.ndarray

    def windows(
        self,
        starts: np.ndarray,
        probe_length: int,
        fingerprints: np.ndarray,
        words: Ragged,
    ) -> Iterator[_Candidates]:
        """Yield passage-sized windows around fingerprints that match a probe, clipped to document boundaries."""
        query_idx, probe_idx, distances = self.index.search(fingerprints)
        hits = starts[query_idx]
        sizes = self.sizes[probe_idx]
        rows = np.searchsorted(words.offsets, hits, "right") - 1
        text_starts = words.offsets[rows]
        text_ends = words.offsets[rows + 1]
        aligned = hits - self.first_words[probe_idx]
        starts = np.maximum(aligned, text_starts)
        ends = np.minimum(aligned + sizes, text_ends)
        in_bounds = hits + probe_length <= text_ends
        for size in np.unique(sizes).tolist():
            valid_idx = np.flatnonzero((sizes == size) & in_bounds)
            for offset in range(0, len(valid_idx), _VERIFY_BATCH_SIZE):
                batch = valid_idx[offset : offset + _VERIFY_BATCH_SIZE]
                yield size, rows[batch], starts[batch], ends[batch], self.passages[
                    probe_idx[batch]
                ], distances[batch]


def _index_probes_by_length(
    groups_by_size: dict[int, _PassageGroup], config: LeakSearchConfig
) -> dict[int, _ProbeGroup]:
    probes_by_length = defaultdict(list)
    for size, passages in groups_by_size.items():
        for probe, fingerprints in zip(
            config.probes(size), passages.fingerprints.T, strict=True
        ):
            columns = np.broadcast_arrays(
                fingerprints, size, np.arange(len(fingerprints)), probe.start
            )
            probes_by_length[len(probe)].append(np.stack(columns))
    tables = {length: np.hstack(parts) for length, parts in probes_by_length.items()}
    return {
        length: _ProbeGroup(
            HammingIndex(fingerprints.view(np.uint64), config.radius), *metadata
        )
        for length, (fingerprints, *metadata) in tables.items()
    }


def _find_matching_windows(
    texts: DataFrame,
    shard: DataFrame,
    shard_counts: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    passages = shard.toArrow().combine_chunks()
    shingle_counts = shard_counts.toArrow().sort_by("shingle")

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = passages["n_words"].to_numpy()
        groups_by_size = {
            size: _PassageGroup(
                passages.filter(sizes == size),
                shingle_counts,
                size - config.shingle_words + 1,
            )
            for size in np.unique(sizes).tolist()
        }
        probes = _index_probes_by_length(groups_by_size, config)
        for chunk in rechunk_batches(batches):
            words = tokenize_alphanumeric(chunk["text"])
            shingles = rolling_shingle_hashes(words.values, config.shingle_words)
            matches = []
            for (
                size,
                rows,
                starts,
                ends,
                passage_idx,
                distances,
            ) in _find_candidate_windows(words, probes):
                similarities = groups_by_size[size].similarities(
                    passage_idx, starts, ends - config.shingle_words, shingles
                )
                windows = {
                    "doc_id": chunk["doc_id"].take(rows),
                    "item_id": groups_by_size[size].item_ids.take(passage_idx),
                    "first_word": starts - words.offsets[rows],
                    "n_words": ends - starts,
                    "distance": distances.astype(np.int32),
                    "similarity": similarities,
                }
                matches.append(
                    pa.record_batch(windows).filter(
                        similarities >= config.min_similarity
                    )
                )
            if matches:
                yield pa.concat_batches(matches)

    schema = f"doc_id long, {_item_id_field(shard)}, first_word long, n_words long, distance int, similarity double"
    return texts.mapInArrow(match_batches, schema)


def _find_candidate_windows(
    texts: Ragged, probes: dict[int, _ProbeGroup]
) -> Iterator[_Candidates]:
    words = texts.values
    max_length = max(probes, default=1)
    padded = np.concatenate([words, np.zeros(max_length - 1, np.uint64)])
    for span_start in range(0, len(words), _SPAN_WORDS):
        candidates_by_size = defaultdict(list)
        for tile_start in range(
            span_start, min(span_start + _SPAN_WORDS, len(words)), _TILE_WORDS
        ):
            for size, fingerprints in iter_window_fingerprints(
                padded[tile_start : tile_start + _TILE_WORDS + max_length - 1],
                max_length,
            ):
                if size in probes and tile_start + size <= len(words):
                    candidate_idx = probes[size].index.screen(
                        fingerprints[: len(words) - tile_start - size + 1]
                    )
                    candidates_by_size[size].append(
                        (tile_start + candidate_idx, fingerprints[candidate_idx])
                    )
        for size, tiles in candidates_by_size.items():
            starts, fingerprints = map(np.concatenate, zip(*tiles, strict=True))
            yield from probes[size].windows(starts, size, fingerprints, texts)
