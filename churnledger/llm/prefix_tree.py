"""Task-local Jaccard similarity join, using a trie of ordered sets that is probed in batches.

Each set is represented by its size and its path: the ascending global ranks of the shingles it may
share with another set.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from churnledger.llm.ragged import Ragged, is_run_start

# Maximum total bitmap size, in bits, for one batch of probe sets.
_MAX_BITMAP_BITS = 1 << 27


@dataclass
class _Node:
    """A trie node with its incoming ``edge`` of ranks, and its subtree's minimum set size and maximum path length."""

    edge: np.ndarray
    least_size: int
    longest_path: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, prefix_length: int) -> None:
        child = _Node(
            self.edge[prefix_length:],
            self.least_size,
            self.longest_path,
            self.children,
            self.ending,
        )
        self.edge, self.children, self.ending = (
            self.edge[:prefix_length],
            {int(child.edge[0]): child},
            [],
        )


class _ProbeBitmaps:
    """Probe paths encoded as bitmaps, for counting their overlap with a trie edge."""

    def __init__(self, paths: Ragged, n_ranks: int):
        rows = paths.row_numbers()
        self._n_ranks = n_ranks
        self._ends = paths.offsets[1:]
        self._cells = rows * n_ranks + paths.values
        self._bitmaps = np.zeros((len(paths), n_ranks // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bitmaps, (rows, paths.values >> 6), _bit_mask(paths.values)
        )

    def overlap(self, active_probes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        if not len(ranks):
            return np.zeros(len(active_probes), np.int64)
        word_starts = np.flatnonzero(is_run_start(ranks >> 6))
        intersection = self._bitmaps[
            active_probes[:, None], ranks[word_starts] >> 6
        ] & np.bitwise_or.reduceat(_bit_mask(ranks), word_starts)
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def remaining(self, active_probes: np.ndarray, rank: int) -> np.ndarray:
        return self._ends[active_probes] - np.searchsorted(
            self._cells, active_probes * self._n_ranks + rank, "right"
        )


class PrefixTree:
    """A path-compressed trie over the ``indexed_rows`` of ``paths``."""

    def __init__(self, paths: Ragged, sizes: np.ndarray, indexed_rows: np.ndarray):
        self._paths, self._sizes = paths, sizes
        self._root = _Node(paths.values[:0], int(sizes.max()), 0)
        for row in indexed_rows.tolist():
            self._insert(row)

    def similar(
        self, probe_rows: np.ndarray, threshold: Fraction, owned_ranks: range
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed rows, each with the probe rows whose Jaccard similarity to it is at least ``threshold``.

        A pair is emitted only if its first common rank is in ``owned_ranks``, so exactly one tree reports it.
        """
        n_ranks = int(self._paths.values.max()) + 1
        batch_size = max(1, _MAX_BITMAP_BITS // n_ranks)
        for batch_start in range(0, len(probe_rows), batch_size):
            yield from self._walk(
                probe_rows[batch_start : batch_start + batch_size],
                n_ranks,
                threshold,
                owned_ranks,
            )

    def _insert(self, row: int) -> None:
        node = self._root
        path = self._paths[row]
        size = int(self._sizes[row])
        suffix = path
        while True:
            prefix_length = min(len(suffix), len(node.edge))
            mismatches = np.flatnonzero(
                suffix[:prefix_length] != node.edge[:prefix_length]
            )
            prefix_length = int(mismatches[0]) if len(mismatches) else prefix_length
            if prefix_length < len(node.edge):
                node.split(prefix_length)
            node.least_size, node.longest_path = min(node.least_size, size), max(
                node.longest_path, len(path)
            )
            suffix = suffix[prefix_length:]
            if not len(suffix):
                node.ending.append(row)
                return
            node = node.children.setdefault(
                int(suffix[0]), _Node(suffix, size, len(path))
            )

    def _walk(
        self,
        probe_rows: np.ndarray,
        n_ranks: int,
        threshold: Fraction,
        owned_ranks: range,
    ) -> Iterator[tuple[int, np.ndarray]]:
        probes = _ProbeBitmaps(self._paths.take(probe_rows), n_ranks)
        sizes = self._sizes[probe_rows]

        def meets_threshold(
            overlap: np.ndarray, active_probes: np.ndarray, other_size: int
        ) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (sizes[active_probes] + other_size - overlap) * threshold.numerator
            )

        all_probes = np.arange(len(probe_rows))
        stack = [
            (child, 0, all_probes, np.zeros_like(all_probes))
            for child in self._root.children.values()
        ]
        while stack:
            node, depth, active_probes, overlap = stack.pop()
            depth += len(node.edge)
            # Compute each edge's overlap once and reuse it for every set in the subtree.
            start, stop = np.searchsorted(
                node.edge, (owned_ranks.start, owned_ranks.stop)
            )
            is_owned = probes.overlap(active_probes, node.edge[:start]) == 0
            overlap = overlap + probes.overlap(active_probes, node.edge[start:stop])
            if stop < len(node.edge):
                is_owned &= overlap > 0
            active_probes = active_probes[is_owned]
            overlap = overlap[is_owned] + probes.overlap(
                active_probes, node.edge[stop:]
            )

            overlap_upper_bound = overlap + np.minimum(
                probes.remaining(active_probes, node.edge[-1]),
                node.longest_path - depth,
            )
            is_candidate = meets_threshold(
                overlap_upper_bound, active_probes, node.least_size
            )
            active_probes, overlap = active_probes[is_candidate], overlap[is_candidate]
            if len(active_probes):
                for row in node.ending:
                    yield row, probe_rows[
                        active_probes[
                            meets_threshold(overlap, active_probes, self._sizes[row])
                        ]
                    ]
                stack.extend(
                    (child, depth, active_probes, overlap)
                    for child in node.children.values()
                )


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)
