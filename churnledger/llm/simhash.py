"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from churnledger.llm.ragged import concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_BLOCK_FLAGS = (1 << np.arange(_BLOCKS)).astype(np.uint8)


def fingerprint(word_hashes: np.ndarray) -> np.uint64:
    """Compute the 64-bit SimHash: a bit is set if it is set in at least half of the word hashes."""
    bit_counts = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts >= len(word_hashes)).view(np.uint64)[0]


def iter_window_fingerprints(
    word_hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size up to ``max_size`` with the ``fingerprint`` of the window at every position.

    No window starts in the last ``max_size - 1`` words. The yielded array is reused between iterations.

    Each window has 64 counters, each storing ``set_bits - ceil(size / 2)``. They are bit-sliced: plane ``k``
    holds bit ``k`` of all 64, so a few vectorized operations extend every window by one word. The
    inverted sign plane is the fingerprint. A plane is added whenever the counters could overflow.
    """
    n_windows = len(word_hashes) - max_size + 1
    planes = []
    fingerprints, carry, next_carry = np.full(
        (3, n_windows), np.iinfo(np.uint64).max, np.uint64
    )
    for size in range(1, max_size + 1):
        if len(planes) < (size // 2).bit_length():
            planes.append(~fingerprints)
        new_hashes = word_hashes[size - 1 : size - 1 + n_windows]
        if size % 2:
            np.invert(new_hashes, out=carry)
            for plane in planes:
                plane ^= carry
                carry &= plane
        else:
            carry[:] = new_hashes
            for plane in planes:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
                carry, next_carry = next_carry, carry
        fingerprints ^= carry
        yield size, fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one block. Each
    fingerprint is indexed under every block value within that distance, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES, dtype=np.uint16))
            <= radius // _BLOCKS
        )
        bucket_keys = (fingerprints.view(np.uint16)[:, None] ^ flip_masks).ravel()
        fingerprint_ids, blocks = np.divmod(
            np.arange(len(bucket_keys)) // len(flip_masks), _BLOCKS
        )
        self._owners = fingerprint_ids[np.argsort(bucket_keys)].astype(np.int32)
        self._firsts = np.cumsum(
            np.bincount(bucket_keys + 1, minlength=_BLOCK_VALUES + 1), dtype=np.int32
        )
        self._occupied = np.zeros(_BLOCK_VALUES, np.uint8)
        np.bitwise_or.at(self._occupied, bucket_keys, _BLOCK_FLAGS[blocks])

    def screen(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of the queries that hit a non-empty bucket. No other query can match."""
        return (self._occupied_blocks(queries) != 0).nonzero()[0]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, fingerprint indices and Hamming distances of all pairs within the radius."""
        hits = np.flatnonzero(self._occupied_blocks(queries).view(np.uint8) != 0)
        bucket_keys = queries.view(np.uint16)[hits].astype(np.intp)
        starts = self._firsts[bucket_keys]
        counts = self._firsts[bucket_keys + 1] - starts
        query_ids = np.repeat(hits // _BLOCKS, counts)
        candidate_ids = self._owners[concat_ranges(starts, counts)]
        distances = np.bitwise_count(
            queries[query_ids] ^ self._fingerprints.take(candidate_ids)
        )
        matches = np.flatnonzero(distances <= self._radius)
        matches = matches[
            np.unique(
                query_ids[matches] * len(self._fingerprints) + candidate_ids[matches],
                return_index=True,
            )[1]
        ]
        return query_ids[matches], candidate_ids[matches], distances[matches]

    def _occupied_blocks(self, queries: np.ndarray) -> np.ndarray:
        """Return four flag bytes per query, each non-zero if that block's bucket is non-empty."""
        flags = self._occupied.take(queries.view(np.uint16), mode="wrap").view(
            np.uint32
        )
        flags &= _BLOCK_FLAGS.view(np.uint32)[0]
        return flags
