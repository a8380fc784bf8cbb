"""Ragged arrays: variable-length rows in one flat NumPy array, used by tasks to store tokenized texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def look_up(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_keys`` and the indices of their matching keys."""
    if not len(sorted_keys):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    key_indices = np.searchsorted(sorted_keys[:-1], values)
    match_indices = np.flatnonzero(sorted_keys[key_indices] == values)
    return match_indices, key_indices[match_indices]


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_runs(cls, values: np.ndarray, *keys: np.ndarray) -> "Ragged":
        """Group the values into one row per run of consecutive equal keys."""
        return cls(values, np.append(np.flatnonzero(is_run_start(*keys)), len(values)))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def select(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending flat indices, preserving their rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order and their counts within that row."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        is_first = is_run_start(sorted_values)
        is_first[self.starts[self.sizes > 0]] = True
        run_starts = np.flatnonzero(is_first)
        return self.holding(sorted_values).select(run_starts), np.diff(
            run_starts, append=len(sorted_values)
        )

    def distinct(self) -> "Ragged":
        return self.counted()[0]
