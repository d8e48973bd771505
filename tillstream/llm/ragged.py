"""Ragged arrays: variable-length lists in one flat array, for vectorising numpy operations across documents."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, prefix_sums(sizes, np.int64))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Ragged":
        """Build ranges of consecutive integers with the given starts and sizes."""
        offsets = prefix_sums(sizes, np.int64)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Convert from a numeric Arrow list array, which must not contain nulls."""
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def spread(self, per_list: np.ndarray) -> np.ndarray:
        """Broadcast one scalar per list to every position in that list."""
        return np.repeat(per_list, self.sizes())

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its list."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its list, inclusive."""
        return self.spread(self.offsets[1:]) - np.arange(len(self.values))

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Integers wrap around on 64-bit overflow."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = np.flatnonzero(self.sizes())
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, list_indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices."""
        starts = self.offsets[list_indices]
        value_indices = Ragged.ranges(starts, self.offsets[list_indices + 1] - starts)
        return value_indices.with_values(self.values[value_indices.values])

    def sorted(self) -> "Ragged":
        """Return a copy with each list sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def run_heads(self) -> np.ndarray:
        """Return a mask of the values that start a list or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = self.sorted()
        return sorted_lists.where(sorted_lists.run_heads())


def prefix_sums(values: np.ndarray, dtype: type) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    single_list = Ragged(values, np.array([0, len(values)]))
    return np.append(np.flatnonzero(single_list.run_heads()), len(values))
