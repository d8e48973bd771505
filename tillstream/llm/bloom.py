"""A bounded-size Bloom filter that is built with Spark and queried on executors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB cap. Beyond a few million keys the false positive rate rises, but there are never false negatives.
_MAX_CELLS = 1 << 22
_MIN_CELLS = 1 << 16
# Offsets of six-bit fields in the key. Each field selects one bit to set in the key's cell.
_HASH_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. Each key maps to one cell, so a lookup costs one memory access."""

    cells: np.ndarray

    @classmethod
    def empty(cls) -> "BloomFilter":
        """Create an empty filter."""
        return cls(np.zeros(1, np.int64))

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of keys."""
        num_cells = min(max(1 << keys.count().bit_length(), _MIN_CELLS), _MAX_CELLS)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _HASH_SHIFTS
            )
        )
        by_cell = keys.toDF("key").groupBy(
            F.col("key").bitwiseAND(num_cells - 1).alias("cell")
        )
        cell_masks = by_cell.agg(F.bit_or(bitmask).alias("bits")).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for ``keys``. False positives are possible; false negatives are not."""
        cells = self.cells[keys & len(self.cells) - 1]
        candidates = np.flatnonzero(cells)
        for shift in _HASH_SHIFTS:
            candidates = candidates[
                cells[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
            ]
        might_contain = np.zeros(len(keys), bool)
        might_contain[candidates] = True
        return might_contain
