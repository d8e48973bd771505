"""SuperMinHash signatures (Ertl, "SuperMinHash: A New Minwise Hashing Algorithm", 2017) and LSH banding.

Standard MinHash assigns an element an independent value in each slot. Here each element has its own random permutation
of the slots, and its value in the j-th is j plus a random fraction. An element's ranks are therefore correlated, which
spreads the minima over more elements and reduces variance. It also allows early stopping: once every slot holds a
value below j, no later rank can change the signature.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillstream.llm.ragged import Ragged
from tillstream.llm.words import GOLDEN_RATIO_64, mix64

_FRACTION_BITS = 40
_CHOICE_BITS = 64 - _FRACTION_BITS
_UNSET = np.iinfo(np.int64).max


def draw_values_and_swaps(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's hash value at ``rank`` and its Fisher-Yates swap index in ``[rank, n_slots)``."""
    bits = mix64(elements + np.array([rank + 1]) * GOLDEN_RATIO_64)
    swap_bits = bits >> _FRACTION_BITS & (1 << _CHOICE_BITS) - 1
    return rank << _FRACTION_BITS | bits & (1 << _FRACTION_BITS) - 1, rank + (
        swap_bits * (n_slots - rank) >> _CHOICE_BITS
    )


def compute_signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` minima for each set of 64-bit elements, vectorised across sets at each rank."""
    signatures = np.full((len(sets), n_slots), _UNSET)
    elements, set_indices = sets.values, sets.owners()

    def update_signatures(slot_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Update the slot minima and return a mask of the elements whose sets still have an empty slot."""
        np.minimum.at(
            signatures.reshape(-1), set_indices * n_slots + slot_indices, values
        )
        return (signatures.max(axis=1) == _UNSET)[set_indices]

    # The first rank needs no permutation state, and it completes the signatures of all large sets.
    values, swap_indices = draw_values_and_swaps(elements, 0, n_slots)
    is_active = update_signatures(swap_indices, values)
    elements, set_indices = elements[is_active], set_indices[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    row_offsets = np.arange(len(elements)) * n_slots
    permutations[row_offsets + swap_indices[is_active]] = 0
    for rank in range(1, n_slots):
        if not len(elements):
            break
        values, swap_indices = draw_values_and_swaps(elements, rank, n_slots)
        is_active = update_signatures(permutations[row_offsets + swap_indices], values)
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        elements, set_indices, row_offsets = (
            elements[is_active],
            set_indices[is_active],
            row_offsets[is_active],
        )
    return signatures


@dataclass(frozen=True)
class Banding:
    """LSH scheme with ``bands`` bands of ``rows`` slots each. Sets that match on an entire band are candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, max_slots: int = 240
    ) -> "Banding":
        """Maximise rows per band within ``max_slots``, capping the false negative rate at ``threshold`` to ``miss_rate``."""

        def build_banding(rows: int) -> "Banding":
            collision_probability = min(threshold**rows, 1 - miss_rate)
            return cls(
                math.ceil(math.log(miss_rate) / math.log1p(-collision_probability)),
                rows,
            )

        best = build_banding(1)
        while (
            candidate := build_banding(best.rows + 1)
        ).bands * candidate.rows <= max_slots:
            best = candidate
        return best

    def buckets(self, sets: Ragged) -> Ragged:
        """Return one LSH bucket key per band for each set."""
        signatures = compute_signatures(sets, self.bands * self.rows)
        keys = (
            mix64(signatures + np.arange(signatures.shape[1]) * GOLDEN_RATIO_64)
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        return Ragged.of_sizes(keys, np.full(len(sets), self.bands))
