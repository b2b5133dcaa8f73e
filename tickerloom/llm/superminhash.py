"""SuperMinHash set signatures (Ertl, 2017) and LSH banding.

Standard MinHash draws an independent value per element and slot. In SuperMinHash, each element has
its own permutation of the slots, and generates a candidate value between `j` and `j + 1` for the
slot at step `j`. The probability that two sets match in a slot is still their Jaccard similarity,
but no element can supply the minimum for many slots by chance, which lowers the variance. A set can
stop early once all its slots are filled, since later steps only produce larger values. Large sets
need a single step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from tickerloom.llm.batches import mix64

# Slot indices are stored in one byte.
NUM_SLOTS = 256

_EMPTY_SLOT = np.iinfo(np.uint64).max
_STEP_SEEDS = mix64(np.arange(1, NUM_SLOTS + 1, dtype=np.uint64))
_SHUFFLED_SLOTS = np.argsort(_STEP_SEEDS).astype(np.uint8)


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of `NUM_SLOTS` values per set of 64-bit hashes. Empty sets fill no slots."""
    sizes = np.array([len(elements) for elements in sets], np.int64)
    signatures = np.full((len(sets), NUM_SLOTS), _EMPTY_SLOT, np.uint64)
    elements, active_rows = np.concatenate([_STEP_SEEDS[:0], *sets]), np.flatnonzero(
        sizes
    )
    for step in range(NUM_SLOTS):
        if not len(active_rows):
            break
        slots, values = offers(elements, step)
        row_offsets = np.repeat(active_rows * NUM_SLOTS, sizes[active_rows])
        np.minimum.at(signatures.reshape(-1), row_offsets + slots, values)
        has_empty_slots = signatures[active_rows].max(1) == _EMPTY_SLOT
        elements = elements[np.repeat(has_empty_slots, sizes[active_rows])]
        active_rows = active_rows[has_empty_slots]
    return signatures


def offers(elements: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's slot and candidate value at `step`. The value's high byte is the step.

    The slot permutation is a small cipher keyed on four bytes of the element, so no state is needed
    between steps.
    """
    slots = np.uint8(step)
    for shift in (0, 8, 16, 24):
        slots = _SHUFFLED_SLOTS[slots] ^ (elements >> shift).astype(np.uint8)
    return slots, np.uint64(step << 56) | mix64(elements ^ _STEP_SEEDS[step]) >> 8


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters for finding pairs with a Jaccard similarity of at least `percent`.

    For a pair exactly at the threshold, the probabilities of sharing no band and of having too few
    matching slots are each at most `max_miss`. More similar pairs have a far lower false negative
    rate.
    """

    percent: int
    max_miss: float = 1e-8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self._miss_chance(1) > self.max_miss:
            raise ValueError(
                "No bands find pairs of that percentage with so few misses"
            )

    @cached_property
    def slots_per_band(self) -> int:
        """The largest band size that satisfies `max_miss`, which minimizes false positives."""
        return max(
            n for n in range(1, NUM_SLOTS + 1) if self._miss_chance(n) <= self.max_miss
        )

    @cached_property
    def min_equal_slots(self) -> int:
        p_match = self.percent / 100
        pmf = (
            math.comb(NUM_SLOTS, n) * p_match**n * (1 - p_match) ** (NUM_SLOTS - n)
            for n in range(NUM_SLOTS)
        )
        return sum(
            cumulative_prob <= self.max_miss for cumulative_prob in accumulate(pmf)
        )

    def band_keys(self, table: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit key per band of each signature, salted to differ across bands."""
        num_bands = NUM_SLOTS // self.slots_per_band
        salted = mix64(table ^ _STEP_SEEDS)[:, : num_bands * self.slots_per_band]
        return (
            salted.reshape(len(table), num_bands, self.slots_per_band)
            .sum(2)
            .view(np.int64)
        )

    def _miss_chance(self, slots_per_band: int) -> float:
        return (1 - (self.percent / 100) ** slots_per_band) ** (
            NUM_SLOTS // slots_per_band
        )
