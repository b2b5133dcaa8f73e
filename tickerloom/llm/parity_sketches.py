"""Word shingle sets and parity sketches that bound the symmetric difference of two sets.

Each shingle is XORed into a sketch, so shingles shared by two sets cancel out. Every position where
two sketches differ implies a shingle that is in only one set. The sketch distance is therefore a
lower bound on the symmetric difference, and filtering on it produces no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tickerloom.llm.batches import find_run_boundaries
from tickerloom.llm.shingles import shingle_sets

# The low bits of a block key store its band.
BAND_MASK = 63

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4

# Ratio of non-empty blocks to blocks that may differ. The surplus lets the join skip hot keys.
_BLOCK_COUNT_FACTOR = 1.3


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a shingle size, `words`, and a minimum Jaccard similarity, `percent`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    has one shingle, and a text without words has none. Shingles are compared by 64-bit hashes.

    Band `b` compares sets of 2 ** (b - 1) to 2 ** b - 1 shingles with sets of equal or smaller
    size. All sketches in a band have the same shape.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage is 50 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        return shingle_sets(texts, self.words)

    def allows(self, difference, total_size):
        """Return whether two sets with this symmetric difference and total size meet the threshold.

        Accepts scalars, arrays and Spark columns.
        """
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the band for this set size, plus the next band if it could contain a match."""
        return range(
            max(size.bit_length(), 1), self._largest_partner(size).bit_length() + 1
        )

    def max_difference(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference of a set of this size and a match in the band."""
        max_match_size = min(self._largest_partner(size), (1 << band) - 1)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a join key for each non-empty block of the wide sketch.

        Each shingle is XORed into one block. A matching set differs in at most `max_difference`
        blocks, so by the pigeonhole principle it shares one of any `max_difference + 1` keys. Sets
        with fewer non-empty blocks than that may agree only on empty blocks, so they get an extra
        key that represents an empty block.
        """
        block_ids = (shingles >> 32) * self._block_counts[band] >> 32
        parities = np.bitwise_xor.reduceat(
            shingles * _HASH_MULTIPLIER, find_run_boundaries(block_ids)[:-1]
        )
        if len(parities) <= self.max_difference(len(shingles), band):
            parities = np.append(parities, np.uint64(0))
        return parities.view(np.int64) & ~BAND_MASK | band

    def _largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    @cached_property
    def _block_counts(self) -> list[int]:
        """Block count per band, sized so its largest sets reach the target of non-empty blocks."""
        counts = []
        for band in range(32):
            target_non_empty = _BLOCK_COUNT_FACTOR * self.max_difference(
                1 << band, band
            )
            count = math.ceil(target_non_empty) + 16
            while -count * math.expm1(-(1 << band) / count) < target_non_empty:
                count += count // 32 + 1
            counts.append(count)
        return counts


def bit_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Build the compact sketch as 64-bit words, flipping one bit per shingle."""
    width = max(_BITS_PER_SHINGLE << band, 64)
    flip_counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(flip_counts & 1).view(np.int64)
