"""Generate LSH join keys that always match similar sets and rarely match dissimilar ones.

This is the covering family of Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
Each element is hashed to a partition and a vector of `bits` bits. If two sets differ in fewer than
partitions x bits elements, some partition holds fewer than `bits` of the differences, so a non-zero
mask exists that is orthogonal to all their vectors. The elements of that partition that are *not*
orthogonal to the mask are then the same in both sets, and the sum of their hashes is a shared key.

A Walsh-Hadamard transform computes the sums for all masks at once (Pham and Pagh, 2016).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rosterlab.llm.arrays import ODD_MULTIPLIER, mix_hash

_MAX_BITS = 14
_KEYS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Cover:
    """Covering LSH for a Jaccard threshold of `percent`.

    Increasing `bits` generates more keys, each of them more selective.
    """

    percent: int
    bits: int

    @classmethod
    def for_crowd(cls, percent: int, n_sets: int) -> "Cover":
        """Create a cover whose key count scales with the square root of `n_sets`."""
        return cls(percent, min(math.ceil(math.log2(n_sets) / 2) + 1, _MAX_BITS))

    @property
    def keys_per_difference(self) -> int:
        """Approximate number of keys generated per element in which a similar set may differ."""
        return 2 * 2**self.bits // self.bits

    def keys(self, elements: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        """Yield batches of negative keys for a set of 64-bit hashes.

        Each batch comes with a flag for whether it belongs to the set's own size band. Two similar
        sets always share a key in the smaller set's band.
        """
        own_band = self._n_parts(len(elements))
        n_parts = self._n_parts(-(-len(elements) * self.percent // 100))
        while n_parts <= own_band:
            for keys in self._sums(elements.view(np.uint64), n_parts):
                yield (keys | np.uint64(1 << 63)).view(np.int64), n_parts == own_band
            n_parts = _next_band(n_parts)

    def _n_parts(self, smaller_size: int) -> int:
        n_parts = 1
        max_differences = smaller_size * (100 - self.percent) // self.percent
        while n_parts * self.bits <= max_differences:
            n_parts = _next_band(n_parts)
        return n_parts

    def _sums(self, elements: np.ndarray, n_parts: int) -> Iterator[np.ndarray]:
        n_buckets = n_parts << self.bits
        # A bucket index holds the element's partition in its high bits and vector in its low bits.
        buckets = (mix_hash(elements + ODD_MULTIPLIER) % np.uint64(n_buckets)).view(
            np.int64
        )
        for start in range(0, n_buckets, _KEYS_PER_BATCH):
            sums = np.zeros(min(_KEYS_PER_BATCH, n_buckets - start), np.uint64)
            in_batch = (buckets >= start) & (buckets < start + len(sums))
            np.add.at(sums, buckets[in_batch] - start, elements[in_batch])
            for bit in range(self.bits):
                low, high = sums.reshape(-1, 2, 1 << bit).swapaxes(0, 1)
                low[...], high[...] = low + high, low - high
            salts = mix_hash(
                np.arange(start, start + len(sums), dtype=np.uint64) * ODD_MULTIPLIER
                + n_parts
            )
            salts, signed_sums = (
                array.reshape(-1, 1 << self.bits) for array in (salts, sums)
            )
            yield mix_hash(
                signed_sums[:, :1] - signed_sums[:, 1:] + salts[:, 1:]
            ).ravel()


def _next_band(n_parts: int) -> int:
    return n_parts + 1 + n_parts // 6
