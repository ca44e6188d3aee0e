"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share a signature.

Sets are grouped into size bands, within which a Jaccard threshold implies a Hamming distance of at most k. The feature
domain is hashed into more than k / 2 partitions, so two similar sets differ by at most one feature in some partition.
Each partition is hashed further into parts, and every leave-one-out subset of parts yields a signature: the hash of the
set's features in that subset. If two sets differ by one feature, they match on the subset that excludes its part.
"""

from dataclasses import dataclass

import numpy as np

from barkeep.llm.arrays import Ragged, lengths_to_offsets, ranges, splitmix64

_MAX_SET_SIZE = 1 << 32
_SPARE_PARTITIONS = 4


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of `percent` / 100.

    Uses `surplus` times the minimum number of partitions. Similar sets then share many signatures rather than one,
    so each set can drop its most frequent ones: those of empty subsets and of subsets containing only boilerplate.
    """

    percent: int = 80
    parts: int = 3
    surplus: float = 1.25

    def __post_init__(self):
        if not 1 <= self.percent <= 100 or self.parts < 2 or self.surplus < 1:
            raise ValueError(
                "PartEnum needs a percentage from 1 to 100, two or more parts and a surplus of 1 or more."
            )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign sets to size bands and return parallel arrays of (set index, band). Empty sets are skipped.

        A pair is compared in the band of its smaller set, so each set is assigned to its own band, and also to the
        band below if that could contain a match.
        """
        upper_bounds = self._band_tops()
        own_band = np.searchsorted(upper_bounds, sizes)
        min_band = np.searchsorted(upper_bounds, -(-sizes * self.percent // 100))
        own_idx = np.flatnonzero(sizes)
        lower_idx = np.flatnonzero(min_band < own_band)
        return np.concatenate([own_idx, lower_idx]), np.concatenate(
            [own_band[own_idx], min_band[lower_idx]]
        )

    def least_shared(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set shares with any match, for each given size and band."""
        upper_bounds = self._band_tops()[bands]
        distance = self._distance(
            sizes,
            np.where(sizes > upper_bounds, upper_bounds, sizes * 100 // self.percent),
        )
        n_partitions = self._partitions(bands)
        # The first difference in a partition changes all but one of its signatures; the second can change the last.
        return np.maximum(
            self.parts * n_partitions - (self.parts - 1) * distance,
            2 * n_partitions - distance,
        )

    def signatures(self, sets: Ragged, bands: np.ndarray) -> Ragged:
        """Compute the 64-bit signatures of each set of hashed features, using its corresponding entry in `bands`."""
        n_parts = self.parts * self._partitions(bands)
        offsets = lengths_to_offsets(n_parts)
        shift = np.uint64(32)
        part_idx = (sets.values >> shift) * np.repeat(
            n_parts.view(np.uint64), sets.lengths
        ) >> shift
        part_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(
            part_sums,
            part_idx.view(np.int64) + np.repeat(offsets[:-1], sets.lengths),
            sets.values,
        )

        partition_sums = sum(part_sums[i :: self.parts] for i in range(self.parts))
        subset_sums = np.repeat(partition_sums, self.parts) - part_sums
        subset_ids = ranges(bands << 40, n_parts).view(np.uint64)
        return Ragged(splitmix64(subset_sums + subset_ids), offsets)

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. A band spans the square of a similar pair's maximum size ratio."""
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    (upper_bounds[-1] + 1) * 100**2 // self.percent**2,
                    upper_bounds[-1] * 5 // 4,
                )
            )
        return np.array(upper_bounds)

    def _partitions(self, bands: np.ndarray) -> np.ndarray:
        upper_bounds = self._band_tops()[bands]
        distance = self._distance(upper_bounds, upper_bounds * 100 // self.percent)
        return (
            np.ceil(self.surplus * (distance + 1) / 2).astype(np.int64)
            + _SPARE_PARTITIONS
        )

    def _distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of the given sizes."""
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)
