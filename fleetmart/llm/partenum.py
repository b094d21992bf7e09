"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Two sets that meet the threshold have a Hamming distance of at most ``k``, where ``k`` depends on
the size of the smaller set. Sizes are bucketed into bands, and a pair is matched in the band of
its smaller set. Each band *partitions* the feature domain into more than ``k / 2`` groups, so that
some group contains at most one difference, and splits every group into ``parts``. It then
*enumerates* each group's leave-one-out subsets of parts. One of these subsets excludes the
difference, so both sets produce the same signature for it.

Using more groups than strictly required lets a set skip its sparsest subsets, which tend to
collide between unrelated sets. All sets rank subsets the same way, by descending feature count,
and stop once ``k`` differences can no longer change every emitted signature. The top-ranked subset
on which two similar sets agree is then emitted by both, so there are no false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fleetmart.llm.batches import sizes_to_offsets
from fleetmart.llm.words import GOLDEN_RATIO_64, mix64

_BAND_RATIO = Fraction(3, 2)
_SPARE_GROUPS = 1.2
_FULLNESS_LEVELS = 16


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for one threshold. More ``parts`` give more signatures, each more selective."""

    threshold: Fraction
    parts: int = 3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.parts < 2:
            raise ValueError(
                "the threshold must lie in (0, 1], and a group needs two parts"
            )

    def signatures(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of concatenated sets of 64-bit hashes, and the count per set."""
        edges = self._band_edges(int(sizes.max(initial=1)))
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        size_band, lower_band = (
            np.searchsorted(edges, n, side="right") for n in (sizes, min_match_sizes)
        )
        values, set_ids = [], []
        for band, mask in (
            (size_band, sizes > 0),
            (lower_band, lower_band < size_band),
        ):
            signatures, local_set_ids = self._within_bands(
                features[np.repeat(mask, sizes)], sizes[mask], edges[band[mask]] - 1
            )
            values.append(signatures)
            set_ids.append(np.flatnonzero(mask)[local_set_ids])
        values = np.concatenate(values)
        set_ids = np.concatenate(set_ids)
        return values[np.argsort(set_ids, kind="stable")], np.bincount(
            set_ids, minlength=len(sizes)
        )

    def per_feature(self) -> float:
        """Estimate the number of signatures a set emits per feature."""
        return self.parts * float(1 / self.threshold - 1)

    def _band_edges(self, max_size: int) -> np.ndarray:
        """Return each band's minimum size. A set's matches are at most one band below its own."""
        edges = [1]
        while edges[-1] <= max_size:
            edges.append(math.ceil(edges[-1] * max(_BAND_RATIO, 1 / self.threshold)))
        return np.array(edges)

    def _most_differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return (
            smaller_sizes * self.threshold.denominator // self.threshold.numerator
            - smaller_sizes
        )

    def _within_bands(
        self, features: np.ndarray, sizes: np.ndarray, band_max_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their set indices, given the maximum size of each set's band."""
        num_groups = np.ceil(
            _SPARE_GROUPS * (self._most_differences(band_max_sizes) + 1) / 2
        ).astype(int)
        num_cells = num_groups * self.parts
        cell_offsets = sizes_to_offsets(num_cells)[:-1]
        high_bits = (features >> np.uint64(33)).view(np.int64)
        cell_ids = np.repeat(cell_offsets, sizes) + (
            high_bits * np.repeat(num_cells, sizes) >> 31
        )
        hash_sums = np.zeros(num_cells.sum(), np.uint64)
        np.add.at(hash_sums, cell_ids, features)
        subset_sizes = self._all_but_one(
            np.bincount(cell_ids, minlength=len(hash_sums))
        )

        cell_set_ids = np.repeat(np.arange(len(sizes)), num_cells)
        ranks = cell_set_ids * _FULLNESS_LEVELS - np.minimum(
            subset_sizes, _FULLNESS_LEVELS - 1
        )
        order = np.argsort(ranks, kind="stable")
        cumulative_diffs = sizes_to_offsets(
            self._takes_another_difference(ranks)[order]
        )[:-1]
        diff_limits = cumulative_diffs[cell_offsets] + self._most_differences(
            np.minimum(sizes, band_max_sizes)
        )
        selected = order[cumulative_diffs <= diff_limits[cell_set_ids]]

        set_ids = cell_set_ids[selected]
        subset_ids = (band_max_sizes[set_ids] << 32) + selected - cell_offsets[set_ids]
        return (
            mix64(
                self._all_but_one(hash_sums)[selected]
                + subset_ids.view(np.uint64) * GOLDEN_RATIO_64
            ),
            set_ids,
        )

    def _all_but_one(self, cell_values: np.ndarray) -> np.ndarray:
        """Return leave-one-out sums: for each part, the total of the other parts in its group."""
        totals = sum(cell_values[part :: self.parts] for part in range(self.parts))
        return np.repeat(totals, self.parts) - cell_values

    def _takes_another_difference(self, ranks: np.ndarray) -> np.ndarray:
        """Flag subsets that raise the number of differences needed to change every signature.

        One difference can change all but one of a group's subsets, so only the first and last by
        rank are flagged.
        """
        ranks = ranks.reshape(-1, self.parts)
        group_ids = np.arange(len(ranks))
        flags = np.zeros(ranks.shape, bool)
        flags[group_ids, ranks.argmin(axis=1)] = True
        flags[group_ids, -1 - ranks[:, ::-1].argmax(axis=1)] = True
        return flags.ravel()
