"""Split a batch of texts into words and word n-grams, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetmart.llm.batches import (
    as_numpy,
    sizes_to_offsets,
    array_from_bytes,
    concat_ranges,
    run_start_mask,
    utf8_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """All ``WORD_PATTERN`` matches in text order, dictionary-encoded per batch."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    byte_starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", "\n"))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        segments = array_from_bytes(data, np.append(boundaries, len(data)), pa.string())
        words = segments.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
        counts = np.diff(np.searchsorted(boundaries, offsets)) // 2
        rows = np.repeat(np.arange(len(texts)), counts)
        starts = boundaries[::2] - offsets[rows]
        return cls(words.dictionary, as_numpy(words.indices), rows, starts, counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[sizes_to_offsets(self.counts)])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and first word index of every n-gram of ``width`` words.

        A text with fewer words, but at least one, yields a single window of all its words.
        """
        positions = np.arange(len(self.codes)) + self.rows * width
        padded = np.zeros(len(self.codes) + (len(self.counts) + 1) * width, np.uint64)
        padded[positions] = hash_strings(self.vocabulary)[self.codes]
        rolling_hashes = padded[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[shift : shift - width]
        window_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        window_starts = concat_ranges(sizes_to_offsets(self.counts)[:-1], window_counts)
        return mix64(rolling_hashes[positions[window_starts]]), window_starts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ASCII-lowercased text's sorted distinct shingle hashes and their count."""
    words = Words.of(pc.ascii_lower(texts))
    hashes, window_starts = words.windows(width)
    rows = words.rows[window_starts]
    for text_hashes in np.split(hashes, np.flatnonzero(run_start_mask(rows))):
        text_hashes.sort()
    is_distinct = run_start_mask(rows, hashes)
    return hashes[is_distinct], np.bincount(rows[is_distinct], minlength=len(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = as_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
