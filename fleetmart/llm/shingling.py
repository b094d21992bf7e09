"""Shingle sets, fingerprints, signatures and sketches for the Jaccard join, computed per chunk."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fleetmart.llm.batches import as_numpy, iter_text_chunks, to_long_list_array
from fleetmart.llm.partenum import PartEnum
from fleetmart.llm.sharing import OwnerHashes
from fleetmart.llm.words import shingle_sets

SKETCH_WORDS = 16

_SETS_PER_CHUNK = 512


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of ``width``-word shingles and computes their signatures."""

    width: int
    scheme: PartEnum

    def identities(self, texts: pa.Array) -> dict:
        """Return each set's ``n_shingles`` and 128-bit hash (``fingerprint`` and ``checksum``)."""
        shingles, sizes = shingle_sets(texts, self.width)
        fingerprints, checksums = _digests(shingles, sizes)
        return {"n_shingles": sizes, "fingerprint": fingerprints, "checksum": checksums}

    def contents(self, texts: pa.Array) -> dict:
        """Return each set's ``size``, ``shingles``, ``signatures`` and parity ``sketch``."""
        shingles, sizes = shingle_sets(texts, self.width)
        return {
            "size": sizes,
            "shingles": to_long_list_array(shingles, sizes),
            "signatures": to_long_list_array(*self.scheme.signatures(shingles, sizes)),
            "sketch": _parity_sketches(shingles, sizes),
        }

    def held_signatures(self, batch: pa.RecordBatch) -> Iterator[OwnerHashes]:
        """Yield each text's signatures, with its shingle set's fingerprint as the owner id."""
        for _, chunk in iter_text_chunks(batch["text"]):
            shingles, sizes = shingle_sets(chunk, self.width)
            yield _digests(shingles, sizes)[0], *self.scheme.signatures(shingles, sizes)


def held_shingles(sets: pa.RecordBatch) -> Iterator[OwnerHashes]:
    """Yield the stored ``shingles`` in chunks, with ``node`` as the owner id."""
    for start in range(0, len(sets), _SETS_PER_CHUNK):
        chunk = sets.slice(start, _SETS_PER_CHUNK)
        shingles = chunk["shingles"]
        yield as_numpy(chunk["node"]), as_numpy(shingles.flatten()), as_numpy(
            shingles.value_lengths()
        )


def _digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    digests = b"".join(
        map(xxhash.xxh3_128_digest, np.split(shingles, np.cumsum(sizes)[:-1]))
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a parity sketch for each set by flipping one bit per shingle.

    The Hamming distance between two sketches is at most the size of the sets' symmetric difference.
    """
    num_bits = 64 * SKETCH_WORDS
    bit_indices = (
        np.repeat(np.arange(len(sizes)) * num_bits, sizes)
        + shingles.view(np.int64) % num_bits
    )
    packed = np.packbits(np.bincount(bit_indices, minlength=len(sizes) * num_bits) % 2)
    return to_long_list_array(packed, np.full(len(sizes), SKETCH_WORDS))
