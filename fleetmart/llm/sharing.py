"""Distributed counting of hashes shared by more than one owner.

Nearly all hashes are unique, so row overhead would dominate a shuffle with one row per hash. They
are shuffled as packed arrays instead, into a number of buckets that scales with the data. A hash
repeated within a chunk is pre-aggregated map-side and sent once, so hot keys cannot skew a bucket.
An owner's hashes are spread across buckets, so its partial counts are also shuffled packed.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.llm.batches import array_from_bytes, release_memory, run_start_mask
from fleetmart.sizes import shuffle_partitions

HASHES_PER_BUCKET = 500_000

_BUCKETS_PER_TASK = 4
_BUCKETS_PER_REDUCER = 16
_COUNT_BLOCK_SCHEMA = "tally long, owners binary, counts binary"
_MULTIPLE_OWNERS = np.iinfo(np.int64).min

# Per chunk: owner ids, each owner's distinct hashes concatenated, and the hash count per owner.
OwnerHashes = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_shared_hashes(
    df: DataFrame,
    extract_hashes: Callable[[pa.RecordBatch], Iterable[OwnerHashes]],
    estimated_hashes: float,
) -> DataFrame:
    """Return each ``owner`` with ``shared``, the number of its hashes that other owners also have.

    Owners with no shared hashes are omitted. ``estimated_hashes`` is the approximate total, used to
    size the buckets. An owner never matches itself, but one that appears several times in the input
    may have its shared hashes counted once per occurrence.
    """
    min_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    num_buckets = max(min_buckets, math.ceil(estimated_hashes / HASHES_PER_BUCKET))
    num_reducers = math.ceil(num_buckets / _BUCKETS_PER_REDUCER)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in extract_hashes(batch):
                yield _pack_hash_blocks(*chunk, num_buckets)
        release_memory()

    return (
        df.mapInArrow(
            pack_batches, "bucket long, hashes binary, owners binary, credited binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _count_shared_in_bucket(parcels, num_reducers),
            _COUNT_BLOCK_SCHEMA,
        )
        .groupBy("tally")
        .applyInArrow(_sum_counts_by_owner, "owner long, shared long")
    )


class _Partitioner:
    """Partitions 64-bit values by key into one packed binary block per partition."""

    def __init__(self, keys: np.ndarray, num_partitions: int):
        partition_ids = (keys % num_partitions).astype(
            np.min_scalar_type(num_partitions)
        )
        self._order = np.argsort(partition_ids, kind="stable")
        self._targets = partition_ids[self._order]
        self.used = self._targets[run_start_mask(self._targets)]

    def parcels(self, values: np.ndarray, partition_ids: np.ndarray) -> pa.Array:
        bounds = np.append(np.searchsorted(self._targets, partition_ids), len(values))
        return array_from_bytes(
            values[self._order], bounds * values.itemsize, pa.binary()
        )


def _unpack_blocks(parcels: pa.Table, *columns: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(parcels[column].to_pylist()), np.int64)
        for column in columns
    ]


def _pack_hash_blocks(
    owners: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack one block per bucket: hashes, their owners, and owners of hashes shared in the chunk."""
    is_first_occurrence = np.repeat(~pd.Index(owners).duplicated(), sizes)
    owners = np.repeat(owners, sizes)[is_first_occurrence]
    codes, unique_hashes = pd.factorize(hashes.view(np.int64)[is_first_occurrence])
    is_shared = (np.bincount(codes) > 1)[codes]
    hash_owners = np.empty(len(unique_hashes), np.int64)
    hash_owners[codes] = np.where(is_shared, _MULTIPLE_OWNERS, owners)
    matched_owners = owners[is_shared]

    by_hash = _Partitioner(unique_hashes, num_buckets)
    by_owner = _Partitioner(matched_owners, num_buckets)
    bucket_ids = np.union1d(by_hash.used, by_owner.used)
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int64),
            "hashes": by_hash.parcels(unique_hashes, bucket_ids),
            "owners": by_hash.parcels(hash_owners, bucket_ids),
            "credited": by_owner.parcels(matched_owners, bucket_ids),
        }
    )


def _count_shared_in_bucket(parcels: pa.Table, num_reducers: int) -> pa.Table:
    """Count a bucket's shared hashes by owner and pack the counts into one block per reducer."""
    hashes, owners, map_side_owners = _unpack_blocks(
        parcels, "hashes", "owners", "credited"
    )
    codes, unique_hashes = pd.factorize(hashes)
    reference_owner = np.empty(len(unique_hashes), np.int64)
    reference_owner[codes] = owners
    is_shared = np.zeros(len(unique_hashes), bool)
    is_shared[codes[owners != reference_owner[codes]]] = True
    matched_owners = owners[is_shared[codes] & (owners != _MULTIPLE_OWNERS)]
    matched_owners, counts = np.unique(
        np.concatenate([matched_owners, map_side_owners]), return_counts=True
    )
    by_owner = _Partitioner(matched_owners, num_reducers)
    return pa.table(
        {
            "tally": by_owner.used.astype(np.int64),
            "owners": by_owner.parcels(matched_owners, by_owner.used),
            "counts": by_owner.parcels(counts, by_owner.used),
        }
    )


def _sum_counts_by_owner(parcels: pa.Table) -> pa.Table:
    owners, counts = _unpack_blocks(parcels, "owners", "counts")
    codes, unique_owners = pd.factorize(owners)
    return pa.table(
        {"owner": unique_owners, "shared": np.bincount(codes, counts).astype(np.int64)}
    )
