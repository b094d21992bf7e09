"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Vectors with similar directions rank a fixed set of pivots in a similar order. Each vector is
therefore represented by its ordered nearest pivots, and added to each pivot's posting list along
with that pivot's rank. A query reads the posting lists of its own nearest pivots, ranks the
candidates by Spearman's footrule distance, and computes exact scores only for the best.

The index is hash-partitioned by id into shards and the queries into blocks, both of bounded size,
so duplicate vectors are distributed evenly. Each task searches one shard for one query block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from fleetmart.llm.batches import as_numpy, concat_ranges
from fleetmart.llm.frames import bounded_sample, deterministic_uniform
from fleetmart.sizes import shuffle_partitions
from fleetmart.sources.scratch import stage

# Each shard is replicated per block and each block per shard, so equal sizes minimize the shuffle.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192

_VECTORS_PER_PRODUCT = 1024
_MIN_CANDIDATES_PER_NEIGHBOUR = 10
_NORM_TOLERANCE = 1e-5


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots``, and ``entries`` with ``id``, ``vector`` and ordered ``nearest`` pivots.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated, and shorter vectors are zero-padded. Other columns
    are ignored.
    """

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        num_pivots: int = 2048,
        prefix_length: int = 128,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PermutationIndex":
        """Sample up to ``num_pivots`` pivots and index rows by their ``prefix_length`` nearest."""
        if not 0 < prefix_length <= num_pivots < 2**15:
            raise ValueError("need 0 < prefix <= pivots < 32768")
        vectors = stage(_valid_vectors(df, id_column, vector_column))
        sample = bounded_sample(
            vectors, num_pivots, deterministic_uniform("id", "vector")
        ).toArrow()["vector"]
        pivots = np.unique(
            _l2_normalize(_to_matrix(sample, _max_dimension(sample))), axis=0
        )
        prefix_length = min(prefix_length, len(pivots))
        return cls(
            pivots, prefix_length, stage(_with_nearest(vectors, pivots, prefix_length))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_share: float = 0.1,
        exclude_self: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_vectors: int = SHARD_VECTORS,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return top-``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

        Each shard reranks ``rerank_share`` of its vectors (at least ten times ``k``), plus any
        ties. A share of 1 gives an exact search. Score ties are broken by the smaller id. A query
        returns fewer than ``k`` rows only if there are not enough vectors.
        """
        query_entries = stage(
            _with_nearest(
                _valid_vectors(queries, id_column, vector_column),
                self.pivots,
                self.prefix,
            )
        )
        bucket_counts = {
            "shard": max(1, math.ceil(self.entries.count() / shard_vectors)),
            "block": max(1, math.ceil(query_entries.count() / block_queries)),
        }
        num_partitions = min(
            4 * math.prod(bucket_counts.values()),
            shuffle_partitions(queries.sparkSession),
        )
        num_pivots = len(self.pivots)

        def bucket_and_replicate(df: DataFrame, bucket_key: str, replica_key: str):
            bucketed = df.withColumn(
                bucket_key, pmod(xxhash64("id", "vector"), bucket_counts[bucket_key])
            )
            replicated = bucketed.withColumn(
                replica_key,
                expr(f"explode(sequence(0L, {bucket_counts[replica_key] - 1}))"),
            )
            return replicated.repartition(num_partitions, *bucket_counts).groupBy(
                *bucket_counts
            )

        def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(
                shard, block, num_pivots, k, rerank_share, exclude_self
            )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            bucket_and_replicate(self.entries, "shard", "block")
            .cogroup(bucket_and_replicate(query_entries, "block", "shard"))
            .applyInArrow(search_group, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )

    def recall(self, queries: DataFrame, **search_kwargs) -> float:
        """Return the fraction of the exact nearest neighbours that ``search`` finds."""
        join_keys = ["query_id", "vec_id"]
        exact = self.search(queries, **{**search_kwargs, "rerank_share": 1.0}).select(
            join_keys
        )
        joined = exact.join(self.search(queries, **search_kwargs), join_keys, "left")
        return joined.agg(
            coalesce(avg(isnotnull("rank").cast("int")), lit(1.0))
        ).first()[0]


class _InvertedFiles:
    """A shard's posting lists: per pivot, the vectors indexed under it and their rank weights."""

    def __init__(self, nearest: np.ndarray, num_pivots: int):
        self._size, prefix_length = nearest.shape
        self._earliness = np.arange(prefix_length, 0, -1, dtype=np.int16)
        postings, positions = np.divmod(
            np.argsort(nearest.ravel(), kind="stable"), prefix_length
        )
        self._lengths = np.bincount(nearest.ravel(), minlength=num_pivots)
        self._members = np.split(postings, np.cumsum(self._lengths))
        self._weights = np.split(self._earliness[positions], np.cumsum(self._lengths))

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance from each vector to the query.

        Missing pivots are ranked just after the prefix. With weights counted back from that rank,
        ``|a - b| = a + b - 2 * min(a, b)``. The total weight is the same for all vectors, so only
        the posting lists of the query's own pivots are read.
        """
        pivot_ids = nearest.tolist()
        postings = np.concatenate([self._members[pivot] for pivot in pivot_ids])
        posting_weights = np.concatenate([self._weights[pivot] for pivot in pivot_ids])
        min_weights = np.minimum(
            posting_weights, np.repeat(self._earliness, self._lengths[nearest])
        )
        return 2 * (
            self._earliness.sum() - np.bincount(postings, min_weights, self._size)
        )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    num_pivots: int,
    k: int,
    rerank_share: float,
    exclude_self: bool,
) -> pa.Table:
    """Return the shard's top ``k`` matches for each query in the block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        dimension = max(
            _max_dimension(shard["vector"]), _max_dimension(block["vector"])
        )
        ids, vectors, nearest = _unpack_vectors(shard, dimension)
        inverted_index = _InvertedFiles(nearest, num_pivots)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        target_candidates = max(
            _MIN_CANDIDATES_PER_NEIGHBOUR * k, math.ceil(rerank_share * len(ids))
        )
        num_candidates = min(target_candidates, len(ids))
        for query_id, query, query_pivots in zip(*_unpack_vectors(block, dimension)):
            distances = inverted_index.footrule(query_pivots)
            is_candidate = (
                distances
                <= np.partition(distances, num_candidates - 1)[num_candidates - 1]
            )
            is_eligible = (ids != query_id) | (not exclude_self)
            rows, scores = _rerank(
                vectors,
                norms,
                query,
                is_eligible & is_candidate,
                is_eligible & ~is_candidate,
                k,
            )
            top_k = np.lexsort((ids[rows], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _rerank(
    vectors: np.ndarray,
    norms: np.ndarray,
    query: np.ndarray,
    is_candidate: np.ndarray,
    is_fallback: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and exact scores for the candidates and any high-norm fallback vectors.

    Pivots capture only direction. A fallback vector is assumed to have no higher cosine similarity
    than the k-th best candidate, so it is scored only if its norm at that angle would beat the
    k-th best score.
    """

    def score_rows(rows: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, rounding is independent of row position, so duplicates tie exactly.
        return (vectors[rows] * query).sum(axis=1)

    rows = np.flatnonzero(is_candidate)
    scores = score_rows(rows)
    if len(rows) >= k:
        kth_score, kth_normalized_score = np.partition(
            [scores, scores / norms[rows]], -k
        )[:, -k]
        is_fallback = is_fallback & (
            norms * kth_normalized_score > kth_score + _NORM_TOLERANCE * abs(kth_score)
        )
    fallback_rows = np.flatnonzero(is_fallback)
    return np.append(rows, fallback_rows), np.append(scores, score_rows(fallback_rows))


def _valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return the distinct valid rows. Float vectors are not widened to double until scoring."""
    input_type = df.select(df[vector_column]).dtypes[0][1]
    storage_type = input_type if input_type == "array<float>" else "array<double>"
    return (
        df.select(df[id_column].cast("long"), df[vector_column].cast(storage_type))
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")
        .filter("exists(vector, x -> x != 0)")
        .distinct()
    )


def _with_nearest(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    @arrow_udf("array<short>")
    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_PRODUCT):
                chunk = _to_matrix(
                    batch.slice(start, _VECTORS_PER_PRODUCT), pivots.shape[1]
                )
                distances = _l2_normalize(chunk) @ -pivots.T
                pivot_ids = np.argpartition(distances, prefix_length - 1, axis=1)[
                    :, :prefix_length
                ]
                order = np.lexsort(
                    (pivot_ids, np.take_along_axis(distances, pivot_ids, axis=1))
                )
                sorted_pivot_ids = np.take_along_axis(pivot_ids, order, axis=1).astype(
                    np.int16
                )
                offsets = np.arange(len(chunk) + 1, dtype=np.int32) * prefix_length
                yield pa.ListArray.from_arrays(offsets, sorted_pivot_ids.ravel())

    return vectors.withColumn("nearest", find_nearest_pivots("vector"))


def _unpack_vectors(
    table: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nearest = as_numpy(pc.list_flatten(table["nearest"])).reshape(len(table), -1)
    return as_numpy(table["id"]), _to_matrix(table["vector"], dimension), nearest


def _max_dimension(vectors: pa.Array) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimension``."""
    lengths = as_numpy(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    flat_indices = concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = as_numpy(pc.list_flatten(vectors))
    return matrix[:, :dimension]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(vectors, axis=1, initial=0, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
