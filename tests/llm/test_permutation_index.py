"""Test the permutation index against brute-force vector search."""

import math

import numpy as np
import pytest

from fleetmart.llm import jobs
from fleetmart.llm.permutation_index import PermutationIndex
from tests.llm.support import read_sample_rows, add_conflicting_columns
from tests.support.compare import assert_same_rows


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def measure_recall(results: list, vectors: np.ndarray, k: int = 20) -> float:
    """Validate the ranks and scores in the search results and return recall@k.

    Assumes vector IDs are row indices and every twentieth vector is a query.
    """
    hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row["rank"] for row in query_results] == list(range(1, k + 1))
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], 1e-12)
            for row in query_results
        )
        hits += len(
            {row.vec_id for row in query_results} & set(np.argsort(-scores)[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("kind", ["uniform", "clustered", "of any length"])
def test_recall_across_multiple_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if kind == "clustered":
        vectors += 2 * rng.normal(size=(12, 48))[rng.integers(12, size=6000)] + 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "of any length":
        vectors *= rng.lognormal(size=(6000, 1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    search_kwargs = {"shard_vectors": 3000, "block_queries": 200}
    recall = measure_recall(
        index.search(queries_df, **search_kwargs).collect(), vectors
    )
    assert recall >= 0.9
    assert index.recall(queries_df, **search_kwargs) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_fewer_than_k_for_small_index(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [1.0, 1.0, 9.0]),
        (3, [-1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    actual_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(actual_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = 10 * vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 6"), k=4, shard_vectors=500
    )
    assert [row.vec_id for row in sorted(actual_df.collect())] == [0, 3, 9, 12]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert PermutationIndex.build(empty_df).search(single_row_df).isEmpty()
    assert PermutationIndex.build(single_row_df).search(empty_df).isEmpty()


def test_job_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        measure_recall(jobs.nearest_embeddings(spark, sample_dir).collect(), vectors)
        >= 0.9
    )
