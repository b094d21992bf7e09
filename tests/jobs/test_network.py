"""Test location PageRank and community detection against single-machine reference algorithms."""

import pytest

from fleetmart.plans import reports
from tests.support import graphs
from tests.support.compare import assert_same_rows, query

FLOWS_SQL = """
    SELECT pickup_location_key, dropoff_location_key, count(*)
    FROM rentals_fact
    WHERE pickup_location_key != dropoff_location_key
      AND pickup_location_key IN (SELECT location_key FROM location_dim)
      AND dropoff_location_key IN (SELECT location_key FROM location_dim)
    GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_location_keys(data_dir: str) -> list[int]:
    return [key for (key,) in query(data_dir, "SELECT location_key FROM location_dim")]


def test_flow_rank_matches_reference_page_rank(spark, folder):
    flows = query(folder, FLOWS_SQL)
    expected = [
        (key, sum(weight for _, target, weight in flows if target == key), score)
        for key, score in graphs.page_rank(read_location_keys(folder), flows).items()
    ]
    assert_same_rows(reports.location_flow_rank(spark, folder), expected)


def test_pool_modularity_is_at_least_heaviest_neighbor_baseline(spark, folder):
    flows = query(folder, FLOWS_SQL)
    weights = graphs.undirected_weights(flows)
    rows = reports.location_pools(spark, folder).collect()
    weighted_degrees = [
        (key, sum(weight for (node, _), weight in weights.items() if node == key))
        for key in read_location_keys(folder)
    ]
    assert_same_rows([row[:2] for row in rows], weighted_degrees)

    pool_by_location = {row.location_key: row.pool_id for row in rows}
    for row in rows:
        members = [
            key for key in pool_by_location if pool_by_location[key] == row.pool_id
        ]
        assert row.pool_id == min(members)
        assert row.one_way_rentals or members == [row.location_key]

    heaviest_neighbors = dict(
        sorted(weights, key=lambda edge: (weights[edge], -edge[1]))
    )
    baseline = graphs.connected_components(list(heaviest_neighbors.items()))
    assert (
        graphs.modularity(flows, pool_by_location)
        >= graphs.modularity(flows, baseline) - 1e-12
    )
