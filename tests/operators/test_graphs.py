import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from fleetmart.operators import graphs
from tests.support import graphs as textbook
from tests.support.compare import assert_same_rows
from tests.support.spark import settings

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_connected_components_on_chain_star_and_small_cycle(spark, as_if_huge):
    chain = list(pairwise(random.Random(1).sample(range(200), 200)))
    star = [(1000, leaf) for leaf in range(900, 990)]
    edges = [(a, b, 1) for a, b in [*chain, *star, (-1, -2), (-2, -1), (-1, -1)]]
    component_by_node = textbook.connected_components(edges)
    sizes = Counter(component_by_node.values())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_same_rows(
            graphs.connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)),
            [
                (node, component, sizes[component])
                for node, component in component_by_node.items()
            ],
        )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_edges(spark):
    edges = [(n, n + 1, 2) for n in range(40)] + [(0, 40, 81), (10, 12, 4)]
    expected = [
        (a, b, 2 * (b - a), b - a - (a <= 10 and b >= 12))
        for a, b in combinations(range(41), 2)
    ]
    assert_same_rows(
        graphs.shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 5), (1, 0, 1), (2, 0, 3), (2, 3, 1)]],
    ids=["no edges", "a two-cycle, a dead end and a lone node"],
)
def test_page_rank(spark, edges):
    ranks_df = graphs.page_rank(
        spark.range(5).toDF("node"), spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert_same_rows(ranks_df, textbook.page_rank(list(range(5)), edges).items())


def test_page_rank_converges_within_tolerance(spark):
    rng = random.Random(2)
    edges = [(*pair, rng.randrange(1, 9)) for pair in combinations(range(8), 2)] + [
        (5, 1, 1)
    ]
    nodes_df = spark.range(9).toDF("node")
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    ranks = dict(graphs.page_rank(nodes_df, edges_df, tolerance=1e-4).collect())
    expected = textbook.page_rank(list(range(9)), edges)
    assert 0 < sum(abs(ranks[node] - score) for node, score in expected.items()) < 1e-4


def test_communities_merge_pairs_and_separate_weakly_linked_cliques(spark):
    def make_clique_edges(first_node: int) -> list[tuple]:
        nodes = range(first_node, first_node + 6)
        return [
            (a, b, 12 if a // 2 == b // 2 else 10) for a, b in combinations(nodes, 2)
        ]

    edges = [
        *make_clique_edges(0),
        *make_clique_edges(10),
        *make_clique_edges(20),
        (5, 10, 1),
        (15, 20, 1),
    ]
    assert_same_rows(
        graphs.communities(spark.createDataFrame(edges, EDGE_SCHEMA)),
        [
            (first_node + offset, first_node)
            for first_node in (0, 10, 20)
            for offset in range(6)
        ],
    )
