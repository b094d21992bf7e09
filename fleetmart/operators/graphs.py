"""Graph algorithms as iterative joins over an edge table of ``source``, ``target`` and ``weight``.

Each pass is staged to truncate lineage, so plans stay short and a lost executor costs at most one
pass. A task holds only one Arrow batch in memory.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from fleetmart.concurrency import run_concurrently
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.sizes import shuffle_partitions
from fleetmart.sources.scratch import stage

_EDGES_PER_BATCH = 10_000
_RANK_STEPS_PER_PASS = 8

# Path cost and hop count are packed into one integer. It sorts by cost and then by hops, is
# additive along a path, and lets the minimum run as a plain hash aggregate.
_COST_UNIT = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node id) and ``size`` for non-isolated nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    nearby node that has the lowest hash, and nodes with the same label are merged. The graph
    shrinks by a constant fraction per pass, so even a long chain takes O(log n) passes.
    """
    remaining_edges = stage(_to_simple_graph(edges))
    label_history = []
    while not label_history or not remaining_edges.isEmpty():
        pass_labels = stage(
            _compute_contraction_labels(remaining_edges, seed=len(label_history))
        )
        remaining_edges = stage(
            _to_simple_graph(_relabel_edges(remaining_edges, pass_labels))
        )
        label_history.append(pass_labels)

    labels = label_history.pop()
    for pass_labels in reversed(label_history):
        labels = stage(_compose_labels(pass_labels, labels))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(labels, components, "label").drop("label")


def communities(edges: DataFrame) -> DataFrame:
    """Detect communities by weighted modularity, treating edges as undirected.

    Returns ``node`` and ``community`` (its minimum node id). Initial communities link each node to
    its highest-weight neighbour. Pairs of communities that are each other's best match are then
    merged while modularity improves. The pairs are disjoint, so their gains are additive and
    modularity never decreases.
    """

    def contract_graph(graph: DataFrame, labels: DataFrame) -> DataFrame:
        return stage(_sum_weights(_relabel_edges(graph, labels)))

    graph = stage(_sum_weights(add_reverse_edges(edges)))
    components = connected_components(_select_best_edges(graph, col("weight")))
    membership = stage(components.select("node", col("component").alias("label")))
    graph = contract_graph(graph, membership)
    while not (merges := stage(_find_mutual_merges(graph))).isEmpty():
        graph, membership = run_concurrently(
            edges.sparkSession,
            partial(contract_graph, graph, merges),
            partial(stage, _compose_labels(membership, merges)),
        )
    return membership.withColumnRenamed("label", "community")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score``, with L1 error below ``tolerance``.

    Scores are proportional to the fixed point where each node's score is 1 plus its incoming
    contributions, and dangling nodes contribute nothing. Each iteration is a join and a sum.
    Outgoing edges are bucketed into arrays, so even a high-degree node adds few rows to the join.
    """
    outflows = edges.groupBy("source").agg(
        expr("sum(weight) outflow"), expr("count(*) degree")
    )
    bucket = pmod(xxhash64("target"), ceil(col("degree") / _EDGES_PER_BATCH))
    # A self-loop with a null share keeps each node in the result and carries its previous score.
    transitions = (
        skew_join(edges, stage(outflows), "source")
        .select("source", bucket, "target", damping * col("weight") / col("outflow"))
        .union(nodes.select("node", lit(0), "node", lit(None)))
        .toDF("node", "bundle", "target", "share")
    )
    adjacency_lists = stage(
        transitions.groupBy("node", "bundle").agg(
            expr("collect_list(struct(target, share)) AS moves")
        )
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            adjacency_lists.join(scores, "node")
            .select("score", inline("moves"))
            .groupBy(col("target").alias("node"))
            .agg(
                expr("1 + coalesce(sum(share * score), 0) AS score"),
                expr("max(if(share IS NULL, score, NULL)) AS previous"),
            )
        )

    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = update_scores(scores)
        scores = stage(scores)
        total, delta = scores.selectExpr(
            "sum(score)", "sum(abs(score - previous))"
        ).first()
        if not total or 2 * delta * damping / (1 - damping) <= tolerance * total:
            return scores.select("node", (col("score") / (total or 1.0)).alias("score"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the ``cost`` and hop count (``edges``) of the lowest-cost path per connected pair.

    Ties are broken by fewest hops. Weights must be non-negative integers. An optimal path of more
    than n hops has an optimal prefix of exactly n, so extending only those prefixes doubles the
    hop count covered in each pass.
    """
    num_partitions = shuffle_partitions(edges.sparkSession)
    edge_length = col("weight").cast("bigint") * _COST_UNIT + 1
    paths = stage(edges.select("source", "target", edge_length.alias("length")))
    max_hops = 1
    while not (
        frontier := paths.filter(col("length") % _COST_UNIT == max_hops)
    ).isEmpty():
        prefixes = frontier.toDF("source", "via", "head").repartition(
            num_partitions, "source"
        )
        extended = lookup_join(
            prefixes, paths.toDF("via", "target", "tail"), "via"
        ).select("source", "target", (col("head") + col("tail")).alias("length"))
        paths = stage(
            paths.unionByName(extended)
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        max_hops *= 2
    return paths.select(
        "source",
        "target",
        expr(f"length div {_COST_UNIT}").alias("cost"),
        (col("length") % _COST_UNIT).cast("int").alias("edges"),
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    return edges.select(
        inline(array(struct("source", "target"), reverse_edge)), *other_cols
    )


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops."""
    return (
        edges.filter(col("source") != col("target"))
        .select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _sum_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any single batch of edges.

    This covers all its neighbours and often more, which saves passes without extra shuffles.
    """

    def find_roots(sources, targets, num_nodes):
        parents = np.arange(num_nodes)
        while ((a := parents[sources]) != (b := parents[targets])).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return parents

    def label_batches(batches):
        for batch in batches:
            endpoints = pa.concat_arrays([batch["source"], batch["target"]])
            hashes = pa.concat_arrays([batch["source_hash"], batch["target_hash"]])
            nodes = endpoints.take(pc.sort_indices(hashes)).unique()
            sources, targets = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            labels = nodes.take(find_roots(sources, targets, len(nodes)))
            yield pa.record_batch({"node": nodes, "label": labels})

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed)).alias(f"{column}_hash")

    node_type = dict(edges.dtypes)["source"]
    return (
        edges.select("source", "target", hash_node("source"), hash_node("target"))
        .mapInArrow(label_batches, f"node {node_type}, label {node_type}")
        .groupBy("node")
        .agg(F.min(struct(hash_node("label"), "label"))["label"].alias("label"))
    )


def _relabel_column(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("renamed")
    )
    return (
        skew_join(df, label_lookup, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .select(*df.columns)
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _relabel_column(_relabel_column(edges, "source", labels), "target", labels)


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    return _relabel_column(labels, "label", next_labels)


def _select_best_edges(edges: DataFrame, score: Column) -> DataFrame:
    """Select the highest-scoring edge per source, breaking ties by lowest target."""
    return edges.groupBy("source").agg(
        min_by("target", struct(-score, "target")).alias("target")
    )


def _find_mutual_merges(edges: DataFrame) -> DataFrame:
    total_weight = edges.agg(F.sum("weight")).scalar()
    strengths = edges.groupBy("source").agg(F.sum("weight").cast("double"))
    joined = lookup_join(edges, strengths.toDF("source", "source_strength"), "source")
    joined = lookup_join(joined, strengths.toDF("target", "target_strength"), "target")
    gain = (
        col("weight") - col("source_strength") * col("target_strength") / total_weight
    )
    candidates = joined.withColumn("gain", gain).filter("source != target AND gain > 0")
    best_edges = _select_best_edges(candidates, col("gain"))
    return (
        best_edges.groupBy(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("label"),
        )
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )
