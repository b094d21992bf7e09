"""Graph analytics on locations connected by one-way rentals and shared customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetmart import star
from fleetmart.operators import graphs
from fleetmart.operators.cooccurrence import count_cooccurrences
from fleetmart.operators.quantiles import lower_medians, compute_value_ranks
from fleetmart.sources.scratch import stage

MIN_RENTALS_PER_LEG = 3


def location_pagerank(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute one-way ``arrivals`` and PageRank (long-run share of cars) for each location."""
    edges = _route_edges(facts, locations)
    arrivals = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        graphs.page_rank(locations.select(col("location_key").alias("node")), edges)
        .join(arrivals, "node", "left")
        .select(col("node").alias("location_key"), "arrivals", "score")
        .fillna(0, "arrivals")
    )


def relocation_routes(
    facts: DataFrame,
    locations: DataFrame,
    min_rentals_per_leg: int = MIN_RENTALS_PER_LEG,
) -> DataFrame:
    """Find shortest paths between locations over legs with ``min_rentals_per_leg`` or more rentals.

    Each leg is a route weighted by its median rental duration. Ties are broken by fewest legs.
    """
    rentals = _one_way_rentals(facts, locations).filter(col("rental_duration_days") > 0)
    legs = (
        lower_medians(
            compute_value_ranks(rentals, ["source", "target"], "rental_duration_days")
        )
        .filter(col("size") >= min_rentals_per_leg)
        .withColumnRenamed("rental_duration_days", "weight")
    )
    return graphs.shortest_paths(legs).toDF(
        "from_location_key", "to_location_key", "total_days", "legs"
    )


def location_communities(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Detect communities in the one-way rental graph, labelled by their lowest location key."""
    edges = _route_edges(facts, locations)
    traffic = graphs.add_reverse_edges(edges).groupBy("source").agg(F.sum("weight"))
    return (
        locations.join(
            traffic.toDF("location_key", "one_way_rentals"), "location_key", "left"
        )
        .join(
            graphs.communities(edges).toDF("location_key", "pool_id"),
            "location_key",
            "left",
        )
        .select(
            "location_key",
            coalesce("one_way_rentals", lit(0)).alias("one_way_rentals"),
            coalesce("pool_id", "location_key").alias("pool_id"),
        )
    )


def shared_customers(facts: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Return the overlap count and Jaccard index for pickup location pairs that share customers."""
    visits = star.with_customer_id(facts, customer_dim, "pickup_location_key")
    counts = count_cooccurrences(visits, "customer_id", "pickup_location_key")
    set_size = F.max(
        when(col("location_a") == col("location_b"), col("shared_customers"))
    )
    union_size = col("customers_a") + col("customers_b") - col("shared_customers")
    return (
        counts.toDF("location_a", "location_b", "shared_customers")
        .withColumn("customers_a", set_size.over(Window.partitionBy("location_a")))
        .withColumn("customers_b", set_size.over(Window.partitionBy("location_b")))
        .filter(col("location_a") < col("location_b"))
        .withColumn("jaccard", col("shared_customers") / union_size)
    )


def _one_way_rentals(facts: DataFrame, locations: DataFrame) -> DataFrame:
    return star.with_route(
        facts.filter(star.is_one_way()), locations
    ).withColumnsRenamed(
        {"pickup_location_key": "source", "dropoff_location_key": "target"}
    )


def _route_edges(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Materialize one weighted edge per route so that graph algorithms don't rescan the facts."""
    routes = _one_way_rentals(facts, locations).groupBy("source", "target")
    return stage(routes.agg(count("*").alias("weight")))
