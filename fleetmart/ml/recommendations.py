"""Recommend car models that a customer has not rented yet but is likely to rent."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import stage

# Weight of the market-wide prior, as a pseudo-count of rentals per customer.
MARKET_PRIOR_WEIGHT = 2.0


def recommend(rentals: DataFrame, cars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` unrented models per customer in ``rentals``, with a 1-based ``position``.

    ``rentals`` must have ``customer_id`` and ``car_key``. A customer is assumed to choose a make
    from their own history smoothed with the market prior, then a model by popularity within that
    make. The top models are therefore among the most popular unrented ones of each rented make and
    of the whole market, so scoring only these candidates is equivalent to scoring the full
    catalogue. All array sizes are bounded by the size of the catalogue.
    """
    models = cars.dropna(subset=["make", "model"]).select(
        "car_key",
        "make",
        "model",
        F.min("car_key").over(Window.partitionBy("make", "model")).alias("item"),
    )
    history = stage(
        lookup_join(rentals, models, "car_key")
        .groupBy("customer_id", "make", "model", "item")
        .count()
    )
    market_shares = stage(_compute_market_shares(history))
    popularity_sort_key = struct(-col("share"), "make", "model", "item")
    ranking = sort_array(collect_list(popularity_sort_key))["item"]
    ranking_by_make = market_shares.groupBy("make").agg(ranking.alias("make_ranking"))

    def get_top_unrented(ranking_col: str) -> Column:
        return F.slice(array_except(ranking_col, "rented"), 1, top_n)

    rentals_by_make = history.groupBy("customer_id", "make").agg(
        F.sum("count").alias("rentals"), collect_list("item").alias("rented")
    )
    candidates = (
        lookup_join(rentals_by_make, ranking_by_make, "make")
        .groupBy("customer_id")
        .agg(
            flatten(collect_list(get_top_unrented("make_ranking"))).alias("from_makes"),
            flatten(collect_list("rented")).alias("rented"),
            map_from_entries(collect_list(struct("make", "rentals"))).alias("loyalty"),
        )
        .withColumn("market_ranking", market_shares.agg(ranking).scalar())
        .withColumn(
            "item",
            explode(array_union("from_makes", get_top_unrented("market_ranking"))),
        )
    )
    make_rental_count = zeroifnull(try_element_at("loyalty", "make"))
    score = col("share") * (MARKET_PRIOR_WEIGHT + make_rental_count / col("make_share"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "make", "model"
    )
    return (
        lookup_join(candidates, market_shares, "item")
        .select("customer_id", "make", "model", score.alias("score"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "make",
            "model",
        )
        .filter(col("position") <= top_n)
    )


def _compute_market_shares(history: DataFrame) -> DataFrame:
    """Compute the market share of each rented model and make, counting a customer once per model."""
    share = col("count") / history.agg(count("*")).scalar()
    return (
        history.groupBy("item", "make", "model")
        .count()
        .select("item", "make", "model", share.alias("share"))
        .withColumn("make_share", F.sum("share").over(Window.partitionBy("make")))
    )
