"""Anomaly scoring for incoming rentals, based on the stored rental history.

The score is the rental's surprise (negative log probability, in nats), summed over these terms:
make and branch given the customer, model given the make, model year and price given the model, and
route and duration given the branch. Each term is also reported separately, so that a reviewer can
see what drove the score.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    grouping_id,
    isnull,
    lit,
    log,
    log1p,
    log2,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from fleetmart import star
from fleetmart.concurrency import run_concurrently
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import with_duration
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.schemas import RENTAL_FIELDS
from fleetmart.sources.scratch import stage

# Map each score term to the column it evaluates.
CUSTOMER_TERMS = {"car": "make", "branch": "pickup_location"}
BRANCH_TERMS = {"route": "dropoff_location", "length": "length_class"}
LOOKUP_TERMS = {
    "pickup_location": BRANCH_TERMS,
    "make": {"model": "model"},
    "model": {"year": "year"},
}

# Weight of the market-wide prior, as a pseudo-count of rentals per customer or branch.
_MARKET_PRIOR_WEIGHT = 3.0
_UNSEEN_PROBABILITY = 1e-6

_MISSING_FIELD_SURPRISE = 3.0

# Log-price deviations are measured in units of spread. Beyond ``_PRICE_TAIL`` units, surprise grows
# only logarithmically, so that a single price outlier does not dominate the other terms.
_MIN_SPREAD = 0.05
_PRICE_TAIL = 50.0
_CENT = 0.01


def score_rentals(
    rentals: DataFrame, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the per-term surprises, their sum and the ``main_reason`` for each flattened rental.

    A null field adds to ``missing_surprise`` and contributes nothing to its own term.
    """
    history = stage(_build_history_features(facts, dimensions))
    price_baselines, customer_scorer, *lookup_scorers = run_concurrently(
        rentals.sparkSession,
        lambda: stage(_compute_price_baselines(history)),
        lambda: _Habits.learn(history, "customer_id", CUSTOMER_TERMS),
        *[partial(_Habits.learn, history, *entry) for entry in LOOKUP_TERMS.items()],
    )
    null_penalty = _MISSING_FIELD_SURPRISE * sum(
        isnull(name).cast("int") for name in RENTAL_FIELDS
    )
    scored = with_duration(rentals).select(
        "record_no",
        "batch_date",
        "rental_id",
        null_penalty.alias("missing_surprise"),
        *_feature_columns(),
    )
    scored = _with_price_surprise(scored, price_baselines)
    for join_key, scorer in zip(LOOKUP_TERMS, lookup_scorers):
        scored = scorer.score(lookup_join(scored, scorer.profiles, join_key, "left"))
    scored = scored.drop("model", "year", "log_rate", *BRANCH_TERMS.values())
    scored = customer_scorer.score(
        skew_join(scored, customer_scorer.profiles, "customer_id", "left", rentals)
    )

    categorical_terms = [
        term for scorer in (customer_scorer, *lookup_scorers) for term in scorer.terms
    ]
    terms = {
        term: col(f"{term}_surprise")
        for term in (*categorical_terms, "price", "missing")
    }
    top_term = greatest(
        *[
            struct(value.alias("nats"), lit(term).alias("term"))
            for term, value in terms.items()
        ]
    )
    return scored.select(
        "record_no",
        "batch_date",
        "rental_id",
        *terms.values(),
        sum(terms.values()).alias("anomaly_score"),
        top_term["term"].alias("main_reason"),
    )


def _build_history_features(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    keys = ("car_key", "pickup_location_key", "dropoff_location_key")
    columns = (*keys, "amount", "rental_duration_days")
    rentals = star.with_customer_id(facts, dimensions.customers, *columns, how="left")
    rentals = star.with_car(rentals, dimensions.cars, "left")
    enriched = star.with_route(rentals, dimensions.locations, "left")
    return enriched.select(*_feature_columns())


def _feature_columns() -> list[str | Column]:
    """Return the feature columns used for scoring. Durations are bucketed by powers of two.

    Non-positive amounts map to a cent or less, shrinking as the amount becomes more negative.
    """
    days = col("rental_duration_days").cast("bigint")
    length_class = (
        when(days > 0, floor(log2(days)).cast("string"))
        .when(days == 0, "same day")
        .when(days < 0, "reversed")
        .otherwise("unreadable")
    )
    amount = col("amount")
    price = when(amount > 0, amount).when(amount <= 0, _CENT / (1 - amount))
    return [
        "customer_id",
        "make",
        "model",
        col("year").cast("string"),
        "pickup_location",
        "dropoff_location",
        length_class.alias("length_class"),
        (log(price) - log(greatest(F.abs(days), lit(1)))).alias("log_rate"),
    ]


@dataclass(frozen=True)
class _Habits:
    """Historical value frequencies per customer, branch, make or model, and market-wide.

    A profile holds one map of counts per term, bounded in size by the number of cars and locations.
    Spark map lookups are linear scans, so the most frequent values come first.
    """

    terms: Mapping[str, str]
    profiles: DataFrame
    market: DataFrame

    @classmethod
    def learn(
        cls, history: DataFrame, group_key: str, terms: Mapping[str, str]
    ) -> "_Habits":
        values = [col(column).alias(term) for term, column in terms.items()]
        observations = history.unpivot(group_key, values, "term", "value").dropna()
        counts = stage(observations.groupBy(*observations.columns).count())

        def build_count_map(term: str) -> Column:
            entries = collect_list(when(col("term") == term, struct("count", "value")))
            ordered = sort_array(entries, asc=False)
            return map_from_arrays(ordered["value"], ordered["count"]).alias(
                f"{term}_counts"
            )

        totals = [
            expr(f"sum(if(term = '{term}', count, 0)) AS {term}_total")
            for term in terms
        ]
        share = F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy("term"))
        return cls(
            terms,
            stage(counts.groupBy(group_key).agg(*totals, *map(build_count_map, terms))),
            stage(counts.groupBy("term", "value").agg(share.alias("share"))),
        )

    def score(self, rentals: DataFrame) -> DataFrame:
        """Compute each term's surprise from the profile columns already joined to the rentals."""
        for term, column in self.terms.items():
            shares = self.market.filter(f"term = '{term}'").selectExpr(
                f"value AS {column}", "share"
            )
            prior_count = _MARKET_PRIOR_WEIGHT * coalesce(
                "share", lit(_UNSEEN_PROBABILITY)
            )
            count = zeroifnull(try_element_at(f"{term}_counts", column))
            inverse_prob = (zeroifnull(f"{term}_total") + _MARKET_PRIOR_WEIGHT) / (
                count + prior_count
            )
            surprise = when(isnull(column), 0.0).otherwise(log(inverse_prob))
            rentals = (
                lookup_join(rentals, shares, column, "left")
                .withColumn(f"{term}_surprise", surprise)
                .drop("share", f"{term}_counts", f"{term}_total")
            )
        return rentals


def _compute_price_baselines(history: DataFrame) -> DataFrame:
    """Compute median log rate and Laplace scale by model (``level`` 0), make (1) and overall (3)."""
    quartiles = percentile_approx("log_rate", [0.25, 0.5, 0.75], 1_000)
    spread = greatest((quartiles[2] - quartiles[0]) / math.log(4), lit(_MIN_SPREAD))
    baseline = struct(quartiles[1].alias("median"), spread.alias("spread")).alias(
        "usual"
    )
    return history.rollup("make", "model").agg(grouping_id().alias("level"), baseline)


def _with_price_surprise(rentals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score the daily price against the model's baseline, falling back to make, then market."""
    by_model = baselines.filter("level = 0").selectExpr(
        "make", "model", "usual AS of_model"
    )
    by_make = baselines.filter("level = 1").selectExpr("make", "usual AS of_make")
    baseline = coalesce(
        "of_model", "of_make", baselines.filter("level = 3").select("usual").scalar()
    )
    distance = expr("zeroifnull(abs(log_rate - usual.median) / usual.spread)")
    surprise = _PRICE_TAIL * log1p(distance / _PRICE_TAIL)
    return (
        lookup_join(
            lookup_join(rentals, by_model, ["make", "model"], "left"),
            by_make,
            "make",
            "left",
        )
        .withColumn("usual", baseline)
        .select(*rentals.columns, surprise.alias("price_surprise"))
    )
