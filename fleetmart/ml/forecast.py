"""Forecast daily pickups per branch several weeks ahead.

Daily volume per branch is low, so last week's demand is mostly noise. The forecast multiplies
three more stable components: the branch's recent level, its weekly seasonality shrunk towards the
network's, and the network's growth over the same weeks of the previous year.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    zeroifnull,
)

from fleetmart import star
from fleetmart.functions.dates import date_literal
from fleetmart.functions.logic import sum_where
from fleetmart.sources.scratch import stage

DEFAULT_ORIGIN = date(2025, 1, 20)
HORIZON_DAYS = 28

# Exponential decay factor per week of age, used to estimate the recent level.
_WEEKLY_DECAY = 0.7

# Prior weights, as rental pseudo-counts, for the network's weekly seasonality and for zero growth.
_PATTERN_PRIOR = 200
_GROWTH_PRIOR = 100

_YEARLY_LAG_DAYS = 364


def daily_demand(
    facts: DataFrame, locations: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Count distinct rentals as ``demand`` per ``location_key`` and ``date``, omitting empty days."""
    return (
        star.with_date(star.with_location_name(facts, locations), date_dim)
        .groupBy("pickup_location_key", "start_date")
        .agg(count_distinct("rental_id"))
        .toDF("location_key", "date", "demand")
    )


def forecast_demand(
    demand: DataFrame,
    locations: DataFrame,
    origin: date = DEFAULT_ORIGIN,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` demand for each location and day in the horizon,
    starting at the origin. The forecast uses only data from before the origin.
    """
    demand = stage(demand)
    first_day = date_literal(origin)
    history = demand.filter(col("date") < first_day).withColumns(
        {"age": datediff(first_day, "date"), "weekday": F.weekday("date")}
    )
    weekday_totals = array(
        *[sum_where(col("weekday") == d, col("demand")) for d in range(7)]
    )
    in_last_year_horizon = col("age").between(
        _YEARLY_LAG_DAYS - horizon + 1, _YEARLY_LAG_DAYS
    )
    network = history.agg(
        coalesce(F.max("age"), lit(0)).alias("days"),
        weekday_totals.alias("weekdays"),
        _decayed_demand(col("age") - _YEARLY_LAG_DAYS).alias("level_year_ago"),
        sum_where(in_last_year_horizon, col("demand")).alias("outcome_year_ago"),
    ).first()

    growth = 1.0
    if network.days >= _YEARLY_LAG_DAYS + horizon:
        expected = (
            horizon
            * network.level_year_ago
            / _total_decay_weight(network.days - _YEARLY_LAG_DAYS)
        )
        growth = (network.outcome_year_ago + _GROWTH_PRIOR) / (expected + _GROWTH_PRIOR)
    network_seasonality = lit(
        [(n + 1) / (sum(network.weekdays) + 7) for n in network.weekdays]
    )

    branch_stats = history.groupBy("location_key").agg(
        (_decayed_demand(col("age")) / _total_decay_weight(network.days)).alias(
            "level"
        ),
        weekday_totals.alias("weekdays"),
        F.sum("demand").alias("rentals"),
    )
    weekday = F.weekday("date")
    seasonality = (
        col("weekdays")[weekday] + _PATTERN_PRIOR * network_seasonality[weekday]
    ) / (col("rentals") + _PATTERN_PRIOR)
    forecast_dates = explode(sequence(first_day, date_add(first_day, horizon - 1)))
    return (
        locations.join(branch_stats, "location_key", "left")
        .withColumn("date", forecast_dates)
        .join(demand.filter(col("date") >= first_day), ["location_key", "date"], "left")
        .select(
            "location_key",
            "date",
            zeroifnull("demand").alias("actual"),
            zeroifnull(col("level") * 7 * seasonality * growth).alias("forecast"),
        )
    )


def _decayed_demand(age: Column) -> Column:
    """Sum demand that is at least one day old, decayed exponentially by its age in weeks."""
    return sum_where(
        age >= 1, col("demand") * F.pow(_WEEKLY_DECAY, floor((age - 1) / 7))
    )


def _total_decay_weight(num_days: int) -> float:
    """Return the total weight that ``_decayed_demand`` assigns to ``num_days`` days of history."""
    return sum(_WEEKLY_DECAY ** (day // 7) for day in range(max(num_days, 1)))
