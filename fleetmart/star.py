"""Star schema joins between the fact table and its dimensions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from fleetmart.operators.joins import lookup_join, skew_join


def with_customer_id(
    facts: DataFrame, customer_dim: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Return ``customer_id``, the natural key across SCD2 versions, and the given fact columns."""
    projected = facts.select(*dict.fromkeys(["customer_key", *columns]))
    customer_ids = customer_dim.select("customer_key", "customer_id")
    return skew_join(projected, customer_ids, "customer_key", how).select(
        "customer_id", *columns
    )


def aggregate_per_customer(
    facts: DataFrame, customer_dim: DataFrame, **measures: tuple[Callable, Column]
) -> DataFrame:
    """Aggregate facts by ``customer_id``.

    Each measure pairs an aggregate function (``F.sum``, ``F.min`` or ``F.max``) with a column.
    Facts are pre-aggregated to one row per customer version to avoid skew in the dimension join.
    """
    per_version = facts.groupBy("customer_key").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in measures.items()]
    )
    return (
        per_version.join(
            customer_dim.select("customer_key", "customer_id"), "customer_key"
        )
        .groupBy("customer_id")
        .agg(*[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()])
    )


def with_date(
    facts: DataFrame, calendar: DataFrame, name: str = "start_date", how: str = "inner"
) -> DataFrame:
    """Add ``start_date`` or ``end_date``. An inner join drops facts outside the calendar."""
    dates = calendar.select("date_key", "date").toDF(f"{name}_key", name)
    return lookup_join(facts, dates, f"{name}_key", how)


def customer_rentals(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame, *columns: str
) -> DataFrame:
    """Return ``customer_id``, ``start_date`` and the given columns, dropping unmatched facts."""
    rentals = with_customer_id(facts, customer_dim, "start_date_key", *columns)
    return with_date(rentals, calendar).select("customer_id", "start_date", *columns)


def with_period(facts: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add both ``start_date`` and ``end_date``."""
    return with_date(
        with_date(facts, calendar, "start_date", how), calendar, "end_date", how
    )


def with_location_name(
    facts: DataFrame,
    locations: DataFrame,
    name: str = "pickup_location",
    how: str = "inner",
) -> DataFrame:
    """Add the location name as ``pickup_location`` or ``dropoff_location``."""
    location_names = locations.select("location_key", "location_name").toDF(
        f"{name}_key", name
    )
    return lookup_join(facts, location_names, f"{name}_key", how)


def with_route(facts: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Add the pickup and drop-off location names."""
    with_pickup = with_location_name(facts, locations, "pickup_location", how)
    return with_location_name(with_pickup, locations, "dropoff_location", how)


def with_car(facts: DataFrame, cars: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``make``, ``model`` and ``year``."""
    return lookup_join(
        facts, cars.select("car_key", "make", "model", "year"), "car_key", how
    )


def is_one_way() -> Column:
    """Return a predicate that is true when the pickup and drop-off locations differ."""
    return col("pickup_location_key") != col("dropoff_location_key")


def denormalise_rentals(
    facts: DataFrame,
    customer_dim: DataFrame,
    cars: DataFrame,
    locations: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Denormalise the star schema into one row per fact. Unmatched keys yield null attributes."""
    customers = customer_dim.select("customer_key", "customer_id", "name")
    wide = skew_join(facts, customers, "customer_key", "left")
    wide = with_route(with_car(wide, cars, "left"), locations, "left")
    return with_period(wide, calendar, "left").select(
        "rental_id",
        "customer_id",
        col("name").alias("customer_name"),
        "make",
        "model",
        col("year").alias("model_year"),
        "pickup_location",
        "dropoff_location",
        "start_date",
        "end_date",
        "amount",
        "quantity",
        "rental_duration_days",
        "total_rental_amount",
        "average_daily_rental_amount",
        "is_long_rental",
        trunc("start_date", "month").alias("start_month"),
    )
