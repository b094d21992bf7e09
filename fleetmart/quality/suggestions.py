"""Suggest corrections for source values that fail their dimension lookup.

The load only uses exact matches. Suggestions help with fixing the source or the reference data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
)

from fleetmart.loading.lookups import CAR
from fleetmart.operators.fuzzy import edit_distance_join
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.operators.scd2 import get_current_versions
from fleetmart.sources.scratch import stage

MAX_LOCATION_EDIT_DISTANCE = 3
MAX_CAR_EDIT_DISTANCE = 2


def suggest_locations(
    rentals: DataFrame,
    locations: DataFrame,
    max_distance: int = MAX_LOCATION_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest the closest location within ``max_distance`` edits, if any, for each unmatched name.

    Matching ignores case and surrounding spaces. Ties are broken by the lowest key.
    """
    name_counts = (
        rentals.selectExpr(
            "explode(array(pickup_location, dropoff_location)) AS delivered_name"
        )
        .dropna()
        .groupBy("delivered_name")
        .agg(count("*").alias("mentions"))
    )
    known_names = locations.selectExpr("location_name AS delivered_name")
    unmatched = lookup_join(name_counts, known_names, "delivered_name", "left_anti")
    matches = edit_distance_join(
        unmatched.withColumn("delivered", _normalise_text("delivered_name")),
        "delivered",
        locations.withColumn("known", _normalise_text("location_name")),
        "known",
        max_distance,
    )
    return _with_nearest(unmatched, matches, ["location_key", "location_name"])


def suggest_cars(
    rentals: DataFrame, cars: DataFrame, max_distance: int = MAX_CAR_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest car of the same year, if any, for each car missing from the dimension.

    Make and model are compared as a single string. A car with no suggestion is probably new.
    """
    car_counts = (
        rentals.dropna(subset=CAR.fields)
        .groupBy(*CAR.fields)
        .agg(count("*").alias("records"))
    )
    unmatched = lookup_join(
        car_counts, cars.select(*CAR.fields), CAR.fields, "left_anti"
    )
    make_model = concat(_normalise_text("make"), lit(" "), _normalise_text("model"))
    candidates = cars.withColumn("known", make_model).withColumnsRenamed(
        {field: f"suggested_{field}" for field in CAR.fields}
    )
    matches = edit_distance_join(
        unmatched.withColumn("delivered", make_model),
        "delivered",
        candidates,
        "known",
        max_distance,
    ).filter("year = suggested_year")
    return _with_nearest(
        unmatched, matches, ["car_key", "suggested_make", "suggested_model"]
    )


def suggest_customer_ids(rentals: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Suggest current customer IDs for unmatched IDs that differ only by case or padding.

    ``customer_id`` is the lowest matching ID. The match is ambiguous if ``candidates`` exceeds 1.
    """
    current_ids = get_current_versions(customer_dim).select("customer_id").distinct()
    unmatched = stage(
        rentals.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("records"))
        .join(current_ids, "customer_id", "left_anti")
        .select(col("customer_id").alias("delivered_id"), "records")
        .withColumn("folded", _normalise_text("delivered_id"))
    )
    candidates = current_ids.groupBy(
        _normalise_text("customer_id").alias("folded")
    ).agg(F.min("customer_id").alias("customer_id"), count("*").alias("candidates"))
    return skew_join(unmatched, candidates, "folded").drop("folded")


def _normalise_text(column: str) -> Column:
    return lower(trim(column))


def _with_nearest(
    unmatched: DataFrame, matches: DataFrame, match_cols: Sequence[str]
) -> DataFrame:
    """Add the best match's ``match_cols`` and ``distance`` to each row, or nulls if it has none."""
    return (
        matches.select(
            *unmatched.columns, struct("distance", *match_cols).alias("choice")
        )
        .unionByName(unmatched, allowMissingColumns=True)
        .groupBy(*unmatched.columns)
        .agg(F.min("choice").alias("choice"))
        .select(
            *unmatched.columns,
            *[f"choice.{name}" for name in (*match_cols, "distance")],
        )
    )
