"""Reconciliation checks for rentals and revenue dropped or duplicated during the fact load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)

from fleetmart.functions.logic import any_of, sum_where
from fleetmart.functions.measures import cents
from fleetmart.loading import lookups
from fleetmart.loading.facts import compute_load_counts
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import (
    filter_complete_rentals,
    rental_total_amount,
    is_complete,
)


def stage_counts(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count rows per batch date after the read, validation, lookup and load stages."""
    return compute_load_counts(rentals, dimensions).drop(
        *[f"null_{role.key}" for role in lookups.ROLES]
    )


def null_key_counts(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count null keys after lookup per batch date and key. A row can count under several keys."""
    null_count_columns = [
        col(f"null_{role.key}").alias(role.key) for role in lookups.ROLES
    ]
    return compute_load_counts(rentals, dimensions).unpivot(
        "batch_date", null_count_columns, "key_name", "null_count"
    )


def reconcile_revenue(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Reconcile each batch's revenue in cents: delivered - invalid - unresolved + surplus = loaded.

    The surplus comes from join fan-out, where duplicate dimension rows give a rental several facts.
    """
    revenue_cents = col("value")
    fact_count = col("facts")
    is_valid = col("valid")
    delivered_cents = F.sum(cents(rental_total_amount())).alias("value")
    return (
        lookups.aggregate_by_match_counts(
            rentals, dimensions, [is_complete().alias("valid")], delivered_cents
        )
        .withColumn("facts", lookups.fact_count())
        .groupBy("batch_date")
        .agg(
            coalesce(F.sum(revenue_cents), lit(0)).alias("delivered_cents"),
            sum_where(~is_valid, revenue_cents).alias("invalid_cents"),
            sum_where(is_valid & (fact_count == 0), revenue_cents).alias(
                "unresolved_cents"
            ),
            sum_where(
                is_valid & (fact_count > 1), revenue_cents * (fact_count - 1)
            ).alias("surplus_cents"),
            sum_where(is_valid, revenue_cents * fact_count).alias("loaded_cents"),
        )
    )


def find_unmatched_values(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find lookup values in complete rentals with no dimension match, and the revenue each blocks."""
    complete_rentals = filter_complete_rentals(rentals)
    aggregations = [
        count("*").alias("records"),
        F.sum(rental_total_amount()).alias("blocked_revenue"),
        F.min("batch_date").alias("first_batch_date"),
    ]

    def build_lookup_columns(role: lookups.Role) -> list[Column]:
        value = concat_ws("|", *role.fields)
        return [lit(role.dimension).alias("dimension"), value.alias("value")]

    failed_lookups = [
        when(lookups.misses(role), struct(*build_lookup_columns(role)))
        for role in lookups.SMALL_ROLES
    ]
    unmatched_small_dims = (
        lookups.with_match_counts(complete_rentals, dimensions)
        .filter(any_of(map(lookups.misses, lookups.SMALL_ROLES)))
        .select("*", inline(array_distinct(array_compact(array(*failed_lookups)))))
        .groupBy("dimension", "value")
        .agg(*aggregations)
    )
    unmatched_customers = (
        complete_rentals.groupBy("customer_id")
        .agg(*aggregations)
        .join(dimensions.match_counts(lookups.CUSTOMER), "customer_id", "left_anti")
    )
    return unmatched_small_dims.union(
        unmatched_customers.select(
            *build_lookup_columns(lookups.CUSTOMER), *unmatched_small_dims.columns[2:]
        )
    )
