"""Impact of an alternative SCD2 strategy, or of the pending batches, on reported figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnotnull,
    lit,
    trunc,
    zeroifnull,
)

from fleetmart.functions.logic import sum_where
from fleetmart.functions.measures import cents
from fleetmart.loading import lookups
from fleetmart.loading.corrections import with_actions
from fleetmart.loading.customers import CUSTOMER_HISTORY, MERGE_THEN_INSERT
from fleetmart.loading.facts import build_one_fact_per_rental
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import filter_complete_rentals, rental_total_amount
from fleetmart.operators import scd2
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordering import latest_per_key
from fleetmart.sources.scratch import stage
from fleetmart.star import with_date


def merge_insert_overcount(
    rentals: DataFrame, customer_feed: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return each daily load's fact count and revenue in cents, and the merge-then-insert overcount.

    Merge-then-insert leaves a redelivered customer with multiple current rows, so the customer's
    rentals fan out in the join. The duplicates are counted without being materialized: the number
    of current rows per customer and day is a running sum over version open and close events.
    """

    def build_version_deltas(config: scd2.Scd2Config, delta_column: str) -> DataFrame:
        versions = scd2.apply_feed(dimensions.customers, customer_feed, config)
        return (
            versions.filter("is_current OR closed_on IS NOT NULL")
            .selectExpr("customer_id", "stack(2, opened_on, 1, closed_on, -1)")
            .toDF("customer_id", "batch_date", delta_column)
            .filter(f"{delta_column} = 1 OR batch_date IS NOT NULL")
        )

    fanout = lookups.fact_count(lookups.SMALL_ROLES)
    rental_totals = lookups.with_match_counts(
        filter_complete_rentals(rentals), dimensions
    ).select(
        "customer_id",
        "batch_date",
        fanout.alias("facts"),
        (fanout * cents(rental_total_amount())).alias("cents"),
    )
    running_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("batch_date")
    )
    strategies = ("clean", "merged")
    return (
        rental_totals.unionByName(
            build_version_deltas(CUSTOMER_HISTORY, "clean"), allowMissingColumns=True
        )
        .unionByName(
            build_version_deltas(MERGE_THEN_INSERT, "merged"), allowMissingColumns=True
        )
        .groupBy("customer_id", "batch_date")
        .agg(*[F.sum(name).alias(name) for name in ("facts", "cents", *strategies)])
        .withColumns(
            {
                strategy: zeroifnull(F.sum(strategy).over(running_window))
                for strategy in strategies
            }
        )
        .filter(isnotnull("facts"))
        .groupBy("batch_date")
        .agg(
            expr("sum(facts * clean) AS fact_rows"),
            expr("sum(cents * clean) AS revenue_cents"),
            expr("sum(facts * (merged - clean)) AS extra_fact_rows"),
            expr("sum(cents * (merged - clean)) AS extra_cents"),
        )
    )


def restated_revenue(
    facts: DataFrame, rentals: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the revenue impact, in cents per start month, of upserting rentals into facts by id.

    Invariant: reported - withdrawn + corrected + added = restated. A correction counts as withdrawn
    in the rental's original start month and as corrected in its new start month.
    """
    columns = ("rental_id", "start_date_key", "total_rental_amount")
    incoming_facts = build_one_fact_per_rental(
        rentals, dimensions, ["record_no"]
    ).select("record_no", *columns)
    updates = stage(
        latest_per_key(incoming_facts, ["rental_id"], ["record_no"]).select(*columns)
    )
    stored_facts = facts.select(*columns)
    superseded_facts = stage(
        lookup_join(stored_facts, updates.select("rental_id"), "rental_id", "left_semi")
    )
    entries = (
        with_actions(updates, superseded_facts)
        .unionByName(stored_facts.withColumn("action", lit("reported")))
        .unionByName(superseded_facts.withColumn("action", lit("withdrawn")))
    )

    def sum_cents(*actions: str) -> Column:
        return sum_where(col("action").isin(*actions), col("cents"))

    restated_cents = sum_cents("reported", "replaced", "inserted") - sum_cents(
        "withdrawn"
    )
    return (
        with_date(entries, dimensions.calendar)
        .withColumn("cents", cents(col("total_rental_amount")))
        .groupBy(trunc("start_date", "month").alias("month_start"))
        .agg(
            sum_cents("reported").alias("reported_cents"),
            sum_cents("withdrawn").alias("withdrawn_cents"),
            sum_cents("replaced").alias("corrected_cents"),
            sum_cents("inserted").alias("added_cents"),
            restated_cents.alias("restated_cents"),
        )
    )
