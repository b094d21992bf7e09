"""Customer reports. Unless noted otherwise, a customer is one id across all its SCD2 versions.

Facts can be heavily skewed towards one account, so they are aggregated by month or day, or split
into slices, before any per-customer window is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from fleetmart import star
from fleetmart.analytics.revenue import revenue_cents
from fleetmart.functions.dates import month_index
from fleetmart.functions.measures import cents, is_long_rental
from fleetmart.operators import intervals
from fleetmart.operators.ordering import Sequences, latest_per_key, running_totals
from fleetmart.operators.quantiles import compute_value_ranks
from fleetmart.operators.scd2 import get_current_versions
from fleetmart.schemas import VERSION_ORDER
from fleetmart.sources.scratch import stage

RFM_SCORE_BANDS = 5


def rental_stats_by_name(facts: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Return the rental count and mean duration per current customer name, most rentals first.

    Unlike ``lifetime_value``, excludes facts on expired versions and merges same-name customers.
    """
    per_version = facts.groupBy("customer_key").agg(
        count("*").alias("rentals"), F.sum("rental_duration_days").alias("days")
    )
    return (
        per_version.join(get_current_versions(customer_dim), "customer_key")
        .groupBy("name")
        .agg(
            F.sum("rentals").alias("rental_count"),
            (F.sum("days") / F.sum("rentals")).alias("avg_duration"),
        )
        .orderBy(desc("rental_count"), "name")
    )


def lifetime_value(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each customer's latest name and lifetime metrics, even if they have no rentals."""
    measures = ("is_long_rental", "total_rental_amount", "rental_duration_days")
    per_location = (
        star.customer_rentals(
            facts, customer_dim, calendar, "pickup_location_key", *measures
        )
        .groupBy("customer_id", "pickup_location_key")
        .agg(
            count("*").alias("rental_count"),
            count_if("is_long_rental").alias("long_rentals"),
            revenue_cents(),
            F.sum("rental_duration_days").alias("days"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
    sum_cols = ["rental_count", "long_rentals", "revenue_cents"]
    most_frequent_first = struct(-col("rental_count"), "pickup_location_key")
    per_customer = per_location.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        (F.sum("days") / F.sum("rental_count")).alias("avg_duration"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        min_by("pickup_location_key", most_frequent_first).alias("usual_location_key"),
    )
    versions = customer_dim.select("customer_id", *VERSION_ORDER, "name")
    names = latest_per_key(versions, ["customer_id"], VERSION_ORDER).select(
        "customer_id", "name"
    )
    return names.join(per_customer, "customer_id", "left").fillna(0, sum_cols)


def rfm_scores(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Score recency, frequency and monetary value 1 to 5 by the share of customers ranked lower."""
    customers = stage(
        star.aggregate_per_customer(
            star.with_date(facts, calendar),
            customer_dim,
            last_day=(F.max, unix_date("start_date").cast("bigint")),
            rental_count=(F.sum, lit(1)),
            revenue_cents=(F.sum, cents(col("total_rental_amount"))),
        )
    )
    measures = {
        "last_day": "recency_score",
        "rental_count": "frequency_score",
        "revenue_cents": "monetary_score",
    }
    # Scores increase monotonically with the value, so only each band's lower bound is needed.
    thresholds = (
        compute_value_ranks(
            customers.unpivot([], list(measures), "measure", "value"),
            ["measure"],
            "value",
        )
        .groupBy(
            "measure", expr(f"{RFM_SCORE_BANDS} * below div size + 1").alias("score")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        candidate_scores = [
            when(col(measure) >= row.lowest, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *candidate_scores))

    recency = customers.agg(F.max("last_day")).scalar() - col("last_day")
    return customers.select(
        "customer_id",
        recency.cast("int").alias("recency_days"),
        "rental_count",
        "revenue_cents",
        *[compute_score(measure).alias(name) for measure, name in measures.items()],
    )


def cohort_retention(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first rental month."""
    active_months = (
        star.customer_rentals(facts, customer_dim, calendar, "total_rental_amount")
        .groupBy("customer_id", trunc("start_date", "month").alias("month"))
        .agg(F.sum("total_rental_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = month_index(col("month")) - month_index(col("cohort_month"))
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "total_revenue",
        )
    )


def revenue_concentration(facts: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, highest first, and add the cumulative revenue share."""
    revenue = cents(col("total_rental_amount"))
    customers = (
        star.aggregate_per_customer(facts, customer_dim, revenue_cents=(F.sum, revenue))
        .filter(col("revenue_cents") > 0)
        .withColumn("customers", lit(1))
    )
    order = [desc("revenue_cents"), "customer_id"]
    return running_totals(
        customers, [], order, ["customers", "revenue_cents"]
    ).selectExpr(
        "customer_id",
        "revenue_cents",
        "cumulative_customers AS position",
        "cumulative_revenue_cents AS cumulative_cents",
        "cumulative_revenue_cents / total_revenue_cents AS cumulative_share",
    )


def merge_rental_intervals(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Merge each customer's bookings that share at least one day into continuous intervals."""
    bookings = _distinct_bookings(facts, customer_dim, calendar).filter(
        "end_date >= start_date"
    )
    days = datediff("end_date", "start_date")
    return intervals.merge_periods(bookings, ["customer_id"]).select(
        "customer_id",
        col("start_date").alias("spell_start"),
        col("end_date").alias("spell_end"),
        col("periods").alias("bookings"),
        days.alias("spell_days"),
        is_long_rental(days).alias("is_long_spell"),
    )


def overlapping_bookings(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return bookings that overlap others by the same customer, with the overlap count."""
    bookings = _distinct_bookings(facts, customer_dim, calendar).filter(
        "end_date > start_date"
    )
    return intervals.find_overlaps(stage(bookings), ["customer_id"])


def make_switching(
    facts: DataFrame, customer_dim: DataFrame, cars: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count car make transitions between a customer's consecutive rentals, with mean days apart."""
    rentals = star.customer_rentals(
        facts, customer_dim, calendar, "rental_id", "car_key"
    )
    order = ["start_date", "rental_id", "make"]
    events = star.with_car(rentals, cars.dropna(subset="make")).select(
        "customer_id", *order
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_make"))
    return (
        Sequences.of(stage(events.distinct()), "customer_id", order)
        .with_preceding("previous", struct("make", "start_date"))
        .rows()
        .filter(isnotnull("previous"))
        .groupBy(col("previous.make").alias("from_make"), col("make").alias("to_make"))
        .agg(
            count("*").alias("transitions"),
            avg(datediff("start_date", "previous.start_date")).alias("avg_gap_days"),
        )
        .withColumn("share", col("transitions") / outgoing_total)
        .select("from_make", "to_make", "transitions", "share", "avg_gap_days")
    )


def _distinct_bookings(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return rentals deduplicated across repeated fact rows and customer versions."""
    rentals = star.customer_rentals(
        facts, customer_dim, calendar, "rental_id", "end_date_key"
    )
    dated = star.with_date(rentals, calendar, "end_date")
    return dated.select("customer_id", "rental_id", "start_date", "end_date").distinct()
