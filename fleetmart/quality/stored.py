"""Data quality checks for the stored star schema, since file formats do not enforce constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, when

from fleetmart.functions import measures
from fleetmart.functions.logic import all_of, any_of, matching_condition_names
from fleetmart.loading.history import with_previous_version
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.profiling import union_all
from fleetmart.operators.quantiles import lower_medians, compute_value_ranks
from fleetmart.schemas import TRACKED_FIELDS
from fleetmart.sources.scratch import stage
from fleetmart.star import with_period

PRIMARY_KEYS = {
    "location_dim": "location_key",
    "car_dim": "car_key",
    "date_dim": "date_key",
    "customer_dim": "customer_key",
    "rentals_fact": "rental_id",
}

# Business keys must be unique and not null. SCD2 versions share an id, so customer uniqueness
# only applies to current versions.
BUSINESS_KEYS = {
    "location_dim": "location_id",
    "car_dim": "car_id",
    "date_dim": "date",
    "customer_dim": "customer_id",
}

FOREIGN_KEYS = {
    "customer_key": "customer_dim",
    "car_key": "car_dim",
    "pickup_location_key": "location_dim",
    "dropoff_location_key": "location_dim",
    "start_date_key": "date_dim",
    "end_date_key": "date_dim",
}

# Slightly above the maximum rounding error of half a cent.
MONEY_TOLERANCE = 0.006

OUTLIER_DEVIATIONS = 6


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``violations`` of each declared constraint on the five star schema tables."""
    key_violations = [
        _count_key_violations(tables[table], table) for table in PRIMARY_KEYS
    ]
    return union_all([*key_violations, count_orphaned_facts(tables)])


def find_history_violations(customer_dim: DataFrame) -> DataFrame:
    """Find customers with gaps, overlaps, redundant versions, bad flags or not exactly one current row."""
    previous = col("previous")
    effective_date = col("effective_date")
    has_previous = previous.isNotNull()
    previous_end = previous["end_date"]
    is_unchanged = all_of(
        previous[name].eqNullSafe(col(name)) for name in TRACKED_FIELDS
    )
    violations = {
        "gap_count": previous_end < effective_date,
        "overlap_count": has_previous
        & (previous_end.isNull() | (previous_end > effective_date)),
        "redundant_count": has_previous & is_unchanged,
        "flag_errors": ~col("is_current").eqNullSafe(isnull("end_date")),
    }
    return (
        with_previous_version(customer_dim, "end_date", *TRACKED_FIELDS)
        .rows()
        .groupBy("customer_id")
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
        .filter(
            (col("current_rows") != 1) | any_of(col(name) > 0 for name in violations)
        )
    )


def find_implausible_facts(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count fact rows with out-of-range values or inconsistent measures per rental id and rule."""
    amount = col("amount")
    quantity = col("quantity")
    days = col("rental_duration_days")
    total = col("total_rental_amount")
    expected_days = measures.rental_duration_days(col("start_date"), col("end_date"))
    expected_daily_amount = when(days > 0, total / days).otherwise(0.0)

    def exceeds_tolerance(actual: Column, expected: Column) -> Column:
        return F.abs(actual - expected) > MONEY_TOLERANCE

    rules = {
        "amount_not_positive": amount <= 0,
        "quantity_not_positive": quantity <= 0,
        "negative_duration": days < 0,
        "wrong_duration": days != expected_days,
        "wrong_total": exceeds_tolerance(
            total, measures.total_rental_amount(amount, quantity)
        ),
        "wrong_daily": exceeds_tolerance(
            col("average_daily_rental_amount"), expected_daily_amount
        ),
        "wrong_long_flag": col("is_long_rental") != measures.is_long_rental(days),
    }
    return (
        with_period(facts, calendar, "left")
        .filter(any_of(rules.values()))
        .select("rental_id", explode(matching_condition_names(rules)).alias("rule"))
        .groupBy("rental_id", "rule")
        .agg(count("*").alias("fact_rows"))
    )


def find_rate_outliers(
    facts: DataFrame, mad_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find daily rates more than ``mad_threshold`` median absolute deviations from the car's median.

    The median and MAD are both exact. The MAD reuses the rate counts computed for the median, so
    the facts are scanned only twice and never shuffled. Cars with a MAD of zero have no outliers.
    """
    rates = facts.filter("amount > 0 AND rental_duration_days > 0").selectExpr(
        "rental_id", "car_key", "amount / rental_duration_days AS daily_rate"
    )
    abs_deviation = F.abs(col("daily_rate") - col("median_rate"))
    ranked_rates = compute_value_ranks(rates, ["car_key"], "daily_rate")
    medians = stage(
        lower_medians(ranked_rates).selectExpr("car_key", "daily_rate AS median_rate")
    )
    rates_with_median = lookup_join(
        ranked_rates.select("car_key", "daily_rate", "equal"), medians, "car_key"
    )
    mad_by_car = lower_medians(
        compute_value_ranks(
            rates_with_median.withColumn("median_deviation", abs_deviation),
            ["car_key", "median_rate"],
            "median_deviation",
            weight="equal",
        )
    )
    nonzero_mad = stage(mad_by_car.filter(col("median_deviation") > 0))
    return (
        lookup_join(rates, nonzero_mad, "car_key")
        .filter(abs_deviation > mad_threshold * col("median_deviation"))
        .select(*rates.columns, "median_rate", "median_deviation")
    )


def _count_key_violations(df: DataFrame, table: str) -> DataFrame:
    """Count a table's primary key, unique and not-null violations in a single pass."""
    primary_key = PRIMARY_KEYS[table]
    count_exprs = {
        ("primary_key", primary_key): f"count(*) - count(DISTINCT {primary_key})"
    }
    if business_key := BUSINESS_KEYS.get(table):
        current_key = (
            f"if(is_current, {business_key}, NULL)"
            if table == "customer_dim"
            else business_key
        )
        count_exprs["unique", business_key] = (
            f"count({current_key}) - count(DISTINCT {current_key})"
        )
        count_exprs["not_null", business_key] = f"count(*) - count({business_key})"
    return _aggregate_violations(df, table, count_exprs)


def count_orphaned_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations of all six foreign keys in one pass, pre-aggregating to avoid join skew."""
    fact_keys = tables["rentals_fact"].unpivot([], list(FOREIGN_KEYS), "role", "key")
    dim_keys = union_all(
        tables[table].select(
            explode(
                lit(
                    [
                        name
                        for name, ref_table in FOREIGN_KEYS.items()
                        if ref_table == table
                    ]
                )
            ),
            col(PRIMARY_KEYS[table]).alias("key"),
        )
        for table in BUSINESS_KEYS
    ).toDF("role", "key")
    key_counts = fact_keys.dropna().groupBy("role", "key").count()
    count_exprs = {
        (
            "foreign_key",
            column,
        ): f"coalesce(sum(count) FILTER (WHERE role = '{column}'), 0)"
        for column in FOREIGN_KEYS
    }
    return _aggregate_violations(
        key_counts.join(dim_keys, dim_keys.columns, "left_anti"),
        "rentals_fact",
        count_exprs,
    )


def _aggregate_violations(
    df: DataFrame, table: str, count_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Evaluate the SQL aggregates in ``count_exprs`` and return one row per rule and column."""
    result_structs = ", ".join(
        f"('{table}', '{rule}', '{column}', {expr})"
        for (rule, column), expr in count_exprs.items()
    )
    violations = df.selectExpr(f"inline(array({result_structs}))")
    return violations.toDF("table_name", "rule", "column_name", "violations")
