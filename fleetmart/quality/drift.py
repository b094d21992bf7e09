"""Distribution drift between each daily rental batch and the stored facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from fleetmart import star
from fleetmart.loading.rentals import with_duration
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordering import running_totals
from fleetmart.sources.scratch import stage

TEXT_FIELDS = {"make": "make", "pickup_location": "pickup_location"}
NUMBER_FIELDS = {
    "amount": "amount",
    "quantity": "quantity",
    "duration": "rental_duration_days",
}


def distribution_drift(
    rentals: DataFrame, facts: DataFrame, cars: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return feed and stored non-null counts and the exact ``distance`` per batch date and field.

    Uses total variation distance for text fields and Kolmogorov-Smirnov distance for numeric fields,
    or null if either side has no values. Both only need evaluating at values present in the batch,
    so the stored values are ranked once, in partitions, rather than once per batch date.
    """
    enriched_facts = star.with_location_name(
        star.with_car(facts, cars, "left"), locations, how="left"
    )
    feed_counts = stage(_value_counts(with_duration(rentals), "feed", "batch_date"))
    stored_counts = stage(
        _value_counts(enriched_facts, "stored")
        .unionByName(feed_counts.select("field", "value", lit(0).alias("stored")))
        .groupBy("field", "value")
        .agg(F.sum("stored").alias("stored"))
    )
    joined_counts = lookup_join(
        running_totals(feed_counts, ["batch_date", "field"], ["value"], ["feed"]),
        stage(running_totals(stored_counts, ["field"], ["value"], ["stored"])),
        ["field", "value"],
    )

    def share_diff(count_template: str) -> Column:
        shares = (
            f"try_divide({count_template.format(side)}, total_{side})"
            for side in ("feed", "stored")
        )
        return expr(" - ".join(shares))

    tv_distance = F.sum((share_diff("{0}") + F.abs(share_diff("{0}"))) / 2)
    ks_distance = F.max(
        greatest(
            F.abs(share_diff("cumulative_{0}")),
            F.abs(share_diff("cumulative_{0} - {0}")),
        )
    )
    return joined_counts.groupBy("batch_date", "field").agg(
        F.max("total_feed").alias("feed_values"),
        F.max("total_stored").alias("stored_values"),
        when(col("field").isin(*TEXT_FIELDS), tv_distance)
        .otherwise(ks_distance)
        .alias("distance"),
    )


def _value_counts(df: DataFrame, count_column: str, *group_columns: str) -> DataFrame:
    """Count rows per ``field`` and ``value``. Nulls count as 0, so all-null fields still appear."""

    def build_field_struct(field: str, column: str) -> str:
        text, number = (column, "NULL") if field in TEXT_FIELDS else ("NULL", column)
        value = f"named_struct('text', string({text}), 'number', double({number}))"
        return f"named_struct('field', '{field}', 'value', {value}, 'present', isnotnull({column}))"

    field_structs = ", ".join(
        build_field_struct(*entry) for entry in (TEXT_FIELDS | NUMBER_FIELDS).items()
    )
    unpivoted = df.selectExpr(*group_columns, f"inline(array({field_structs}))")
    return unpivoted.groupBy(*group_columns, "field", "value").agg(
        count_if("present").alias(count_column)
    )
