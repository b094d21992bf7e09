"""Data quality checks on the source feeds, before any dimension lookups."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from fleetmart.functions.logic import any_of, matching_condition_names, sum_where
from fleetmart.functions.measures import cents
from fleetmart.loading.rentals import filter_complete_rentals, rental_total_amount
from fleetmart.operators.joins import filter_duplicate_keys
from fleetmart.operators.ordering import Sequences
from fleetmart.schemas import RENTAL_FIELDS, TRACKED_FIELDS


def profile_rentals(rentals: DataFrame) -> DataFrame:
    """Return null, blank, distinct and top-value counts per batch date and flattened field."""

    def build_field_struct(field: str) -> Column:
        is_text = RENTAL_FIELDS[field] == "string"
        text, number = (col(field), lit(None)) if is_text else (lit(None), col(field))
        return struct(
            lit(field).alias("field"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    is_not_null = isnotnull("text") | isnotnull("number")
    count = col("count")
    return (
        rentals.select(
            "batch_date", inline(array(*map(build_field_struct, RENTAL_FIELDS)))
        )
        .groupBy("batch_date", "field", "text", "number")
        .count()
        .groupBy("batch_date", "field")
        .agg(
            F.sum(count).alias("records"),
            sum_where(~is_not_null, count).alias("null_count"),
            sum_where(trim("text") == "", count).alias("blank_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
        )
    )


def find_duplicate_ids(rentals: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Find duplicate ids in the feeds and flag those whose records conflict.

    Rentals are compared across days. Customers may change daily, so they are compared within a day.
    """
    rental_attributes = [name for name in RENTAL_FIELDS if name != "rental_id"]
    return _find_duplicate_groups(
        rentals, "rental", ["rental_id"], rental_attributes
    ).union(
        _find_duplicate_groups(
            customer_feed, "customer", ["customer_id", "batch_date"], TRACKED_FIELDS
        )
    )


def rental_corrections(rentals: DataFrame) -> DataFrame:
    """Return the changed fields and revenue delta between a rental's consecutive complete records."""
    fields = [name for name in RENTAL_FIELDS if name != "rental_id"]
    change_conditions = {
        name: expr(f"record.{name} != previous.{name}") for name in fields
    }
    record = struct(
        "record_no", cents(rental_total_amount()).alias("cents"), *fields
    ).alias("record")
    duplicates = filter_duplicate_keys(rentals, ["rental_id"])
    records = filter_complete_rentals(duplicates).select(
        "record_no", "batch_date", "rental_id", record
    )
    return (
        Sequences.of(records, "rental_id", ["record_no"])
        .with_preceding("previous", col("record"))
        .rows()
        .filter(any_of(change_conditions.values()))
        .select(
            "record_no",
            "batch_date",
            "rental_id",
            col("previous.record_no").alias("previous_record_no"),
            array_join(matching_condition_names(change_conditions), ",").alias(
                "changed_fields"
            ),
            expr("record.cents - previous.cents AS change_cents"),
        )
    )


def _find_duplicate_groups(
    df: DataFrame, feed_name: str, keys: Sequence[str], attributes: Iterable[str]
) -> DataFrame:
    """Summarize groups of rows with duplicate ``keys``. The first key is the business id."""
    variants = (
        filter_duplicate_keys(df, keys)
        .groupBy(*keys, *attributes)
        .agg(
            F.min("batch_date").alias("first_batch_date"),
            F.count("*").alias("records"),
            F.max("record_no").alias("last_record_no"),
        )
    )
    return (
        variants.groupBy(
            lit(feed_name).alias("feed"), col(keys[0]).alias("business_id"), *keys[1:]
        )
        .agg(
            F.min("first_batch_date").alias("first_batch_date"),
            F.sum("records").alias("records"),
            F.count("*").alias("variants"),
            F.max("last_record_no").alias("last_record_no"),
            (F.count("*") > 1).alias("conflicting"),
        )
        .filter(col("records") > 1)
        .drop("batch_date")
    )
