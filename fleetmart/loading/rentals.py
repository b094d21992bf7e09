"""Row-level transformations for the rental feed: flattening, validation and measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetmart.functions import measures
from fleetmart.functions.dates import parse_date
from fleetmart.functions.logic import all_not_null
from fleetmart.schemas import RENTAL_FIELDS, RENTAL_NESTED_FIELDS


def flatten_rentals(feed: DataFrame) -> DataFrame:
    """Flatten nested fields into top-level columns. A null struct yields nulls for its fields."""
    return feed.select(
        *[
            f"{name}.*" if name in RENTAL_NESTED_FIELDS else name
            for name in feed.columns
        ]
    )


def is_complete() -> Column:
    """Check that all eleven flattened fields are non-null. Empty strings and outliers pass."""
    return all_not_null(RENTAL_FIELDS)


def filter_complete_rentals(rentals: DataFrame) -> DataFrame:
    """Return the flattened rentals in which all eleven fields are non-null."""
    return rentals.filter(is_complete())


def rental_total_amount() -> Column:
    """Compute the total amount of a flattened rental from its amount and quantity."""
    return measures.total_rental_amount(col("amount"), col("quantity"))


def with_measures(rentals: DataFrame) -> DataFrame:
    """Add the four fact table measures to flattened rentals."""
    return with_amounts(with_duration(rentals))


def with_duration(rentals: DataFrame) -> DataFrame:
    """Add ``rental_duration_days``, which is null if either date cannot be parsed."""
    start = parse_date(col("start_date"))
    end = parse_date(col("end_date"))
    return rentals.withColumn(
        "rental_duration_days", measures.rental_duration_days(start, end)
    )


def with_amounts(rentals: DataFrame) -> DataFrame:
    """Add the three measures derived from amount, quantity and duration."""
    days = col("rental_duration_days")
    total = rental_total_amount()
    return rentals.withColumns(
        {
            "total_rental_amount": total,
            "average_daily_rental_amount": measures.average_daily_rental_amount(
                total, days
            ),
            "is_long_rental": measures.is_long_rental(days),
        }
    )
