"""Rental measures and conversion of amounts to integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, rint, when

LONG_RENTAL_DAYS = 7


def rental_duration_days(start: Column, end: Column) -> Column:
    """Return the days from start to end: 0 for a same-day rental, negative if end is earlier."""
    return datediff(end, start)


def total_rental_amount(amount: Column, quantity: Column) -> Column:
    """Return the total price for all cars. ``amount`` already covers the full rental period."""
    return amount * quantity


def average_daily_rental_amount(total: Column, days: Column) -> Column:
    """Return the amount per day, rounded half away from zero to cents; 0 unless ``days`` > 0."""
    daily_amount = total / days
    rounded = coalesce(_fast_path_cents(daily_amount) / 100, F.round(daily_amount, 2))
    return when(days > 0, rounded).otherwise(0.0)


def is_long_rental(days: Column, threshold: int = LONG_RENTAL_DAYS) -> Column:
    """Return whether the rental exceeds ``threshold`` days; false if the duration is null."""
    return coalesce(days > threshold, lit(False))


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding its decimal representation half away from zero.

    Sums of cents are exact regardless of summation order.
    """
    return coalesce(
        _fast_path_cents(amount), (amount.cast("decimal(20, 2)") * 100).cast("bigint")
    )


def _fast_path_cents(amount: Column) -> Column:
    """Round to cents with floating-point arithmetic, returning null where that could be wrong.

    Only very large amounts and those near a half-cent boundary (1.005 is stored just below it) fall
    back to Spark's rounding, which converts every number to a string and is much slower.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    return when(
        (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e12),
        rounded.cast("bigint"),
    )
