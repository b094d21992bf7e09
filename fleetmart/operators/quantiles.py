"""Exact order statistics for groups too large for one task.

Spark's built-in ``percentile`` collects a group's distinct values in one buffer. This module
counts rows per distinct value first, then computes a distributed running total of the counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from fleetmart.operators.ordering import running_totals


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return rank statistics for each group and distinct non-null value.

    ``equal`` counts the group's rows with this value, ``below`` those with a smaller value, and
    ``size`` all with a non-null value. ``weight`` optionally names a frequency weight column.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else count("*")).alias("equal"))
    )
    return running_totals(counts, keys, [value_col], ["equal"]).select(
        *keys,
        value_col,
        "equal",
        (col("cumulative_equal") - col("equal")).alias("below"),
        col("total_equal").alias("size"),
    )


def lower_medians(ranks: DataFrame) -> DataFrame:
    """Return each group's keys, lower median and ``size`` from ``compute_value_ranks`` output."""
    return ranks.filter(_covers_position(floor((col("size") - 1) / 2))).drop(
        "equal", "below"
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``size`` and named percentiles, using linear interpolation."""

    def compute_percentile(fraction: float) -> Column:
        position = (col("size") - 1) * fraction
        lower = F.max(when(_covers_position(floor(position)), col(value_col)))
        upper = F.max(when(_covers_position(ceil(position)), col(value_col)))
        return lower + (upper - lower) * (position - floor(position))

    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys, "size")
        .agg(
            *[
                compute_percentile(fraction).alias(name)
                for name, fraction in fractions.items()
            ]
        )
    )


def _covers_position(position: Column) -> Column:
    """Check whether this value occupies the zero-based ``position`` in its sorted group."""
    return (col("below") <= position) & (position < col("below") + col("equal"))
