"""Date interval operators: occupancy, merging, overlap detection and as-of joins.

No operator compares periods pairwise. Each aggregates a key's rows by event date, so window sizes
are bounded by the number of dates rather than the number of rows.
Periods are defined by the date columns ``start_date`` and ``end_date``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from fleetmart.operators.joins import skew_join
from fleetmart.sources.scratch import stage


def occupancy(
    periods: DataFrame, keys: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Sum each weight over the active periods, per date range ``first_day`` to ``last_day``.

    Periods include both endpoints. The ranges span a key's earliest start to its latest end, and
    the sums are constant within each range.
    """

    def build_event(day: Column, sign: int) -> Column:
        deltas = [
            (weight.cast("bigint") * sign).alias(name)
            for name, weight in weights.items()
        ]
        return struct(day.alias("first_day"), *deltas)

    events = array(
        build_event(col("start_date"), 1), build_event(date_add("end_date", 1), -1)
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    return (
        periods.select(*keys, inline(events))
        .groupBy(*keys, "first_day")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            *keys,
            "first_day",
            date_sub(lead("first_day").over(window), 1).alias("last_day"),
            *[F.sum(name).over(window).alias(name) for name in weights],
        )
        .filter(isnotnull("last_day"))
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping periods (endpoints inclusive) and count them in ``periods``."""
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "start_date")
        .agg(F.max("end_date").alias("end_date"), count("*").alias("periods"))
        .withColumn("after_gap", col("start_date") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("periods").alias("periods"),
        )
        .drop("run")
    )


def find_overlaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that overlap others with the same key, along with their ``overlap_count``.

    Periods are end-exclusive and must not be empty. A period overlaps every period that starts
    before it ends, except itself and those that end on or before its start.
    """
    events = expr("stack(2, start_date, 1, 0, end_date, 0, 1) AS (day, starts, ends)")
    window = Window.partitionBy(*keys).orderBy("day")
    daily_counts = stage(
        periods.select(*keys, events)
        .groupBy(*keys, "day")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("started_before", F.sum("starts").over(window) - col("starts"))
        .withColumn("ended", F.sum("ends").over(window))
    )
    counts_at_end = daily_counts.filter("ends > 0").selectExpr(
        *keys, "day AS end_date", "started_before"
    )
    counts_at_start = daily_counts.filter("starts > 0").selectExpr(
        *keys, "day AS start_date", "ended"
    )
    candidates = skew_join(
        periods, counts_at_end.filter("started_before > 1"), [*keys, "end_date"]
    )
    return (
        skew_join(candidates, counts_at_start, [*keys, "start_date"], keys_like=periods)
        .selectExpr(*periods.columns, "started_before - ended - 1 AS overlap_count")
        .filter("overlap_count > 0")
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Add the ``value`` of the key's latest change on or before the row's ``day``, or null.

    ``changes`` must have at most one row per key and day. It is collected into one sorted array
    per key, so the join never fans out, and each row finds its entry by binary search.
    """
    timelines = (
        changes.groupBy(key)
        .agg(sort_array(collect_list(struct(day, value))).alias("timeline"))
        .selectExpr(key, f"timeline.{day} AS _days", f"timeline.{value} AS _values")
    )

    def advance_index(index: Column, exponent: Column) -> Column:
        probe = index + call_function("shiftleft", lit(1), exponent)
        return when(get("_days", probe) <= col(day), probe).otherwise(index)

    exponents = sequence(ceil(log2(array_size("_days"))).cast("int"), lit(0))
    latest_value = get("_values", aggregate(exponents, lit(-1), advance_index))
    return skew_join(df, timelines, key, "left").select(
        *df.columns, latest_value.alias(value)
    )
