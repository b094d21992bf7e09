"""Row numbers, running totals and lag/lead lookups that avoid sorting a whole group in one task.

A window sorts each of its partitions in a single task. These operators instead split the sorted
rows into contiguous *slices*, process each slice, and propagate one small summary per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetmart.operators.joins import hot_key_condition, lookup_join
from fleetmart.sizes import hot_key_threshold
from fleetmart.sources.scratch import stage

_RANGE_COLUMN = "_range"
_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_GROUP_COLUMN = "_group"
_CARRIED_COLUMN = "_carried"
_UNSLICED = -1

# Slices are hash-partitioned, so the load is balanced only if each task gets several.
_SLICES_PER_HOT_KEY = 4


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, using an aggregate so each task shuffles one row per key."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by ``order_by``, which must have no ties."""
    positioned = _with_range_position(df, order_by)
    range_stats = (
        positioned.groupBy(_RANGE_COLUMN)
        .agg(F.min(_POSITION_COLUMN), count("*"))
        .collect()
    )
    offsets = [0] * (max((row[_RANGE_COLUMN] for row in range_stats), default=0) + 1)
    first_number = 1
    for range_id, first_position, row_count in sorted(range_stats):
        offsets[range_id] = first_number - first_position
        first_number += row_count
    row_number = expr(
        f"{_POSITION_COLUMN} + array({', '.join(map(str, offsets))})[{_RANGE_COLUMN}]"
    )
    return positioned.withColumn(output_col, row_number).drop(
        _RANGE_COLUMN, _POSITION_COLUMN
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
) -> DataFrame:
    """For each weight ``w``, add its inclusive running sum ``cumulative_w`` and ``total_w``.

    Sums are computed per group of ``keys``, or over all rows if ``keys`` is empty. Null keys are
    grouped like any other value. ``order_by`` must have no ties within a group.
    """
    group_key = struct(*keys) if keys else lit(0)
    sliced = _with_slice(df.withColumn(_GROUP_COLUMN, group_key), [*keys, *order_by])
    group_window = Window.partitionBy(_GROUP_COLUMN)
    slice_window = group_window.orderBy(_SLICE_COLUMN)
    offsets = (
        sliced.groupBy(_GROUP_COLUMN, _SLICE_COLUMN)
        .agg(*[F.sum(w).alias(w) for w in weights])
        .select(
            _GROUP_COLUMN,
            _SLICE_COLUMN,
            *[
                (F.sum(w).over(slice_window) - col(w)).alias(f"cumulative_{w}")
                for w in weights
            ],
            *[F.sum(w).over(group_window).alias(f"total_{w}") for w in weights],
        )
    )
    row_window = Window.partitionBy(_GROUP_COLUMN, _SLICE_COLUMN).orderBy(
        _POSITION_COLUMN
    )
    totals = {
        f"cumulative_{w}": col(f"cumulative_{w}") + F.sum(w).over(row_window)
        for w in weights
    }
    return (
        sliced.join(offsets, [_GROUP_COLUMN, _SLICE_COLUMN])
        .withColumns(totals)
        .drop(_GROUP_COLUMN, _SLICE_COLUMN, _POSITION_COLUMN)
    )


@dataclass(frozen=True)
class Sequences:
    """Skew-tolerant lag/lead lookups over the totally ordered rows of each non-null key.

    Only hot keys are split into slices. Without any, this is a plain window partitioned by key.
    """

    _rows: DataFrame
    _key: str
    _order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "Sequences":
        """Build sequences from ``df``. It is read several times, so stage it first if expensive."""
        is_hot_key = hot_key_condition(df, [key])
        if is_hot_key is not None:
            sliced = _with_slice(df.filter(is_hot_key), [key, *order_by]).drop(
                _POSITION_COLUMN
            )
            df = (
                df.filter(~is_hot_key)
                .withColumn(_SLICE_COLUMN, lit(_UNSLICED))
                .unionByName(sliced)
            )
        return cls(df, key, order_by)

    def with_preceding(self, output_col: str, value: Column) -> "Sequences":
        """Add the nearest non-null ``value`` from preceding rows with the same key."""
        return self._with_nearest(output_col, value, asc, max_by)

    def with_following(self, output_col: str, value: Column) -> "Sequences":
        """Add the nearest non-null ``value`` from following rows with the same key."""
        return self._with_nearest(output_col, value, desc, min_by)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def _with_nearest(
        self, output_col: str, value: Column, sort_fn, boundary_agg
    ) -> "Sequences":
        def last_non_null(
            column: Column, partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(*map(sort_fn, order_by))
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return last(column, ignorenulls=True).over(preceding_window)

        df = self._rows
        key = self._key
        order_by = self._order
        if _SLICE_COLUMN not in df.columns:
            return replace(
                self,
                _rows=df.withColumn(output_col, last_non_null(value, [key], order_by)),
            )

        boundary_value = boundary_agg(value, when(value.isNotNull(), struct(*order_by)))
        carryover = (
            df.filter(col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(key, _SLICE_COLUMN)
            .agg(boundary_value.alias(_CARRIED_COLUMN))
            .withColumn(
                _CARRIED_COLUMN,
                last_non_null(col(_CARRIED_COLUMN), [key], [_SLICE_COLUMN]),
            )
        )
        joined = lookup_join(df, stage(carryover), [key, _SLICE_COLUMN], "left")
        nearest_value = coalesce(
            last_non_null(value, [key, _SLICE_COLUMN], order_by), _CARRIED_COLUMN
        )
        return replace(
            self,
            _rows=joined.withColumn(output_col, nearest_value).drop(_CARRIED_COLUMN),
        )


def _with_slice(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add each row's position and slice id. No slice exceeds the hot key row threshold."""
    slice_size = max(1, hot_key_threshold(df.sparkSession) // _SLICES_PER_HOT_KEY)
    return (
        _with_range_position(df, order_by)
        .selectExpr("*", f"{_POSITION_COLUMN} div {slice_size} AS {_SLICE_COLUMN}")
        .drop(_RANGE_COLUMN)
    )


def _with_range_position(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add the range partition id and an increasing position, consecutive within each partition.

    Spark resamples range boundaries on every action, so the result is staged to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        _RANGE_COLUMN: spark_partition_id(),
        _POSITION_COLUMN: monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(position_cols))
