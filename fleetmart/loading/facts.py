"""Fact load: validate rentals, resolve six keys, derive four measures and drop unresolved rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import is_in_dates, resolve_batch_date
from fleetmart.loading import lookups
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import (
    filter_complete_rentals,
    is_complete,
    with_amounts,
    with_duration,
)
from fleetmart.operators.joins import lookup_join, with_known_size
from fleetmart.operators.profiling import row_counts
from fleetmart.operators.scd2 import get_current_versions
from fleetmart.schemas import RENTALS_FACT
from fleetmart.sizes import is_auto_broadcast
from fleetmart.sources.connection import Tables
from fleetmart.sources.scratch import stage

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Columns carried through the customer lookup along with the keys. The rest are derived from these.
_FACT_INPUTS = ("rental_id", "amount", "quantity", "rental_duration_days")

# Maps each load count to a SQL expression for one record's contribution.
_LOAD_COUNTS = {
    "rows_read": "1",
    "rows_invalid": "if(valid, 0, 1)",
    "rows_valid": "if(valid, 1, 0)",
    "rows_after_car": "if(valid, after_car, 0)",
    "rows_after_lookups": "if(valid, joined, 0)",
    "rows_unresolved": "if(valid, joined - facts, 0)",
    "rows_loaded": "if(valid, facts, 0)",
} | {
    f"null_{role.key}": f"if(valid AND {role.matches} = 0, joined, 0)"
    for role in lookups.ROLES
}

# SQL predicates for the load counts that can be computed from the lookup output.
_POST_LOOKUP_COUNTS = {
    "rows_after_lookups": "true",
    "rows_unresolved": " OR ".join(f"{role.key} IS NULL" for role in lookups.ROLES),
    "rows_loaded": " AND ".join(f"{role.key} IS NOT NULL" for role in lookups.ROLES),
} | {f"null_{role.key}": f"{role.key} IS NULL" for role in lookups.ROLES}


@dataclass(frozen=True)
class FactBatch:
    """Rental lookup results, staged once in a narrow table and reused for facts and load counts."""

    _resolved: DataFrame
    _delivered: list[Row]

    @classmethod
    def resolve(
        cls, rentals: DataFrame, dimensions: Dimensions, by_day: bool
    ) -> "FactBatch":
        """Resolve keys for flattened rentals and stage the result in the current scratch directory.

        ``by_day`` clusters rows by batch date for a date-partitioned target. Rentals are shuffled
        at most once: if the customer join needs a shuffle, rows are only sorted within partitions.
        """
        # Strict parsing is unnecessary: only rentals with both dates in date_dim become facts.
        duration_days = F.expr(
            "datediff(try_cast(end_date AS date), try_cast(start_date AS date))"
        )
        valid_df = filter_complete_rentals(rentals).withColumn(
            "rental_duration_days", duration_days
        )

        def resolve_and_stage() -> DataFrame:
            keyed_df = lookups.with_dimension_keys(
                valid_df, dimensions, ["batch_date", *_FACT_INPUTS]
            )
            projected_df = keyed_df.drop("customer_id")
            if not by_day:
                return stage(projected_df)
            if is_auto_broadcast(dimensions.candidates(lookups.CUSTOMER)):
                return stage(projected_df.hint("rebalance", "batch_date"))
            return stage(projected_df.sortWithinPartitions("batch_date"))

        resolved_df, input_counts = run_concurrently(
            rentals.sparkSession,
            resolve_and_stage,
            lambda: _compute_input_counts(rentals, dimensions).collect(),
        )
        return cls(resolved_df, sorted(input_counts))

    def facts(self, carry: Sequence[str] = ("batch_date",)) -> DataFrame:
        """Return the same rows as ``build_facts``, using the staged lookup results."""
        return project_facts(
            with_amounts(lookups.filter_resolved_rentals(self._resolved)), carry
        )

    def report_counts(self) -> list[Row]:
        """Log and return the same rows as ``compute_load_counts``, sorted by batch date."""
        agg_exprs = [
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in _POST_LOOKUP_COUNTS.items()
        ]
        count_rows = self._resolved.groupBy("batch_date").agg(*agg_exprs).collect()
        lookup_counts = {row.batch_date: row.asDict() for row in count_rows}
        zero_counts = dict.fromkeys(_POST_LOOKUP_COUNTS, 0)
        daily_counts = [
            row.asDict() | lookup_counts.get(row.batch_date, zero_counts)
            for row in self._delivered
        ]
        for counts in daily_counts:
            log.info("load counts: %s", " ".join(f"{k}={v}" for k, v in counts.items()))
        return [Row(**counts) for counts in daily_counts]


@dataclass(frozen=True)
class FactLoadReport:
    """Result of a fact load: dimension sizes, daily load counts, appended facts and a preview."""

    dimension_rows: dict[str, int]
    days: list[Row]
    facts: DataFrame
    preview: list[Row]

    @property
    def rows_loaded(self) -> int:
        """Total number of fact rows appended across all batch dates."""
        return sum(counts.rows_loaded for counts in self.days)


def load_facts(
    spark: SparkSession,
    rentals: DataFrame,
    batch_date: str | None,
    source: Tables,
    target: Tables,
    store_batch_date: bool = True,
) -> FactLoadReport:
    """Build facts from flattened rentals and append them to ``rentals_fact``.

    ``batch_date`` selects one date (``yyyymmdd``), today (``NA``) or all dates (None). Dimensions
    are read from ``source`` as is; database tables are fetched only once. Nothing is written if no
    rental is loadable. Existing rows are not checked for duplicates; use the daily load for
    idempotent reruns. Disable ``store_batch_date`` for a fact table that has only the thirteen
    star schema columns.
    """
    if batch_date is not None:
        rentals = rentals.filter(
            is_in_dates("batch_date", [resolve_batch_date(batch_date)])
        )
    dimensions = Dimensions.read(lambda name: with_known_size(source.read(spark, name)))
    dimension_sizes, batch = run_concurrently(
        spark,
        lambda: log_dimension_sizes(dimensions),
        lambda: FactBatch.resolve(
            rentals, dimensions, by_day=store_batch_date and not batch_date
        ),
    )
    facts = batch.facts(("batch_date",) if store_batch_date else ())

    def preview_and_append() -> list[Row]:
        if preview := log_preview(facts):
            target.append(facts, "rentals_fact")
        return preview

    daily_counts, preview = run_concurrently(
        spark, batch.report_counts, preview_and_append
    )
    return FactLoadReport(dimension_sizes, daily_counts, facts, preview)


def build_facts(
    rentals: DataFrame,
    dimensions: Dimensions,
    carry: Sequence[str] = ("batch_date",),
    how: str = "inner",
) -> DataFrame:
    """Build one fact per complete flattened rental and combination of matching dimension rows.

    With ``how="left"``, rentals with no match in a dimension are kept with a null key.
    """
    valid_df = with_duration(filter_complete_rentals(rentals))
    keyed_df = lookups.with_dimension_keys(
        valid_df, dimensions, [*carry, *_FACT_INPUTS], how
    )
    return project_facts(with_amounts(keyed_df), carry)


def build_one_fact_per_rental(
    rentals: DataFrame, dimensions: Dimensions, carry: Sequence[str]
) -> DataFrame:
    """Build one fact per loadable flattened rental, using the highest matching key per lookup."""
    valid_df = with_duration(filter_complete_rentals(rentals))
    keyed_df = lookups.with_max_dimension_keys(
        valid_df, dimensions, [*carry, *_FACT_INPUTS]
    )
    return project_facts(with_amounts(keyed_df), carry)


def project_facts(rentals: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the ``carry`` columns, then the thirteen fact columns in schema order and types."""
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in RENTALS_FACT.items()
    ]
    return rentals.selectExpr(*carry, *cast_exprs)


def preview_facts(facts: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview of the facts, sorted by rental ID, then the other columns."""
    return facts.orderBy(*RENTALS_FACT).limit(num_rows)


def compute_load_counts(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count rows at each load stage, and rows missing each key (``null_<key>``), per batch date.

    All counts are computed in one pass from the data rather than from task metrics, so task
    retries cannot inflate them.
    """
    is_valid = is_complete().alias("valid")
    record_count = count("*").alias("records")
    return (
        lookups.aggregate_by_match_counts(rentals, dimensions, [is_valid], record_count)
        .withColumns(
            {
                "after_car": lookups.joined_row_count([lookups.CAR]),
                "joined": lookups.joined_row_count(),
                "facts": lookups.fact_count(),
            }
        )
        .groupBy("batch_date")
        .agg(
            *[
                F.expr(f"sum(records * {expr}) AS {name}")
                for name, expr in _LOAD_COUNTS.items()
            ]
        )
    )


def log_preview(facts: DataFrame) -> list[Row]:
    """Log and return up to ``PREVIEW_ROWS`` of the facts about to be written."""
    preview = facts.take(PREVIEW_ROWS)
    if preview:
        log.info("about to write facts such as:\n%s", "\n".join(map(str, preview)))
    else:
        log.warning("no rental can be loaded; nothing is written")
    return preview


def log_dimension_sizes(dimensions: Dimensions) -> dict[str, int]:
    """Log and return the number of cars, locations, calendar days and current customers."""
    tables = {
        "car_dim": dimensions.cars,
        "location_dim": dimensions.locations,
        "date_dim": dimensions.calendar,
        "current_customers": get_current_versions(dimensions.customers),
    }
    dimension_sizes = dict(row_counts(tables).collect())
    log.info("dimension rows: %s", dimension_sizes)
    return dimension_sizes


def _compute_input_counts(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute daily load counts through the car lookup, pre-aggregating by car before the join."""
    car_role = lookups.CAR
    counts_by_car = rentals.groupBy(
        "batch_date", is_complete().alias("valid"), *car_role.fields
    ).count()
    input_count_exprs = {
        name: expr
        for name, expr in _LOAD_COUNTS.items()
        if name not in _POST_LOOKUP_COUNTS
    }
    return (
        lookup_join(
            counts_by_car, dimensions.match_counts(car_role), car_role.fields, "left"
        )
        .withColumn("after_car", lookups.joined_row_count([car_role]))
        .groupBy("batch_date")
        .agg(
            *[
                F.expr(f"sum(count * {expr}) AS {name}")
                for name, expr in input_count_exprs.items()
            ]
        )
    )
