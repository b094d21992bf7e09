"""Streaming jobs that consume the customer feed. Rows must arrive in ``batch_date`` order."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when
from pyspark.sql.streaming import StreamingQuery

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import date_literal
from fleetmart.loading import daily
from fleetmart.loading.deliveries import distinct_batch_dates
from fleetmart.loading.progress import Progress
from fleetmart.loading.rentals import filter_complete_rentals, flatten_rentals
from fleetmart.operators import scd2
from fleetmart.operators.joins import prefilter, skew_join
from fleetmart.sources.rollup import Rollup
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    is_last_committed_batch,
    write_batches,
)

MAX_WAIT_DAYS = 3

# Output tables for rentals that arrived before their customer record, keyed by status.
TABLES_BY_STATUS = {
    "released": "released_rentals",
    "expired": "expired_rentals",
    "waiting": "waiting_rentals",
}


def start_customer_history(
    feed: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Merge each micro-batch into ``customer_dim`` using the same rules as the daily load.

    A batch date must not be split across micro-batches.
    """
    table = warehouse.table("customer_dim")

    def merge_batch(rows: DataFrame, **notes) -> None:
        last_applied = max(Progress.of(warehouse).applied, default=date.min)
        daily.load_customers(
            warehouse,
            rows,
            _get_validated_batch_days(last_applied + timedelta(1), rows),
            **notes,
        )

    return write_batches(feed, table, merge_batch, trigger)


def start_awaiting_customers(
    rental_feed: DataFrame,
    customer_feed: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    waiting_days: int = MAX_WAIT_DAYS,
) -> StreamingQuery:
    """Buffer complete rentals with unknown customers until the customer arrives or they expire.

    Full records are written to the tables in ``TABLES_BY_STATUS``: released rentals are ready to
    load and expired rentals are quarantined. Only waiting rentals are reprocessed. They are stored
    in a table rather than per-customer state, so an unknown customer can have any number of them.

    A batch date may span several micro-batches. On the last day of its wait, a rental is marked
    expired but stays in the waiting table until a later date, as its customer may still arrive.
    """
    rentals = flatten_rentals(rental_feed)
    events = rentals.withColumn("is_rental", lit(True)).unionByName(
        customer_feed.select(
            "batch_date", "customer_id", lit(False).alias("is_rental")
        ),
        allowMissingColumns=True,
    )
    waiting_table = warehouse.table(TABLES_BY_STATUS["waiting"])
    arrivals = Rollup(
        warehouse.table("customer_arrivals"), _get_first_arrivals, "customer_id"
    )

    def record_arrivals(batch: DataFrame, batch_id: int) -> None:
        if not is_last_committed_batch(arrivals.table, batch_id):
            customers = batch.filter(~col("is_rental")).select(
                "customer_id", "batch_date"
            )
            arrivals.merge(
                customers.toDF("customer_id", "arrived_on"), batch_id=batch_id
            )

    def append_by_status(resolved: DataFrame, status: str, batch_id: int) -> None:
        table = warehouse.table(TABLES_BY_STATUS[status])
        if not is_last_committed_batch(table, batch_id):
            table.append(resolved.filter(col("status") == status), batch_id=batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current_ids = scd2.get_current_versions(warehouse.read("customer_dim")).select(
            "customer_id"
        )
        known_ids = prefilter(current_ids, batch, "customer_id").distinct()
        last_seen_date = date.fromisoformat(
            waiting_table.notes().get("today", str(date.min))
        )
        batch_dates, unmatched = run_concurrently(
            spark,
            lambda: _get_validated_batch_days(last_seen_date, batch),
            lambda: stage(skew_join(batch, known_ids, "customer_id", "left_anti")),
        )
        record_arrivals(unmatched, batch_id)

        pending = filter_complete_rentals(unmatched).select(*rentals.columns)
        if waiting_table.exists():
            pending = pending.unionByName(waiting_table.read().select(*rentals.columns))
        as_of = max(batch_dates, default=last_seen_date)
        classified = stage(_with_status(pending, arrivals.read(), as_of, waiting_days))
        is_timed_out = datediff(date_literal(as_of), "batch_date") > waiting_days
        is_resolved = is_timed_out | (col("status") == "released")
        resolved = classified.filter(is_resolved)
        statuses = ("released", "expired")
        run_concurrently(
            spark,
            *[
                partial(append_by_status, resolved, status, batch_id)
                for status in statuses
            ],
        )
        waiting_table.replace(
            classified.filter(~is_resolved), batch_id=batch_id, today=str(as_of)
        )

    return write_batches(events, waiting_table, process_batch, trigger)


def _get_first_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.min("arrived_on").alias("arrived_on"))


def _with_status(
    rentals: DataFrame, arrivals: DataFrame, as_of: date, max_days: int
) -> DataFrame:
    delay = datediff("arrived_on", "batch_date")
    is_overdue = datediff(date_literal(as_of), "batch_date") >= max_days
    status = (
        when(delay <= max_days, "released")
        .when(is_overdue, "expired")
        .otherwise("waiting")
    )
    return (
        skew_join(rentals, arrivals, "customer_id", "left")
        .filter(delay.isNull() | (delay > 0))
        .select(
            *rentals.columns,
            status.alias("status"),
            when(delay <= max_days, col("arrived_on")).alias("released_on"),
        )
    )


def _get_validated_batch_days(earliest: date, batch: DataFrame) -> list[date]:
    """Return the distinct batch dates, raising ``ValueError`` if any is before ``earliest``."""
    dates = distinct_batch_dates(batch)
    if dates and dates[0] < earliest:
        raise ValueError(
            f"rows of {dates[0]} arrived after the stream had moved on to {earliest}"
        )
    return dates
