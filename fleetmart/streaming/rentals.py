"""Streaming jobs for the rental feed. Results are independent of arrival order and batch size.

Rentals can arrive up to a year late and must not be dropped, so no watermark can be used to evict
state. Running aggregates are therefore kept in the output tables instead of the state store.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.dates import parse_date
from fleetmart.loading.deliveries import filter_by_batch_dates
from fleetmart.loading.facts import build_facts
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import (
    filter_complete_rentals,
    rental_total_amount,
    flatten_rentals,
    is_complete,
)
from fleetmart.sources.rollup import DEFAULT_BUCKETS, Rollup
from fleetmart.sources.versioned import VersionedTable
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming.sinks import AVAILABLE_NOW_TRIGGER, Trigger, write_batches

LATE_ARRIVAL_THRESHOLD_DAYS = 7

# Alert when a location has at least this many records in a day and more than 10% are invalid.
MIN_RECORDS_FOR_ALERT = 20
RECORDS_PER_ALLOWED_ERROR = 10

_LATEST_FIELDS = (
    "record_no",
    "customer_id",
    "start_date",
    "end_date",
    "pickup_location",
    "amount",
    "quantity",
)


def start_fact_load(
    feed: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append facts to ``rentals_fact``, joining each micro-batch to the latest dimensions.

    This replaces the daily fact load, and each fact keeps its ``record_no``. A date partition
    written by several micro-batches is compacted once a later date has been loaded.
    """
    table = warehouse.table("rentals_fact")

    def append_facts(rentals: DataFrame, **notes) -> None:
        _compact_past_partitions(table)
        dimensions = Dimensions.read(warehouse.read)
        table.append(
            build_facts(rentals, dimensions, ("record_no", "batch_date")), **notes
        )

    return write_batches(flatten_rentals(feed), table, append_facts, trigger)


def latest_rentals(warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS) -> Rollup:
    """Return the rollup of each rental's latest complete record and delivery count."""

    def deduplicate(records: DataFrame) -> DataFrame:
        return (
            records.groupBy("rental_id")
            .agg(
                max_by(struct(*_LATEST_FIELDS), "record_no").alias("latest"),
                F.sum("deliveries").alias("deliveries"),
                F.min("first_batch_date").alias("first_batch_date"),
            )
            .select("rental_id", "latest.*", "deliveries", "first_batch_date")
        )

    return Rollup(warehouse.table("latest_rentals"), deduplicate, "rental_id", buckets)


def start_latest_rentals(
    feed: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Upsert complete records into ``latest_rentals``; older records never overwrite newer ones.

    After each micro-batch, the table has one row per ``rental_id``. IDs are distributed across
    ``buckets`` partitions, and only the affected partitions are rewritten.
    """
    records = filter_complete_rentals(flatten_rentals(feed)).select(
        "rental_id",
        *_LATEST_FIELDS,
        lit(1).alias("deliveries"),
        col("batch_date").alias("first_batch_date"),
    )
    rollup = latest_rentals(warehouse, buckets)
    return write_batches(records, rollup.table, rollup.merge, trigger)


def start_location_revenue(
    feed: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``location_revenue`` by start date and raw pickup location.

    Late-arriving rentals are aggregated in separate columns.
    """
    is_late = datediff("batch_date", "start_date") > LATE_ARRIVAL_THRESHOLD_DAYS
    measures = {
        "rental_count": (~is_late).cast("int"),
        "revenue": when(is_late, 0.0).otherwise(rental_total_amount()),
        "late_count": is_late.cast("int"),
        "late_revenue": when(is_late, rental_total_amount()).otherwise(0.0),
    }
    keys = ("start_date", "pickup_location")
    records = (
        filter_complete_rentals(flatten_rentals(feed))
        .withColumn("start_date", parse_date(col("start_date")))
        .filter(isnotnull("start_date"))
        .withColumns(measures)
        .select(*keys, *measures)
    )
    rollup = Rollup(
        warehouse.table("location_revenue"), lambda df: _sum_by_keys(df, keys)
    )
    return write_batches(records, rollup.table, rollup.merge, trigger)


def start_feed_health(
    feed: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``feed_health`` by batch date and raw pickup location.

    Each row holds total and invalid record counts and an ``alert`` flag.
    """
    has_valid_dates = parse_date(col("end_date")) >= parse_date(col("start_date"))
    keys = ("batch_date", "pickup_location")
    records = flatten_rentals(feed).select(
        *keys,
        lit(1).alias("records"),
        (~is_complete()).cast("int").alias("incomplete"),
        (is_complete() & ~has_valid_dates.eqNullSafe(True))
        .cast("int")
        .alias("bad_dates"),
    )

    def aggregate_health(counts: DataFrame) -> DataFrame:
        total = col("records")
        errors = col("incomplete") + col("bad_dates")
        alert = (total >= MIN_RECORDS_FOR_ALERT) & (
            errors * RECORDS_PER_ALLOWED_ERROR > total
        )
        return _sum_by_keys(counts, keys).withColumn("alert", alert)

    rollup = Rollup(warehouse.table("feed_health"), aggregate_health)
    return write_batches(records, rollup.table, rollup.merge, trigger)


def _compact_past_partitions(facts: VersionedTable) -> None:
    write_counts = {
        day: count for day, count in facts.partitions().items() if day[0].isdigit()
    }
    to_compact = [
        date.fromisoformat(day)
        for day in sorted(write_counts)[:-1]
        if write_counts[day] > 1
    ]
    if to_compact:
        facts.replace_partitions(
            filter_by_batch_dates(facts.read(), to_compact), to_compact
        )


def _sum_by_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
