"""Jobs that repair stored facts and the customer history, and query that history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import parse_batch_date
from fleetmart.loading import (
    backfill,
    corrections,
    daily,
    dimensions,
    history,
    orphans,
    retention,
)
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import Progress
from fleetmart.loading.rentals import rental_total_amount
from fleetmart.operators.joins import lookup_join
from fleetmart.plans import inputs
from fleetmart.schemas import CUSTOMER_DIM, RENTALS_FACT
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse, read_table, read_tables


def rentals_fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the rental feed into the fact table by rental id, so corrections replace old rows.

    The upsert is atomic and idempotent. Returns the full table with the ``action`` taken on each
    row; that column is not persisted.
    """
    warehouse = Warehouse(spark, data_dir, target)
    rentals = inputs.rentals(spark, data_dir)
    updates = stage(
        corrections.latest_updates(rentals, Dimensions.read(warehouse.read))
    )
    replaced = corrections.replace_rentals(warehouse, updates)
    return _facts_with_status(
        warehouse, corrections.with_actions(updates, replaced), "action", "kept"
    )


def rentals_fact_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the fact table by rental id, and report how many copies each rental had.

    Fixes batches that were appended twice and rentals loaded against two versions of a customer.
    """
    warehouse = Warehouse(spark, data_dir, target)
    deduplicated = stage(
        corrections.deduplicate_repeated_rentals(warehouse.read_facts())
    )
    corrections.replace_rentals(warehouse, deduplicated)
    return _facts_with_status(warehouse, deduplicated, "copies", 1)


def backfill_missed_day(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    missed: str = "20250226",
) -> DataFrame:
    """Backfill a missed batch, and return the records whose facts or customer change as a result.

    All pending batches other than ``missed`` (``yyyymmdd``) are loaded first. The resulting tables
    match loading every batch in order, except for the new surrogate keys.
    """
    warehouse = Warehouse(spark, data_dir, target)
    feed_source = inputs.read_feeds(spark, data_dir)
    missed_date = parse_batch_date(missed)
    loaded_dates = Progress.of(warehouse).loaded
    pending_dates = [
        day
        for day in feed_source.days
        if day != missed_date and day not in loaded_dates
    ]
    daily.load_days(warehouse, feed_source, pending_dates)
    affected_dates = sorted(
        {missed_date, *(day for day in feed_source.days if day > missed_date)}
    )
    before = Dimensions.read(warehouse.read, affected_dates)
    backfill.backfill_day(warehouse, feed_source, missed)
    after = Dimensions.read(warehouse.read, affected_dates)
    added_dates = [] if missed_date in loaded_dates else [missed_date]
    return backfill.changed_records(
        feed_source.rentals(affected_dates), before, after, added_dates
    )


def repair_orphan_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert a placeholder dimension row for each orphan foreign key in the facts, and list them.

    This stops reports from dropping those facts. Facts and existing dimension rows are unchanged.
    """
    return orphans.repair_orphans(Warehouse(spark, data_dir, target))


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = retention.DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the customer history with PII erased for customers inactive since the cutoff.

    All versions and keys are retained to preserve referential integrity. Returns the written copy,
    with the affected versions flagged as ``erased``.
    """
    return retention.erase_dormant(Warehouse(spark, data_dir, target), cutoff)


def rejected_rentals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every record the fact load rejects, with all its fields and rejection reasons.

    This prevents silent data loss, and ``replay_rejected_rentals`` can retry the records later.
    """
    quarantined = _quarantine(Warehouse(spark, data_dir, target))
    return quarantined.select(
        "record_no", "batch_date", "rental_id", "stage", "reasons"
    )


def replay_rejected_rentals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load pending customers, cars and locations, then replay the quarantined rentals.

    Recovers revenue from rentals rejected because of late-arriving dimensions. Rentals that are
    still unmatched stay in quarantine.
    """
    warehouse = Warehouse(spark, data_dir, target)
    if not warehouse.table("rejected_rentals").exists():
        _quarantine(warehouse)
    run_concurrently(
        spark,
        lambda: daily.catch_up_customer_dim(warehouse, warehouse.read("customer_feed")),
        lambda: dimensions.insert_new_cars(warehouse),
        lambda: dimensions.insert_new_locations(warehouse),
    )
    is_recovered = isnull("stage")
    return corrections.replay_quarantine(warehouse).select(
        "record_no",
        "batch_date",
        "rental_id",
        is_recovered.alias("recovered"),
        when(is_recovered, rental_total_amount()).alias("recovered_revenue"),
    )


def customer_history_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the history without duplicate versions, gaps or wrong flags, and rekey the facts.

    Afterwards every customer has exactly one current version, so loads neither drop nor duplicate
    their rentals.
    """
    repaired = history.repair_history(Warehouse(spark, data_dir, target))
    return repaired.select(*CUSTOMER_DIM, "merged_rows", "fact_rows")


def fact_point_in_time_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer version valid at each rental's start, alongside the one it was loaded with.

    Loads use the version that is current on the load date, which is wrong for late-arriving rentals.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
    return history.get_point_in_time_keys(*tables)


def customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of the customer dimension as of the start of each quarter.

    Supports historical queries without range joins on validity periods.
    """
    return history.build_quarterly_snapshots(
        *read_tables(spark, data_dir, "customer_dim", "date_dim")
    )


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history as a field-level change log.

    Shows whose email or phone changed and when, without manually comparing versions.
    """
    return history.get_attribute_changes(read_table(spark, data_dir, "customer_dim"))


def _facts_with_status(
    warehouse: Warehouse, changes: DataFrame, status_column: str, default
) -> DataFrame:
    """Return the stored facts with each rental's status from ``changes``, or ``default`` if absent."""
    facts = warehouse.read("rentals_fact").select(*RENTALS_FACT)
    joined = lookup_join(
        facts, changes.select("rental_id", status_column), "rental_id", "left"
    )
    return joined.fillna(default, status_column)


def _quarantine(warehouse: Warehouse) -> DataFrame:
    rentals = inputs.rentals(warehouse.spark, warehouse.source)
    rejected = corrections.rejected_rentals(rentals, Dimensions.read(warehouse.read))
    return warehouse.publish(
        "rejected_rentals", rejected.hint("rebalance", "batch_date")
    )
