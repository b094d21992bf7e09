"""Jobs that set up the warehouse and load the source feeds into it."""

import logging
import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmart import schemas, star
from fleetmart.analytics import revenue
from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import format_batch_date, resolve_batch_date
from fleetmart.loading import customers, daily, dimensions, facts, named
from fleetmart.loading.deliveries import (
    TableFeedSource,
    FileDeliveries,
    read_and_quarantine,
)
from fleetmart.loading.summary import RevenueSummary
from fleetmart.operators import profiling
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.plans import inputs
from fleetmart.sources.catalog import Namespace
from fleetmart.sources.connection import FolderTables
from fleetmart.sources.customer_csv import read_customers_csv
from fleetmart.sources.scratch import new_scratch_folder
from fleetmart.sources.warehouse import Warehouse, read_tables

log = logging.getLogger(__name__)


def warehouse_setup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    first_day: date = dimensions.DEFAULT_FIRST_DAY,
    last_day: date = dimensions.DEFAULT_LAST_DAY,
) -> DataFrame:
    """Recreate the star schema from the location and car lists, and describe its columns.

    If ``namespace`` is omitted, a unique one is generated so that a trial run overwrites nothing.
    """
    namespace = namespace or f"trial_{uuid.uuid4().hex}"
    reference_tables = read_tables(spark, data_dir, "location_list", "car_list")
    initial_dimensions = dimensions.build_initial_dimensions(
        *reference_tables, first_day, last_day
    )
    location = target or new_scratch_folder(spark, "catalog")
    catalog_tables = dimensions.set_up_catalog(
        spark, namespace, location, initial_dimensions
    )
    return profiling.describe_columns(catalog_tables)


def load_location_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new locations from the location list, and return the full dimension.

    Existing ids keep their surrogate keys and names, so stored facts stay valid and the load is
    idempotent.
    """
    warehouse = Warehouse(spark, data_dir, target)
    before = warehouse.read("location_dim")
    return _mark_inserted(
        dimensions.insert_new_locations(warehouse), before, "location_key"
    )


def load_car_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new cars from the car list, and return the full dimension.

    Existing ids keep their surrogate keys and values, so stored facts stay valid and the load is
    idempotent.
    """
    warehouse = Warehouse(spark, data_dir, target)
    before = warehouse.read("car_dim")
    return _mark_inserted(dimensions.insert_new_cars(warehouse), before, "car_key")


def extend_date_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover every year in the rental feed, and return the added rows.

    A rental cannot be loaded if one of its dates is missing from the dimension.
    """
    warehouse = Warehouse(spark, data_dir, target)
    before = warehouse.read("date_dim")
    missing_dates = dimensions.missing_calendar_days(
        inputs.rentals(spark, data_dir), before
    )
    extended = warehouse.publish("date_dim", before.unionByName(missing_dates))
    return lookup_join(extended, before.select("date"), "date", "left_anti").select(
        *schemas.DATE_DIM
    )


def assign_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to all incoming customers missing from the dimension.

    Includes ids seen only on rentals, where a placeholder row would let those rentals load.
    """
    tables = read_tables(
        spark, data_dir, "customer_feed", "rental_feed", "customer_dim"
    )
    return customers.keys_for_unknown_customers(*tables)


def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as new, changed, unchanged or absent in the pending batches.

    This is a read-only preview. A spike in changes usually indicates a faulty export.
    """
    return customers.pending_changes(
        *read_tables(spark, data_dir, "customer_feed", "customer_dim")
    )


def customer_scd2_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Expire changed customer versions, insert new ones, and return the full SCD Type 2 history.

    Existing facts keep their historical name and contact details. Expirations and inserts are
    committed atomically, and rows without an id are written to ``refused_customers``.
    """
    warehouse = Warehouse(spark, data_dir, target)
    daily.catch_up_customer_dim(warehouse, warehouse.read("customer_feed"))
    return warehouse.read("customer_dim").select(*schemas.CUSTOMER_DIM)


def customer_merge_and_insert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Expire changed customer versions, then insert every feed row, changed or not.

    Intended for comparison with a warehouse loaded by this merge-then-insert pattern. It leaves
    unchanged customers with multiple current rows.
    """
    warehouse = Warehouse(spark, data_dir, target)
    feed = warehouse.read("customer_feed")
    daily.catch_up_customer_dim(warehouse, feed, customers.MERGE_THEN_INSERT)
    return warehouse.read("customer_dim").select(*schemas.CUSTOMER_DIM)


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer uploads to a landing zone and parse them into four named columns.

    Quoted fields may contain commas, quotes and line breaks. Header rows are not skipped and values
    are not trimmed.
    """
    return read_customers_csv(
        inputs.land_uploads(spark, data_dir, "customer_files")
    ).drop("position")


def read_rental_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the rental uploads to a landing zone, flatten them and quarantine corrupt files.

    An invalid value nulls only that field, and a corrupt file yields one ``corrupt`` row. Neither
    fails the read.
    """
    landing = inputs.land_uploads(spark, data_dir, "rental_files")
    quarantine = Warehouse(spark, data_dir, target).table("corrupt_files")
    return read_and_quarantine(landing, landing.days(), quarantine)


def load_rentals_fact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: str | None = None,
) -> DataFrame:
    """Append one or all rental batches to the fact table, and return the appended rows.

    ``batch_date`` is ``yyyymmdd``, or ``NA`` for today. For tables in other formats, call
    ``loading.facts.load_facts``.
    """
    tables = FolderTables(Warehouse(spark, data_dir, target))
    rentals = inputs.rentals(spark, data_dir)
    return facts.load_facts(spark, rentals, batch_date, tables, tables).facts


def warehouse_load_and_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    batch_date: str | None = None,
) -> DataFrame:
    """Load the feeds into the catalog tables, and run the standard reports on them.

    The star schema is copied from ``data_dir`` if the namespace lacks it. Loads all pending batches,
    or only ``batch_date`` (``yyyymmdd``, or ``NA`` for today). Returns rental count, revenue and mean
    duration per pickup location and per current customer name.
    """
    tables = Namespace(namespace or f"trial_{uuid.uuid4().hex}")
    if not tables.holds_star(spark):
        location = target or new_scratch_folder(spark, "catalog")
        named.copy_star_schema(Warehouse(spark, data_dir, data_dir), tables, location)
    feed_source = inputs.read_feeds(spark, data_dir)
    batch_dates = [resolve_batch_date(batch_date)] if batch_date else feed_source.days
    named.load_days(spark, tables, feed_source, batch_dates)
    table_names = ("rentals_fact", "location_dim", "customer_dim")
    return revenue.standard_reports(*[tables.read(spark, name) for name in table_names])


def daily_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_date: str | None = None,
) -> DataFrame:
    """Update the customer SCD2 dimension, then load each day's rentals against it.

    Loads all pending batches, or only ``batch_date`` (``yyyymmdd``, or ``NA`` for today). Reads back
    and returns the loaded facts, each with its customer id and that version's effective date.
    """
    warehouse = Warehouse(spark, data_dir, target)
    feed_source = inputs.read_feeds(spark, data_dir)
    if batch_date:
        daily.run_daily_load(warehouse, feed_source, batch_date)
    else:
        daily.catch_up(warehouse, feed_source)
    customer_dim = warehouse.read("customer_dim")
    versions = customer_dim.select("customer_key", "customer_id", "effective_date")
    return skew_join(warehouse.read_loaded_facts(), versions, "customer_key").select(
        "batch_date", "customer_id", "effective_date", *schemas.RENTALS_FACT
    )


def daily_load_from_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all uploads to landing zones, run the daily load, and return distinct loaded rentals.

    Runs the same end-to-end pipeline as ``fleetmart daily``, from raw CSV and JSON to the star schema.
    """
    warehouse = Warehouse(spark, data_dir, target)
    customer_landing, rental_landing = run_concurrently(
        spark,
        lambda: inputs.land_uploads(spark, data_dir, "customer_files"),
        lambda: inputs.land_uploads(spark, data_dir, "rental_files"),
    )
    rental_landing.open_days(customer_landing.days())
    quarantine = warehouse.table("corrupt_files")
    daily.catch_up(
        warehouse, FileDeliveries(customer_landing, rental_landing, quarantine)
    )
    columns = (
        "car_key",
        "pickup_location_key",
        "dropoff_location_key",
        "start_date_key",
        "end_date_key",
        "amount",
        "quantity",
        "total_rental_amount",
    )
    tables = warehouse.read_loaded_facts(), warehouse.read("customer_dim")
    loaded_facts = star.with_customer_id(*tables, "batch_date", "rental_id", *columns)
    return loaded_facts.select(
        "batch_date", "rental_id", "customer_id", *columns
    ).distinct()


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery in a scratch directory, and return a load summary per batch date.

    The latest batch fails after its customer write. It is then resumed from the committed state,
    ignoring files that no table version references, and finally rerun in full.
    """
    feed_source = inputs.read_feeds(spark, data_dir)
    earlier_dates = feed_source.days[:-1]
    latest_dates = feed_source.days[-1:]
    warehouse = Warehouse(spark, data_dir)
    daily.load_days(warehouse, feed_source, earlier_dates)
    for batch_date in latest_dates:
        failing_source = _FailingDeliveries(
            feed_source.customer_feed, feed_source.rental_feed
        )
        with suppress(InterruptedError):
            daily.run_daily_load(
                warehouse, failing_source, format_batch_date(batch_date)
            )
        for attempt in ("resuming", "repeating"):
            log.info("%s the load of %s", attempt, batch_date)
            warehouse = Warehouse(spark, data_dir, warehouse.target)
            daily.run_daily_load(warehouse, feed_source, format_batch_date(batch_date))
    return daily.daily_load_summary(warehouse, feed_source.days)


def revenue_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge incoming batches into the stored daily revenue summary, creating it if needed.

    Keeps dashboards current without rescanning old facts. Merging a batch is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, target)
    summary = RevenueSummary(warehouse.table("revenue_summary"))
    summary.refresh(warehouse, inputs.rentals(spark, data_dir))
    return summary.read()


def rentals_wide_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalised table partitioned by month.

    Intended for tools that cannot join. Overwrites any earlier export. Each fact produces one row,
    with nulls for unmatched keys.
    """
    table_names = (
        "rentals_fact",
        "customer_dim",
        "car_dim",
        "location_dim",
        "date_dim",
    )
    wide_rentals = star.denormalise_rentals(*read_tables(spark, data_dir, *table_names))
    # Rebalance to write few files per month and to split any month too large for one task.
    by_month = wide_rentals.hint("rebalance", "start_month")
    return Warehouse(spark, data_dir, target).publish("rentals_wide", by_month)


class _FailingDeliveries(TableFeedSource):
    """Feed source that fails on reading rentals, between a load's customer and fact writes."""

    def rentals(self, days: Sequence[date]) -> DataFrame:
        raise InterruptedError("rehearsed failure before the fact write")


def _mark_inserted(dimension: DataFrame, before: DataFrame, key: str) -> DataFrame:
    existing_keys = before.select(key, lit(False).alias("inserted"))
    return lookup_join(dimension, existing_keys, key, "left").fillna(True, "inserted")
