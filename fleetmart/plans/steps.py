"""Daily load steps as standalone jobs, for inspecting their output on the pending batches.

In results with one row per source record, ``record_no`` identifies that record.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmart import schemas
from fleetmart.functions.dates import parse_date
from fleetmart.loading import daily, dimensions, facts, lookups, rentals
from fleetmart.loading.customers import CUSTOMER_HISTORY
from fleetmart.loading.deliveries import read_and_quarantine
from fleetmart.operators import profiling, scd2
from fleetmart.plans import inputs
from fleetmart.sources import customer_csv
from fleetmart.sources.connection import Connection
from fleetmart.sources.scratch import new_scratch_folder
from fleetmart.sources.warehouse import Warehouse, read_table, read_tables


def read_rentals_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read records from well-formed rental files, as the fact load receives them.

    Corrupt files are logged and quarantined in full in the ``corrupt_files`` table.
    """
    landing = inputs.land_uploads(spark, data_dir, "rental_files")
    quarantine = Warehouse(spark, data_dir, target).table("corrupt_files")
    records = read_and_quarantine(landing, landing.days(), quarantine)
    return records.filter(~col("corrupt")).drop("corrupt")


def read_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer files, including each row's position within its file."""
    return customer_csv.read_customers_csv(
        inputs.land_uploads(spark, data_dir, "customer_files")
    )


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "rentals_fact"
) -> DataFrame:
    """Read the full current state of a table, including all writes made by jobs."""
    return read_table(spark, data_dir, table)


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema in a new namespace, copy in its five tables and return row counts."""
    namespace = f"trial_{uuid.uuid4().hex}"
    location = new_scratch_folder(spark, "catalog")
    tables = {name: read_table(spark, data_dir, name) for name in schemas.STAR_TABLES}
    return profiling.row_counts(
        dimensions.set_up_catalog(spark, namespace, location, tables)
    )


def build_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the location dimension from the rental feed when there is no reference data."""
    return dimensions.infer_location_dim(inputs.rentals(spark, data_dir))


def build_car_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the car dimension from the rental feed when there is no reference data."""
    return dimensions.infer_car_dim(inputs.rentals(spark, data_dir))


def build_date_dim(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Bootstrap the date dimension with every day from the earliest to the latest rental date.

    Pass ``first_day`` or ``last_day`` so placeholder dates, such as 1970, do not extend the range.
    """
    return dimensions.infer_calendar_dim(
        inputs.rentals(spark, data_dir), first_day, last_day
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key and opening date of each new customer version."""
    dimension, candidates = _read_scd2_inputs(spark, data_dir)
    new_versions = scd2.build_new_versions(dimension, candidates, CUSTOMER_HISTORY)
    return new_versions.select("customer_key", "customer_id", "opened_on")


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored current versions that differ from the feed, with the first change date."""
    changes = scd2.detect_changes(*_read_scd2_inputs(spark, data_dir), CUSTOMER_HISTORY)
    return changes.select("customer_key", "customer_id", "changed_on").dropna(
        subset="changed_on"
    )


def scd2_close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions with the changed ones closed, without inserting new ones."""
    versions = scd2.close_versions(
        *_read_scd2_inputs(spark, data_dir), CUSTOMER_HISTORY
    )
    return versions.select(*schemas.CUSTOMER_DIM)


def scd2_insert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions plus the new ones, without closing any."""
    versions = scd2.insert_versions(
        *_read_scd2_inputs(spark, data_dir), CUSTOMER_HISTORY
    )
    return versions.select(*schemas.CUSTOMER_DIM)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated customer dimension with open and close dates, without publishing it."""
    tables = read_tables(spark, data_dir, "customer_dim", "customer_feed")
    return scd2.apply_feed(*tables, CUSTOMER_HISTORY)


def filter_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customer versions, which the fact load joins rentals to."""
    return scd2.get_current_versions(read_table(spark, data_dir, "customer_dim"))


def flatten_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incoming rentals with nested fields flattened into columns."""
    return inputs.rentals(spark, data_dir)


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rentals that have all eleven required fields."""
    return _read_valid_rentals(spark, data_dir)


def parse_rental_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rental's raw and parsed dates, with null where parsing fails."""
    parsed_dates = [
        parse_date(col(f"{bound}_date")).alias(f"{bound}_day")
        for bound in ("start", "end")
    ]
    return _read_valid_rentals(spark, data_dir).select(
        "record_no", "start_date", "end_date", *parsed_dates
    )


def rental_duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rental's duration in days, or null if a date cannot be parsed."""
    return _select_measures(
        spark, data_dir, "start_date", "end_date", "rental_duration_days"
    )


def total_rental_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rental's amount multiplied by its quantity."""
    return _select_measures(
        spark, data_dir, "amount", "quantity", "total_rental_amount"
    )


def average_daily_rental_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rental's average amount per day."""
    columns = (
        "total_rental_amount",
        "rental_duration_days",
        "average_daily_rental_amount",
    )
    return _select_measures(spark, data_dir, *columns)


def is_long_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each valid rental is longer than a week."""
    return _select_measures(spark, data_dir, "rental_duration_days", "is_long_rental")


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid rentals to current customer versions, returning every matching key."""
    return _lookup_role_key(spark, data_dir, lookups.CUSTOMER)


def lookup_car_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid rentals to cars on make, model and year, returning every matching key."""
    return _lookup_role_key(spark, data_dir, lookups.CAR)


def lookup_pickup_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid rentals to locations on pickup name, returning every matching key."""
    return _lookup_role_key(spark, data_dir, lookups.PICKUP)


def lookup_dropoff_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid rentals to locations on drop-off name, returning every matching key."""
    return _lookup_role_key(spark, data_dir, lookups.DROPOFF)


def lookup_start_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid rental's start date key, or null if there is no match."""
    return _lookup_role_key(spark, data_dir, lookups.START)


def lookup_end_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid rental's end date key, or null if there is no match."""
    return _lookup_role_key(spark, data_dir, lookups.END)


def filter_resolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys of rentals for which all six lookups succeed."""
    dim_tables = inputs.read_dimensions(spark, data_dir)
    keyed_rentals = lookups.with_dimension_keys(
        _read_valid_rentals(spark, data_dir), dim_tables, ["record_no"]
    )
    key_columns = [role.key for role in lookups.ROLES]
    return lookups.filter_resolved_rentals(keyed_rentals).select(
        "record_no", *key_columns
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all valid rentals to the fact schema, including those with null keys."""
    dim_tables = inputs.read_dimensions(spark, data_dir)
    return facts.build_facts(
        inputs.rentals(spark, data_dir), dim_tables, ["record_no"], how="left"
    )


def build_fact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the incoming rentals and existing dimensions, without writing them."""
    return facts.build_facts(
        inputs.rentals(spark, data_dir), inputs.read_dimensions(spark, data_dir)
    )


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the fact batch, ordered by rental id."""
    return facts.preview_facts(build_fact_batch(spark, data_dir).drop("batch_date"))


def append_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact batch to a scratch copy of the fact table and return the result."""
    sink = Connection.parquet(new_scratch_folder(spark, "facts"))
    for df in (
        read_table(spark, data_dir, "rentals_fact"),
        build_fact_batch(spark, data_dir),
    ):
        sink.append(df.select(*schemas.RENTALS_FACT), "rentals_fact")
    return sink.read(spark, "rentals_fact")


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending daily batches in scratch storage and return a load summary per day."""
    warehouse = Warehouse(spark, data_dir)
    feeds = inputs.read_feeds(spark, data_dir)
    daily.catch_up(warehouse, feeds)
    return daily.daily_load_summary(warehouse, feeds.days)


def _read_valid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.filter_complete_rentals(inputs.rentals(spark, data_dir))


def _select_measures(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return rentals.with_measures(_read_valid_rentals(spark, data_dir)).select(
        "record_no", *columns
    )


def _lookup_role_key(
    spark: SparkSession, data_dir: str, role: lookups.Role
) -> DataFrame:
    lookup_input = _read_valid_rentals(spark, data_dir).select(
        "record_no", *role.fields
    )
    keyed_rentals = lookups.with_dimension_key(
        lookup_input, inputs.read_dimensions(spark, data_dir), role
    )
    return keyed_rentals.select(*lookup_input.columns, role.key)


def _read_scd2_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dimension, feed = read_tables(spark, data_dir, "customer_dim", "customer_feed")
    return dimension, scd2.get_change_candidates(feed, CUSTOMER_HISTORY)
