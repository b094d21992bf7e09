"""Data quality audits for the source feeds, the fact load and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.loading.facts import log_dimension_sizes
from fleetmart.plans import inputs
from fleetmart.quality import drift, feeds, impact, load, stored, suggestions, uploads
from fleetmart.schemas import STAR_TABLES
from fleetmart.sources.warehouse import Warehouse, read_table, read_tables


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the fact load per batch date, and log the dimension sizes.

    Check this first when a batch loads too few or too many facts.
    """
    dimensions = inputs.read_dimensions(spark, data_dir)
    log_dimension_sizes(dimensions)
    return load.stage_counts(inputs.rentals(spark, data_dir), dimensions)


def null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rentals missing each of the six foreign keys, per batch date.

    Shows which dimension lags behind the feed. A rental can be missing several keys.
    """
    return load.null_key_counts(
        inputs.rentals(spark, data_dir), inputs.read_dimensions(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and loaded revenue per batch date, accounting for the full difference.

    Breaks it down into invalid rows, unmatched keys and join fan-out so finance can sign off a load.
    """
    rentals = inputs.rentals(spark, data_dir)
    return load.reconcile_revenue(rentals, inputs.read_dimensions(spark, data_dir))


def unmatched_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed values missing from the dimensions, with the revenue each blocks from loading.

    Dimension maintainers can use this to prioritise fixes by revenue.
    """
    rentals = inputs.rentals(spark, data_dir)
    return load.find_unmatched_values(rentals, inputs.read_dimensions(spark, data_dir))


def location_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each misspelt location name.

    A single wrong apostrophe prevents all of a location's rentals from loading.
    """
    locations = read_table(spark, data_dir, "location_dim")
    return suggestions.suggest_locations(inputs.rentals(spark, data_dir), locations)


def car_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each unknown make and model, unless it is a new car."""
    cars = read_table(spark, data_dir, "car_dim")
    return suggestions.suggest_cars(inputs.rentals(spark, data_dir), cars)


def customer_id_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each rental customer id with extra padding or wrong case."""
    customer_dim = read_table(spark, data_dir, "customer_dim")
    return suggestions.suggest_customer_ids(
        inputs.rentals(spark, data_dir), customer_dim
    )


def merge_insert_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extra facts and revenue per day that reinserting unchanged customers would add.

    Explains the drop in reported numbers when a warehouse migrates to a duplicate-free SCD2 history.
    """
    return impact.merge_insert_overcount(
        inputs.rentals(spark, data_dir),
        read_table(spark, data_dir, "customer_feed"),
        inputs.read_dimensions(spark, data_dir),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how late-arriving rentals and corrections will change reported monthly revenue.

    Run this before ``rentals_fact_upsert`` to warn downstream consumers.
    """
    return impact.restated_revenue(
        Warehouse(spark, data_dir, data_dir).read_facts(),
        inputs.rentals(spark, data_dir),
        inputs.read_dimensions(spark, data_dir),
    )


def rental_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every rental field per batch date to detect a faulty upstream source."""
    return feeds.profile_rentals(inputs.rentals(spark, data_dir))


def rental_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's drift from the facts in make, location, amount, quantity and duration.

    Catches shifts that pass validation, such as a currency change or a location that sends no data.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "car_dim", "location_dim")
    return drift.distribution_drift(inputs.rentals(spark, data_dir), *tables)


def rental_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in rental files to expose drift that a fixed schema hides."""
    return uploads.profile_json_structure(read_table(spark, data_dir, "rental_files"))


def customer_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields per record and the header rows in customer files."""
    return uploads.profile_csv_structure(read_table(spark, data_dir, "customer_files"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the content of an earlier file under a different name.

    The load would treat such a file as new and duplicate its rentals.
    """
    return uploads.resent_files(
        *read_tables(spark, data_dir, "rental_files", "customer_files")
    )


def rental_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent records that change a rental, with the changed fields and the revenue impact."""
    return feeds.rental_corrections(inputs.rentals(spark, data_dir))


def repeated_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rental and customer ids in the feeds, whether or not their values conflict.

    The fact load keeps every duplicate; the customer load uses only the last row per id and day.
    """
    customer_feed = read_table(spark, data_dir, "customer_feed")
    return feeds.find_duplicate_ids(inputs.rentals(spark, data_dir), customer_feed)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the star schema's 19 declared constraints.

    Parquet does not enforce keys. Returns one row per constraint, even if it has no violations.
    """
    return stored.count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    )


def customer_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose history violates the SCD Type 2 rules.

    A customer's facts are duplicated if there are two current rows and dropped if there are none.
    ``customer_history_repair`` fixes both cases.
    """
    return stored.find_history_violations(read_table(spark, data_dir, "customer_dim"))


def fact_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with implausible values or inconsistent measures.

    Catches errors that pass validation, and rows where only one column was manually edited.
    """
    return stored.find_implausible_facts(
        *read_tables(spark, data_dir, "rentals_fact", "date_dim")
    )


def daily_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose daily rate is an outlier for their car.

    Catches amounts entered in cents. Uses medians because they are robust to such errors.
    """
    return stored.find_rate_outliers(read_table(spark, data_dir, "rentals_fact"))
