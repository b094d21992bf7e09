"""Query and repair the SCD2 customer history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from fleetmart.functions.dates import date_array
from fleetmart.operators.intervals import as_of_join
from fleetmart.operators.joins import skew_join
from fleetmart.operators.ordering import Sequences, latest_per_key
from fleetmart.schemas import TRACKED_FIELDS, VERSION_ORDER
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse
from fleetmart.star import customer_rentals


def with_previous_version(customer_dim: DataFrame, *columns: str) -> Sequences:
    """Order each customer's versions and add the prior version's ``columns`` as ``previous``."""
    versions = Sequences.of(customer_dim, "customer_id", VERSION_ORDER)
    return versions.with_preceding("previous", struct(*columns))


def get_attribute_changes(customer_dim: DataFrame) -> DataFrame:
    """Return one row per version and tracked field that changed from the previous version."""
    change_structs = [
        struct(
            lit(name).alias("field"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in TRACKED_FIELDS
    ]
    return (
        with_previous_version(customer_dim, *TRACKED_FIELDS)
        .rows()
        .filter(isnotnull("previous"))
        .select(
            "*",
            col("effective_date").alias("changed_at"),
            inline(array(*change_structs)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "customer_key",
            "field",
            "customer_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def build_quarterly_snapshots(
    customer_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Snapshot each customer as of midnight on the first day of each quarter in ``date_dim``.

    Validity is based on the effective and end dates, not ``is_current``. If multiple versions are
    valid, the latest is used.
    """
    quarter_starts_df = date_dim.filter(col("date") == trunc("date", "quarter")).select(
        "date"
    )
    snapshot_dates = date_array({row.date for row in quarter_starts_df.collect()})

    def is_valid_on(day: Column) -> Column:
        snapshot_ts = day.cast("timestamp_ntz")
        is_open = isnull("end_date") | (col("end_date") > snapshot_ts)
        return (col("effective_date") <= snapshot_ts) & is_open

    return (
        customer_dim.withColumn(
            "snapshot_date", explode(F.filter(snapshot_dates, is_valid_on))
        )
        .groupBy("snapshot_date", "customer_id")
        .agg(
            F.max(struct(*VERSION_ORDER, *TRACKED_FIELDS)).alias("latest"),
            count("*").alias("valid_versions"),
        )
        .select("snapshot_date", "customer_id", "latest.*", "valid_versions")
        .drop("effective_date")
    )


def get_point_in_time_keys(
    facts: DataFrame, customer_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Look up each fact's customer key as of the end of its rental start date."""
    versions = customer_dim.select(
        "customer_id",
        col("effective_date").cast("date").alias("start_date"),
        *VERSION_ORDER
    )
    latest_daily_versions = latest_per_key(
        versions, ["customer_id", "start_date"], VERSION_ORDER
    )
    rentals = customer_rentals(
        facts, customer_dim, date_dim, "rental_id", "customer_key"
    )
    joined_df = as_of_join(
        rentals.withColumnRenamed("customer_key", "loaded_key"),
        latest_daily_versions.withColumnRenamed("customer_key", "rental_time_key"),
        key="customer_id",
        day="start_date",
        value="rental_time_key",
    )
    return joined_df.select(
        "rental_id",
        "customer_id",
        "start_date",
        "loaded_key",
        "rental_time_key",
        (~col("rental_time_key").eqNullSafe(col("loaded_key"))).alias("differs"),
    )


def with_runs(customer_dim: DataFrame) -> DataFrame:
    """Group each customer's consecutive versions with identical tracked fields into runs.

    Adds ``run_key`` (the key of the run's first version) and ``run_end`` (the next run's start).
    """
    is_run_start = ~struct(*TRACKED_FIELDS).eqNullSafe(col("previous"))
    run_start_key = when(is_run_start, col("customer_key"))
    return (
        with_previous_version(customer_dim, *TRACKED_FIELDS)
        .with_preceding("earlier_key", run_start_key)
        .with_following("run_end", when(is_run_start, col("effective_date")))
        .rows()
        .withColumn("run_key", coalesce(run_start_key, "earlier_key"))
        .select(*customer_dim.columns, "run_key", "run_end")
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Merge consecutive duplicate versions, close validity gaps and remap the facts' customer keys.

    Facts are published first. The retained keys also exist in the old dimension, so no fact is
    ever orphaned and an interrupted repair is safe to rerun. Returns the repaired dimension with
    ``merged_rows`` and ``fact_rows`` counts for each version.
    """
    customer_dim = warehouse.read("customer_dim")
    facts = warehouse.read_facts()
    runs_df = stage(with_runs(customer_dim))
    is_run_start = col("customer_key") == col("run_key")

    key_mapping = runs_df.filter(~is_run_start).select("customer_key", "run_key")
    facts = warehouse.publish(
        "rentals_fact",
        skew_join(facts, key_mapping, "customer_key", "left")
        .withColumn("customer_key", coalesce("run_key", "customer_key"))
        .select(*facts.columns),
    )
    repaired_dim = warehouse.publish(
        "customer_dim",
        runs_df.filter(is_run_start)
        .withColumns({"end_date": col("run_end"), "is_current": isnull("run_end")})
        .select(*customer_dim.columns),
    )

    counts_df = (
        runs_df.select(
            col("run_key").alias("customer_key"), lit(False).alias("is_fact")
        )
        .union(facts.select("customer_key", lit(True)))
        .groupBy("customer_key")
        .agg(
            count_if(~col("is_fact")).alias("merged_rows"),
            count_if("is_fact").alias("fact_rows"),
        )
    )
    return repaired_dim.join(counts_df, "customer_key")
