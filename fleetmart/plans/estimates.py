"""Estimates from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analytics import estimates
from fleetmart.plans import inputs
from fleetmart.sources.warehouse import Warehouse, read_table, read_tables


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a customer sketch per location and month, and estimate distinct counts for each rollup.

    Exact distinct counts are not additive, but sketches can be merged without rescanning the facts.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
    sketches = estimates.customer_sketches(*tables)
    stored_sketches = Warehouse(spark, data_dir, target).publish(
        "customer_sketches", sketches
    )
    return estimates.distinct_customers(stored_sketches)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers for each day over rolling 7-, 30- and 90-day windows.

    Merges daily sketches, since an exact count would process every fact 90 times.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
    return estimates.active_customers(*tables)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rental value, per location and overall.

    Summarises typical and large rentals without a sort. The overall row has a null key.
    """
    return estimates.amount_quantiles(read_table(spark, data_dir, "rentals_fact"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, locations and car models in each daily batch.

    Detects abnormal source volume or a new hot key, with memory use independent of batch size.
    """
    return estimates.heavy_hitters(inputs.rentals(spark, data_dir))


def approx_already_loaded(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of loaded rental ids, and check the feed against that filter alone.

    An id absent from the filter is definitely new, so only possible matches need a fact lookup.
    """
    warehouse = Warehouse(spark, data_dir, target)
    bloom_filter_table = warehouse.table("loaded_rental_ids")
    estimates.write_rental_id_bloom_filter(
        warehouse.read("rentals_fact"), bloom_filter_table
    )
    return estimates.flag_possibly_loaded_rentals(
        warehouse.read("rental_feed"), bloom_filter_table
    )


def stratified_rental_sample(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a weighted fact sample stratified by location, and estimate two proportions from it.

    Provides a small table for exploration that covers small and large locations equally well.
    """
    warehouse = Warehouse(spark, data_dir, target)
    sample = estimates.sample_facts(warehouse.read("rentals_fact"), seed=seed)
    return estimates.estimate_rental_shares(warehouse.publish("rental_sample", sample))
