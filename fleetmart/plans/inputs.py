"""Shared helpers for reading job inputs from a directory of tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.loading.deliveries import TableFeedSource
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.rentals import flatten_rentals
from fleetmart.sources.landing import Landing
from fleetmart.sources.scratch import new_scratch_folder
from fleetmart.sources.warehouse import read_table, read_tables


def rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the rental feed."""
    return flatten_rentals(read_table(spark, data_dir, "rental_feed"))


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the four dimension tables in their current state."""
    return Dimensions.read(partial(read_table, spark, data_dir))


def read_feeds(spark: SparkSession, data_dir: str) -> TableFeedSource:
    """Read the customer and rental feed tables."""
    return TableFeedSource(
        *read_tables(spark, data_dir, "customer_feed", "rental_feed")
    )


def land_uploads(spark: SparkSession, data_dir: str, table_name: str) -> Landing:
    """Write an uploads table as files to a new landing zone, with one directory per batch date."""
    landing = Landing(spark, f"{new_scratch_folder(spark, table_name)}/{{date}}/")
    landing.land(read_table(spark, data_dir, table_name))
    return landing
