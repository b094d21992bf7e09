"""Build and load the three insert-only dimensions: location, car and date."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    date_add,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    make_date,
    quarter,
    sequence,
    when,
)

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import date_literal, parse_date
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.keys import assign_surrogate_keys
from fleetmart.operators.ordering import latest_per_key
from fleetmart.schemas import CAR_DIM, LOCATION_DIM, STAR_TABLES
from fleetmart.sources.catalog import create_star_schema
from fleetmart.sources.warehouse import Warehouse, empty_table

DEFAULT_FIRST_DAY = date(2023, 1, 1)
DEFAULT_LAST_DAY = date(2025, 12, 31)


def build_initial_dimensions(
    location_list: DataFrame,
    car_list: DataFrame,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
) -> dict[str, DataFrame]:
    """Build the initial location, car and date dimensions, keyed by table name."""
    spark = location_list.sparkSession
    builders = {
        "location_dim": partial(new_locations, location_list),
        "car_dim": partial(new_cars, car_list),
        "date_dim": partial(build_date_dim, spark, first_day, last_day),
    }
    return dict(zip(builders, run_concurrently(spark, *builders.values())))


def set_up_catalog(
    spark: SparkSession,
    namespace: str,
    location: str,
    initial_data: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Create or replace the star schema in the catalog, load initial data and return all tables."""
    create_star_schema(spark, namespace, location, replace=True, contents=initial_data)
    return {name: spark.table(f"{namespace}.{name}") for name in STAR_TABLES}


def set_up_folder(warehouse: Warehouse, initial_data: Mapping[str, DataFrame]) -> None:
    """Create the star schema as versioned tables for daily loads, skipping existing tables."""
    for name, columns in STAR_TABLES.items():
        table = warehouse.table(name)
        if not table.snapshot().parts:
            partition_schema = (
                {"batch_date": "date"} if table.partition_by == "batch_date" else {}
            )
            table.replace(
                initial_data.get(
                    name, empty_table(warehouse.spark, columns | partition_schema)
                )
            )


def insert_new_locations(warehouse: Warehouse) -> DataFrame:
    """Insert new IDs from ``location_list`` into ``location_dim`` and return the full dimension."""
    existing = warehouse.read("location_dim")
    new_rows = new_locations(warehouse.read("location_list"), existing)
    return warehouse.publish("location_dim", existing.unionByName(new_rows))


def insert_new_cars(warehouse: Warehouse) -> DataFrame:
    """Insert new IDs from ``car_list`` into ``car_dim`` and return the full dimension."""
    existing = warehouse.read("car_dim")
    new_rows = new_cars(warehouse.read("car_list"), existing)
    return warehouse.publish("car_dim", existing.unionByName(new_rows))


def new_locations(
    location_list: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows for the listed locations that are not in ``existing``."""
    members = _new_members(location_list, "location_id", "location_key", existing)
    return members.select(*LOCATION_DIM)


def new_cars(car_list: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Build dimension rows for the listed cars that are not in ``existing``."""
    return _new_members(car_list, "car_id", "car_key", existing).select(*CAR_DIM)


def infer_location_dim(rentals: DataFrame) -> DataFrame:
    """Infer the location dimension from flattened rentals, using each name as its ID."""
    names_df = rentals.selectExpr(
        "explode(array(pickup_location, dropoff_location)) AS location_name"
    )
    locations = (
        names_df.dropna().distinct().withColumn("location_id", col("location_name"))
    )
    return assign_surrogate_keys(locations, "location_key", ["location_id"]).select(
        *LOCATION_DIM
    )


def infer_car_dim(rentals: DataFrame) -> DataFrame:
    """Infer the car dimension from flattened rentals, using ``make|model|year`` as the ID."""
    business_key_cols = ["make", "model", "year"]
    cars = rentals.select(*business_key_cols).dropna().distinct()
    cars_with_id = cars.withColumn("car_id", concat_ws("|", *business_key_cols))
    return assign_surrogate_keys(cars_with_id, "car_key", business_key_cols).select(
        *CAR_DIM
    )


def infer_calendar_dim(
    rentals: DataFrame,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> DataFrame:
    """Build the date dimension for a range that defaults to the span of the flattened rentals."""

    def resolve_bound(value: date | str | None, default: Column) -> Column:
        return date_literal(date.fromisoformat(str(value))) if value else default

    start = resolve_bound(first_day, F.min("date"))
    end = resolve_bound(last_day, F.max("date"))
    date_range_df = _parse_rental_dates(rentals).agg(
        when(start <= end, sequence(start, end)).alias("days")
    )
    return build_date_rows(date_range_df.select(explode("days").alias("date")))


def build_date_dim(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build the date dimension from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the calendar cannot end on {last_day}, before {first_day}")
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    day = date_add(date_literal(first_day), col("id").cast("int"))
    return build_date_rows(offsets.select(day.alias("date")))


def missing_calendar_days(rentals: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Build the rows missing from ``date_dim`` for every year in which a rental starts or ends."""
    years_df = (
        _parse_rental_dates(rentals).select(F.year("date").alias("year")).distinct()
    )
    dates_in_year = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    dates_df = years_df.select(explode(dates_in_year).alias("date"))
    return build_date_rows(
        lookup_join(dates_df, date_dim.select("date"), "date", "left_anti")
    )


def _new_members(
    source_df: DataFrame,
    business_key: str,
    surrogate_key: str,
    existing: DataFrame | None,
) -> DataFrame:
    """Return the latest record for each new non-null business key, with a new surrogate key."""
    latest_df = latest_per_key(
        source_df.filter(isnotnull(business_key)), [business_key], ["record_no"]
    )
    if existing is not None:
        latest_df = lookup_join(
            latest_df, existing.select(business_key), business_key, "left_anti"
        )
    return assign_surrogate_keys(latest_df, surrogate_key, [business_key], existing)


def _parse_rental_dates(rentals: DataFrame) -> DataFrame:
    """Parse each distinct start or end date string into ``date``, or null if it is invalid."""
    date_strings = rentals.select(
        explode(array("start_date", "end_date")).alias("text")
    ).distinct()
    return date_strings.select(parse_date(col("text")).alias("date"))


def build_date_rows(dates_df: DataFrame) -> DataFrame:
    """Build a date dimension row for each ``date``."""
    year = F.year("date")
    month = F.month("date")
    day = dayofmonth("date")
    return dates_df.select(
        (year * 10_000 + month * 100 + day).cast("bigint").alias("date_key"),
        "date",
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        quarter("date").alias("quarter"),
    )
