"""Fleet reports: cars on rent, peak utilization and movements between locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from fleetmart import star
from fleetmart.operators.intervals import occupancy
from fleetmart.operators.joins import lookup_join


def cars_on_rent(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count open rentals and cars on rent per pickup location and day, start and end inclusive."""
    weights = {"open_rentals": lit(1), "cars_out": col("quantity")}
    daily_occupancy = (
        occupancy(_valid_rentals(facts, calendar), ["pickup_location_key"], weights)
        .filter(col("open_rentals") > 0)
        .withColumn("date", explode(sequence("first_day", "last_day")))
    )
    in_calendar = lookup_join(
        daily_occupancy, calendar.select("date"), "date", "left_semi"
    )
    return in_calendar.select("pickup_location_key", "date", *weights)


def net_car_flow(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute peak cars on rent per location and car, and the utilization of a fleet that size."""
    group_keys = ["pickup_location_key", "car_key"]
    days = datediff("last_day", "first_day") + 1
    at_peak = col("cars_out") == col("peak_cars")
    car_days = F.sum(col("cars_out") * days)
    return (
        occupancy(
            _valid_rentals(facts, calendar), group_keys, {"cars_out": col("quantity")}
        )
        .withColumn(
            "peak_cars", F.max("cars_out").over(Window.partitionBy(*group_keys))
        )
        .groupBy(*group_keys, "peak_cars")
        .agg(
            F.min(when(at_peak, col("first_day"))).alias("first_peak_date"),
            F.sum(when(at_peak, days)).alias("peak_days"),
            car_days.alias("car_days"),
            (car_days / (col("peak_cars") * F.sum(days))).alias("utilization"),
        )
    )


def car_balance(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily departures and arrivals per location, with a running total of net arrivals."""

    def build_movement(
        location_col: str, date_col: str, cars_out: Column, cars_in: Column
    ) -> Column:
        return struct(
            col(location_col).alias("location_key"),
            col(date_col).alias("date"),
            cars_out.alias("cars_out"),
            cars_in.alias("cars_in"),
        )

    departure = build_movement(
        "pickup_location_key", "start_date", col("quantity"), lit(0)
    )
    arrival = build_movement(
        "dropoff_location_key", "end_date", lit(0), col("quantity")
    )
    running_window = Window.partitionBy("location_key").orderBy("date")
    return (
        _valid_rentals(facts, calendar)
        .select(inline(array(departure, arrival)))
        .groupBy("location_key", "date")
        .agg(F.sum("cars_out").alias("cars_out"), F.sum("cars_in").alias("cars_in"))
        .withColumn(
            "balance", F.sum(col("cars_in") - col("cars_out")).over(running_window)
        )
    )


def one_way_share(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare one-way and round-trip rentals per pickup location and weekday (Monday is 1)."""
    is_one_way = star.is_one_way()
    daily_amount = when(
        col("rental_duration_days") > 0, col("average_daily_rental_amount")
    )
    return (
        star.with_date(facts, calendar)
        .groupBy("pickup_location_key", (weekday("start_date") + 1).alias("weekday"))
        .agg(
            count("*").alias("rental_count"),
            count_if(is_one_way).alias("one_way_count"),
            (count_if(is_one_way) / count("*")).alias("one_way_share"),
            avg(when(is_one_way, daily_amount)).alias("one_way_daily"),
            avg(when(~is_one_way, daily_amount)).alias("round_trip_daily"),
        )
    )


def _valid_rentals(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return facts with a positive quantity and an end date on or after the start date."""
    dated = star.with_period(facts.filter(col("quantity") > 0), calendar)
    return dated.filter(col("end_date") >= col("start_date"))
