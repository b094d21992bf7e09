"""Revenue reports by location, car, period and rental duration.

All reports include duplicate facts and zero or negative amounts. Facts are pre-aggregated by their
integer keys, so that names and dates are joined to the aggregates rather than to every fact row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    month,
    posexplode,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from fleetmart import star
from fleetmart.functions.dates import month_index
from fleetmart.functions.measures import cents
from fleetmart.operators.quantiles import percentiles
from fleetmart.operators.scd2 import get_current_versions

GRAINS = ("day", "month", "quarter", "year")
PRICE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def by_location(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return revenue per pickup location name, highest first. Same-name locations are merged."""
    totals = star.with_location_name(
        _aggregate_totals(facts, "pickup_location_key"), locations
    )
    return (
        _merge_totals(totals, col("pickup_location").alias("location_name"))
        .drop("rental_count")
        .orderBy(desc("total_revenue"), "location_name")
    )


def standard_reports(
    facts: DataFrame, locations: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Report rentals, revenue and mean duration by pickup location and by current customer name."""

    def build_report(title: str, name_lookup: DataFrame) -> DataFrame:
        join_key = name_lookup.columns[0]
        totals = facts.groupBy(join_key).agg(
            count("*").alias("rentals"),
            F.sum("total_rental_amount").alias("revenue"),
            F.sum("rental_duration_days").alias("days"),
        )
        by_name = totals.join(name_lookup, join_key).groupBy(
            lit(title).alias("report"), "name"
        )
        return by_name.agg(
            F.sum("rentals").alias("rental_count"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum("days") / F.sum("rentals")).alias("avg_duration"),
        )

    branches = locations.selectExpr(
        "location_key AS pickup_location_key", "location_name AS name"
    )
    customers = get_current_versions(customer_dim).select("customer_key", "name")
    return build_report("location", branches).union(build_report("customer", customers))


def revenue_by_route(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return rental count and revenue per pickup and drop-off name pair, including round trips."""
    routes = _aggregate_totals(facts, "pickup_location_key", "dropoff_location_key")
    return _merge_totals(
        star.with_route(routes, locations), "pickup_location", "dropoff_location"
    )


def by_car(facts: DataFrame, cars: DataFrame) -> DataFrame:
    """Return rental count and revenue per make, model and year."""
    return _merge_totals(
        star.with_car(_aggregate_totals(facts, "car_key"), cars),
        "make",
        "model",
        "year",
    )


def revenue_by_duration(facts: DataFrame) -> DataFrame:
    """Return rental count and revenue per stored ``rental_duration_days`` value."""
    return _aggregate_totals(facts, "rental_duration_days")


def by_period(
    facts: DataFrame, calendar: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return rental count and revenue per ``grain`` and period, by start date without prorating."""
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(f"unknown grains {sorted(unknown)}; choose from {GRAINS}")

    def build_period(grain: str) -> Column:
        start = col("start_date") if grain == "day" else trunc("start_date", grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    daily_totals = star.with_date(_aggregate_totals(facts, "start_date_key"), calendar)
    periods = daily_totals.select("*", inline(array(*map(build_period, grains))))
    return _merge_totals(periods, "grain", "period_start")


def monthly_kpis(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the mean daily amount and the count and share of long rentals per start month."""
    return (
        star.with_date(facts, calendar)
        .groupBy(year("start_date").alias("year"), month("start_date").alias("month"))
        .agg(
            count("*").alias("rental_count"),
            avg("average_daily_rental_amount").alias("avg_daily_amount"),
            count_if("is_long_rental").alias("long_rentals"),
        )
        .withColumn("long_share", col("long_rentals") / col("rental_count"))
    )


def cube(
    facts: DataFrame,
    customer_dim: DataFrame,
    cars: DataFrame,
    locations: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Cube rental count, revenue and exact distinct customers by location name, make and year.

    ``level`` is a bitmask of rolled-up columns (4, 2, 1), distinguishing subtotals from null names.

    Facts are pre-aggregated per cell and customer. At each level, only a customer's first cell in
    a group is counted, so distinct counts are additive and all subtotals roll up from the cells.
    """
    columns = (
        "pickup_location_key",
        "car_key",
        "start_date_key",
        "total_rental_amount",
    )
    rentals = star.with_customer_id(facts, customer_dim, *columns, how="left")
    rentals = star.with_location_name(star.with_car(rentals, cars), locations)
    bits = {"location_name": 4, "make": 2, "start_year": 1}
    sum_exprs = [F.sum(name).alias(name) for name in ("rental_count", "total_revenue")]
    cells = (
        star.with_date(rentals, calendar)
        .withColumnRenamed("pickup_location", "location_name")
        .withColumn("start_year", year("start_date"))
        .groupBy("customer_id", *bits)
        .agg(
            expr("count(*) rental_count"),
            expr("sum(total_rental_amount) total_revenue"),
        )
    )
    customer_counts = [
        count_if(f"first_{level}") for level in range(sum(bits.values()) + 1)
    ]
    return (
        _with_first_occurrence_flags(cells, bits)
        .groupBy(*bits)
        .agg(*sum_exprs, array(*customer_counts).alias("counts"))
        .select("*", posexplode("counts").alias("level", "customers"))
        .withColumns(
            {c: expr(f"if(level & {bit} = 0, {c}, NULL)") for c, bit in bits.items()}
        )
        .groupBy("level", *bits)
        .agg(*sum_exprs, F.sum("customers").alias("customers"))
    )


def top_cars(
    facts: DataFrame, cars: DataFrame, calendar: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return top models by revenue per pickup location and quarter; make and model break ties."""
    rank_window = Window.partitionBy("pickup_location_key", "quarter_start").orderBy(
        desc("revenue_cents"), "make", "model"
    )
    return (
        star.with_date(
            star.with_car(facts, cars.dropna(subset=["make", "model"])), calendar
        )
        .withColumn("quarter_start", trunc("start_date", "quarter"))
        .groupBy("pickup_location_key", "quarter_start", "make", "model")
        .agg(count("*").alias("rental_count"), revenue_cents())
        .select(
            "pickup_location_key",
            "quarter_start",
            row_number().over(rank_window).alias("position"),
            "make",
            "model",
            "rental_count",
            "revenue_cents",
        )
        .filter(col("position") <= top_n)
    )


def monthly_growth(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly revenue per location with month-over-month and year-over-year ratios."""
    window = Window.partitionBy("pickup_location_key").orderBy(
        month_index(col("month_start"))
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue_cents").over(window.rangeBetween(-months, -months))

    def ratio_to(baseline_col: str) -> Column:
        return when(col(baseline_col) > 0, col("revenue_cents") / col(baseline_col))

    return (
        star.with_date(facts, calendar)
        .groupBy(
            "pickup_location_key", trunc("start_date", "month").alias("month_start")
        )
        .agg(revenue_cents())
        .withColumns(
            {
                "previous_month_cents": lag_revenue(1),
                "previous_year_cents": lag_revenue(12),
            }
        )
        .withColumn("month_ratio", ratio_to("previous_month_cents"))
        .withColumn("year_ratio", ratio_to("previous_year_cents"))
    )


def rolling_totals(
    facts: DataFrame, locations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return daily, 7-day, 28-day and year-to-date revenue for every location and calendar day."""
    all_dates = calendar.agg(collect_set("date")).scalar()
    date_spine = locations.select("location_key", all_dates.alias("dates")).select(
        "location_key",
        explode("dates").alias("date"),
        lit(0.0).alias("total_rental_amount"),
    )
    rentals = star.with_date(star.with_location_name(facts, locations), calendar)
    date_window = Window.partitionBy("location_key").orderBy(unix_date("date"))
    ytd_window = Window.partitionBy("location_key", year("date")).orderBy("date")
    return (
        date_spine.union(
            rentals.select("pickup_location_key", "start_date", "total_rental_amount")
        )
        .groupBy("location_key", "date")
        .agg(revenue_cents())
        .withColumns(
            {
                "cents_7d": F.sum("revenue_cents").over(
                    date_window.rangeBetween(-6, 0)
                ),
                "cents_28d": F.sum("revenue_cents").over(
                    date_window.rangeBetween(-27, 0)
                ),
                "cents_year_to_date": F.sum("revenue_cents").over(ytd_window),
            }
        )
    )


def prorated_monthly_revenue(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly revenue per location, prorating each rental evenly across its days.

    The end date is exclusive. A rental ending on or before its start date covers only that date.
    """
    periods = _aggregate_totals(
        facts, "pickup_location_key", "start_date_key", "end_date_key"
    )
    months = sequence(
        trunc("start_date", "month"),
        trunc(date_sub("end_date", 1), "month"),
        expr("interval '1' month"),
    )
    days_in_month = datediff(
        least("end_date", add_months("month_start", 1)),
        greatest("start_date", "month_start"),
    )
    share = days_in_month / datediff("end_date", "start_date")
    return (
        star.with_period(periods, calendar)
        .withColumn("end_date", greatest("end_date", date_add("start_date", 1)))
        .withColumn("month_start", explode(months))
        .groupBy("pickup_location_key", "month_start")
        .agg(
            F.sum("rental_count").alias("rental_count"),
            F.sum(col("rental_count") * days_in_month).alias("rental_days"),
            F.sum(col("total_revenue") * share).alias("earned_revenue"),
        )
    )


def price_percentiles(
    facts: DataFrame, cars: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute exact daily amount percentiles per make and start month, for positive durations."""
    rentals = star.with_date(facts.filter(col("rental_duration_days") > 0), calendar)
    dated = star.with_car(rentals, cars).withColumn(
        "month_start", trunc("start_date", "month")
    )
    stats = percentiles(
        dated, ["make", "month_start"], "average_daily_rental_amount", PRICE_PERCENTILES
    )
    return stats.withColumnRenamed("size", "rental_count")


def revenue_cents() -> Column:
    """Build the ``revenue_cents`` aggregate, rounding each amount to cents so the sum is exact."""
    return F.sum(cents(col("total_rental_amount"))).alias("revenue_cents")


def _with_first_occurrence_flags(
    cells: DataFrame, bits: Mapping[str, int]
) -> DataFrame:
    """Add ``first_<level>`` flags for each non-null customer's first cell per group at that level.

    Every subset of three columns is a prefix of some rotation, so three sorts cover eight levels.
    Each window partition holds one customer's cells, bounded by the fixed dimensions' cardinality.
    """
    columns = list(bits)
    has_customer = isnotnull("customer_id")
    for offset in range(len(columns)):
        order = columns[offset:] + columns[:offset]
        window = Window.partitionBy("customer_id").orderBy(*order)
        is_first = lag("customer_id").over(window).isNull()
        level = sum(bits.values())
        flags = {f"first_{level}": has_customer & is_first}
        for name in order:
            is_first |= ~col(name).eqNullSafe(lag(name).over(window))
            level -= bits[name]
            flags[f"first_{level}"] = has_customer & is_first
        cells = cells.withColumns(flags)
    return cells


def _aggregate_totals(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        count("*").alias("rental_count"),
        F.sum("total_rental_amount").alias("total_revenue"),
    )


def _merge_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("rental_count").alias("rental_count"),
        F.sum("total_revenue").alias("total_revenue"),
    )
