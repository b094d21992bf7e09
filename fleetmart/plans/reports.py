"""Reports on revenue, customers, the fleet and the location network."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analytics import customers, fleet, identity, network, revenue
from fleetmart.sources.warehouse import read_table, read_tables


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per pickup location, highest first.

    This is the standard location revenue report. Locations with the same name are grouped together.
    """
    return revenue.by_location(
        *read_tables(spark, data_dir, "rentals_fact", "location_dim")
    )


def revenue_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and revenue per make, model and year.

    Supports purchasing decisions. Cars that match on all three attributes are grouped together.
    """
    return revenue.by_car(*read_tables(spark, data_dir, "rentals_fact", "car_dim"))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and revenue per day, month, quarter and year.

    All reporting grains share one table. Each rental is attributed entirely to its start date, so
    every grain sums to the same totals.
    """
    return revenue.by_period(*read_tables(spark, data_dir, "rentals_fact", "date_dim"))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and revenue per rental duration.

    Shows the potential impact of duration-based pricing. Includes zero and negative durations.
    """
    return revenue.revenue_by_duration(read_table(spark, data_dir, "rentals_fact"))


def location_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and revenue per pickup and drop-off location pair.

    Identifies the most important routes. Round trips are included like any other pair.
    """
    return revenue.revenue_by_route(
        *read_tables(spark, data_dir, "rentals_fact", "location_dim")
    )


def rental_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily amount and the share of long rentals per month.

    Distinguishes changes in price from changes in rental duration.
    """
    return revenue.monthly_kpis(
        *read_tables(spark, data_dir, "rentals_fact", "date_dim")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, rentals and customers by location, make and year.

    Lets a dashboard drill down without querying the fact table. Distinct customer counts are not
    additive, so each subtotal has its own exact count.
    """
    table_names = (
        "rentals_fact",
        "customer_dim",
        "car_dim",
        "location_dim",
        "date_dim",
    )
    return revenue.cube(*read_tables(spark, data_dir, *table_names))


def top_cars_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by revenue per location and quarter.

    Helps each location decide what to stock. Model years are grouped together.
    """
    return revenue.top_cars(
        *read_tables(spark, data_dir, "rentals_fact", "car_dim", "date_dim")
    )


def location_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's monthly revenue month over month and year over year.

    The yearly ratio controls for seasonality. Months without rentals yield no comparison.
    """
    return revenue.monthly_growth(
        *read_tables(spark, data_dir, "rentals_fact", "date_dim")
    )


def rolling_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per location with 7-day, 28-day and year-to-date totals.

    Smooths weekly seasonality. Days without rentals are included because charts need every date.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "location_dim", "date_dim")
    return revenue.rolling_totals(*tables)


def earned_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per location, prorated over the days of each rental.

    This is the accrual accounting view: a rental that spans a month boundary contributes to both.
    """
    return revenue.prorated_monthly_revenue(
        *read_tables(spark, data_dir, "rentals_fact", "date_dim")
    )


def daily_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily rate percentiles per make and month.

    Unlike the mean, percentiles are robust to a few mistyped amounts.
    """
    return revenue.price_percentiles(
        *read_tables(spark, data_dir, "rentals_fact", "car_dim", "date_dim")
    )


def customer_rental_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental counts and average duration per current customer name, most rentals first.

    This is the standard customer report. It excludes rentals linked to closed versions and groups
    customers with the same name together; ``customer_lifetime_value`` does neither.
    """
    return customers.rental_stats_by_name(
        *read_tables(spark, data_dir, "rentals_fact", "customer_dim")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's rental history across all SCD2 versions.

    Gives account managers one row per id, so history survives changes such as a new phone number.
    """
    return customers.lifetime_value(*_read_customer_tables(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with rentals from 1 to 5 on recency, frequency and monetary value.

    Used for campaign targeting. Ties get the same score, and 5 is best.
    """
    return customers.rfm_scores(*_read_customer_tables(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first rental month.

    Shows how retention of newer cohorts compares with earlier ones.
    """
    return customers.cohort_retention(*_read_customer_tables(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute the revenue share of the top customers.

    Measures how much the business depends on a few accounts.
    """
    tables = read_tables(spark, data_dir, "rentals_fact", "customer_dim")
    return customers.revenue_concentration(*tables)


def customer_rental_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's overlapping and adjacent rentals into continuous intervals.

    Identifies long rentals that were booked as several short ones.
    """
    return customers.merge_rental_intervals(*_read_customer_tables(spark, data_dir))


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that overlap another rental by the same customer.

    Helps detect double bookings and shared accounts. A same-day return and pickup do not overlap.
    """
    return customers.overlapping_bookings(*_read_customer_tables(spark, data_dir))


def make_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car make transitions and the time between each customer's consecutive rentals.

    Measures brand loyalty and shows which makes are substitutes.
    """
    tables = read_tables(
        spark, data_dir, "rentals_fact", "customer_dim", "car_dim", "date_dim"
    )
    return customers.make_switching(*tables)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared emails or phone numbers.

    Avoids counting or contacting the same person more than once. Contact details shared by a large
    number of ids are treated as placeholders.
    """
    tables = read_tables(spark, data_dir, "customer_dim", "customer_feed")
    return identity.identity_clusters(*tables)


def one_way_rental_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-way rentals with round trips per location and weekday.

    Shows whether one-way revenue covers the cost of relocating the cars.
    """
    return fleet.one_way_share(
        *read_tables(spark, data_dir, "rentals_fact", "date_dim")
    )


def cars_on_rent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars on rent per location and day.

    Measures daily demand on each location's fleet. Start and end dates are both inclusive.
    """
    return fleet.cars_on_rent(*read_tables(spark, data_dir, "rentals_fact", "date_dim"))


def peak_fleet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent cars on rent and utilization per location and car type.

    Used for fleet sizing: a high peak with low utilization favors borrowing cars over buying.
    """
    return fleet.net_car_flow(*read_tables(spark, data_dir, "rentals_fact", "date_dim"))


def location_car_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily surplus or deficit of cars from one-way rentals.

    A steadily rising or falling balance indicates that the location needs regular transfers.
    """
    return fleet.car_balance(*read_tables(spark, data_dir, "rentals_fact", "date_dim"))


def location_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer overlap for each pair of locations.

    Shows which alternatives customers have if a location closes or runs out of cars.
    """
    return network.shared_customers(
        *read_tables(spark, data_dir, "rentals_fact", "customer_dim")
    )


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank over the graph of one-way rentals.

    Unlike an arrival count, this reflects where cars end up after successive one-way rentals.
    """
    return network.location_pagerank(
        *read_tables(spark, data_dir, "rentals_fact", "location_dim")
    )


def relocation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest path between each pair of locations over established one-way routes.

    Relocating a car through paid rentals is cheaper than a dedicated transfer.
    """
    return network.relocation_routes(
        *read_tables(spark, data_dir, "rentals_fact", "location_dim")
    )


def location_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of locations that mostly exchange cars with each other.

    Locations in the same community can plan around a shared fleet.
    """
    return network.location_communities(
        *read_tables(spark, data_dir, "rentals_fact", "location_dim")
    )


def _read_customer_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "rentals_fact", "customer_dim", "date_dim")
