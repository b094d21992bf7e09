"""Approximate analytics using sketches and samples, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    trunc,
    unix_date,
    xxhash64,
)

from fleetmart import star
from fleetmart.operators import bloom
from fleetmart.operators.sampling import sample_per_group
from fleetmart.schemas import RENTALS_FACT
from fleetmart.sources.versioned import VersionedTable

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION_BITS = 14

ACTIVE_WINDOWS = (7, 30, 90)

# The rank error of a quantile is at most row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

HEAVY_HITTER_FIELDS = ("customer_id", "pickup_location", "dropoff_location", "model")

SAMPLE_SIZE = 500


def customer_sketches(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the rental count and a mergeable customer HLL sketch per pickup location and month."""
    return (
        star.customer_rentals(facts, customer_dim, calendar, "pickup_location_key")
        .groupBy(
            "pickup_location_key", trunc("start_date", "month").alias("month_start")
        )
        .agg(count("*").alias("rental_count"), _customer_sketch_agg())
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers at each level of a location and month cube."""
    levels = lit(["location_month", "location", "month", "total"])
    return (
        sketches.cube("pickup_location_key", "month_start")
        .agg(
            levels[grouping_id()].alias("level"),
            F.sum("rental_count").alias("rental_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select(
            "level", "pickup_location_key", "month_start", "rental_count", "customers"
        )
    )


def active_customers(
    facts: DataFrame, customer_dim: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate, per calendar day, customers who started a rental in the trailing 7, 30 and 90 days.

    Facts are aggregated to one sketch per day. The calendar is partitioned into blocks the size of
    the longest window. Each block is processed independently, with the previous block as lookback.
    """
    daily_sketches = (
        star.customer_rentals(facts, customer_dim, calendar)
        .groupBy(col("start_date").alias("date"))
        .agg(count("*").alias("rental_count"), _customer_sketch_agg())
    )
    date_block = floor(unix_date("date") / max(ACTIVE_WINDOWS))
    window = Window.partitionBy("block").orderBy(unix_date("date"))

    def estimate_active(window_days: int) -> Column:
        merged = hll_union_agg("sketch").over(window.rangeBetween(1 - window_days, 0))
        return hll_sketch_estimate(merged).alias(f"active_{window_days}d")

    return (
        calendar.select("date")
        .distinct()
        .join(daily_sketches, "date", "left")
        .withColumn("block", explode(array(date_block, date_block + 1)))
        .select("block", "date", "rental_count", *map(estimate_active, ACTIVE_WINDOWS))
        .filter(col("block") == date_block)
        .drop("block")
        .fillna(0)
    )


def amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of rental amounts per pickup location and overall (null key)."""
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "total_rental_amount", [*fractions.values()], QUANTILE_ACCURACY
    )
    measures = [count("*").alias("rental_count")]
    measures += [quantiles[index].alias(name) for index, name in enumerate(fractions)]
    per_location = facts.groupBy("pickup_location_key").agg(*measures)
    return per_location.unionByName(facts.agg(*measures), allowMissingColumns=True)


def heavy_hitters(rentals: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all values in at least ``share`` of the denormalized rentals, per batch date and field.

    Values below half that share are never returned. A frequent-items sketch with m counters has an
    error below 4/m of the record count; m is chosen to keep it under a fifth of ``share``.
    """
    counters = round(20 / share)
    top_k = round(2 / share)
    top_items = call_function("approx_top_k", col("value"), lit(top_k), lit(counters))
    return (
        rentals.unpivot("batch_date", list(HEAVY_HITTER_FIELDS), "field", "value")
        .filter(isnotnull("value"))
        .groupBy("batch_date", "field")
        .agg(top_items.alias("frequent"), count("*").alias("field_records"))
        .select(
            "batch_date",
            "field",
            inline("frequent").alias("value", "estimated_count"),
            "field_records",
        )
        .filter(col("estimated_count") >= 0.75 * share * col("field_records"))
    )


def write_rental_id_bloom_filter(facts: DataFrame, table: VersionedTable) -> None:
    """Write a Bloom filter of rental ids, sized for the fact row count."""
    num_blocks = bloom.required_blocks(facts.count())
    table.replace(bloom.build_filter(facts, "rental_id", num_blocks), blocks=num_blocks)


def flag_possibly_loaded_rentals(
    rental_feed: DataFrame, table: VersionedTable
) -> DataFrame:
    """Count feed records per rental id and flag ids that may be in the stored Bloom filter."""
    id_counts = (
        rental_feed.filter(isnotnull("rental_id"))
        .groupBy("rental_id")
        .agg(count("*").alias("records"))
    )
    num_blocks = table.notes()["blocks"]
    return bloom.probe_filter(
        id_counts, "rental_id", table.read(), num_blocks, "maybe_loaded"
    )


def sample_facts(facts: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` facts per pickup location, adding an inverse-probability ``weight``.

    The sample is deterministic for a given seed and input, regardless of physical layout.
    """
    sample = sample_per_group(
        facts, "pickup_location_key", size, list(RENTALS_FACT), seed
    )
    return sample.withColumn(
        "weight", col("group_size") / least("group_size", lit(size))
    )


def estimate_rental_shares(sample: DataFrame) -> DataFrame:
    """Estimate each location's shares of long and one-way rentals from ``sample_facts`` output."""
    return sample.groupBy("pickup_location_key").agg(
        F.max("group_size").alias("rental_count"),
        count("*").alias("sample_count"),
        F.max("weight").alias("weight"),
        (count_if("is_long_rental") / count("*")).alias("long_share"),
        (count_if(star.is_one_way()) / count("*")).alias("one_way_share"),
    )


def _customer_sketch_agg() -> Column:
    # Hash the id first: HLL sketches ignore empty strings, which are valid customer ids.
    return hll_sketch_agg(xxhash64("customer_id"), HLL_PRECISION_BITS).alias("sketch")
