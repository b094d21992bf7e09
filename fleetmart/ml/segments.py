"""Customer segmentation using k-means on rental frequency, revenue and rental type."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from fleetmart import star
from fleetmart.sources.scratch import stage

DEFAULT_NUM_SEGMENTS = 5

_CUSTOMERS_PER_TASK = 25_000

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_customer_profiles(facts: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Return rental count, mean revenue and long and one-way shares per customer with rentals."""
    totals = star.aggregate_per_customer(
        facts,
        customer_dim,
        rental_count=(F.sum, lit(1)),
        revenue=(F.sum, greatest("total_rental_amount", lit(0.0))),
        long_rentals=(F.sum, col("is_long_rental").cast("int")),
        one_way_rentals=(F.sum, star.is_one_way().cast("int")),
    )
    return totals.selectExpr(
        "customer_id",
        "rental_count",
        "revenue / rental_count AS avg_revenue",
        "long_rentals / rental_count AS long_share",
        "one_way_rentals / rental_count AS one_way_share",
    )


def with_segments(
    profiles: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add each customer's ``segment``, numbered from the least to the most frequent renters.

    K-means initialisation depends on partitioning and row order, so rows are partitioned and
    sorted by id, with a partition count derived only from the row count. This makes the segments
    reproducible on any cluster.
    """
    profiles = stage(profiles)
    feature_cols = [
        log("rental_count"),
        log1p("avg_revenue"),
        col("long_share"),
        col("one_way_share"),
    ]
    num_customers, *moments = profiles.agg(
        count("*"),
        *[struct(avg(feature), stddev_pop(feature)) for feature in feature_cols],
    ).first()
    if not num_customers:
        return profiles.withColumn("segment", lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(_standardised, feature_cols, moments)))
    )
    num_partitions = math.ceil(num_customers / _CUSTOMERS_PER_TASK)
    training_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-2).fit(training_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def _standardised(value: Column, moments: tuple[float, float]) -> Column:
    mean, stddev = moments
    return (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
