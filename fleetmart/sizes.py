"""DataFrame size estimates and session settings for broadcasts, skew and shuffles."""

import re

from pyspark.sql import DataFrame, SparkSession

# Session config for the row count at which a hot key is split across multiple tasks.
HOT_KEY_SETTING = "spark.fleetmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# The planner estimates exabytes for sources without size statistics, such as JDBC.
_UNKNOWN_SIZE = 2**56


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: file sizes for stored tables, pessimistic after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_known_size(df: DataFrame) -> bool:
    """Return whether the size estimate comes from statistics rather than the planner's default."""
    return estimated_bytes(df) < _UNKNOWN_SIZE


def auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    return estimated_bytes(df) <= auto_broadcast_threshold(df.sparkSession)


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too skewed for a single task."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
