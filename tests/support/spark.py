"""Helpers for overriding Spark session configuration and inspecting query plans."""

from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sizes import HOT_KEY_SETTING

# Exercise the large-scale code paths on small tables: no automatic broadcast joins, a low
# hot-key threshold and multiple shuffle partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_SETTING: "10",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
