"""DataFrame helpers shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return df.select(
        struct("*").alias("row"), *[c.alias(name) for name, c in temp_cols.items()]
    )


def unnest_columns(nested_df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``output_cols``, replacing columns of the same name."""
    row = col("row")
    for name, column in output_cols.items():
        row = row.withField(f"`{name}`", column)
    return nested_df.select(row.alias("row")).select("row.*")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in (0, 1) that is stable under recomputation."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def bounded_sample(df: DataFrame, max_rows: int, draw: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest uniform ``draw`` values, in ascending order.

    Most rows are filtered out map-side, so the merge cost doesn't grow with the partition count.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    return df.filter(draw < fraction).orderBy(draw).limit(max_rows)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for steps that stage results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
