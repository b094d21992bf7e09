import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    lag,
    last,
    sort_array,
    spark_partition_id,
)

from fleetmart.operators.keys import assign_surrogate_keys
from fleetmart.operators.ordering import Sequences, running_totals
from fleetmart.operators.quantiles import (
    lower_medians,
    percentiles,
    compute_value_ranks,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan, settings


@pytest.fixture
def rows(spark, as_if_huge):
    """Skewed data with one hot key. ``mark`` is sparse enough to be all null in some partitions."""
    rng = random.Random(3)
    values = [
        (
            "hot" if n % 2 else f"k{rng.randrange(60)}",
            n,
            float(rng.randrange(-20, 20)),
            n if rng.random() < 0.02 else None,
        )
        for n in rng.sample(range(400), 400)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield spark.createDataFrame(values, "key string, n int, value double, mark int")


def test_surrogate_keys_continue_from_max_key_regardless_of_partitioning(spark, rows):
    existing_df = spark.createDataFrame([(7,), (2**40,)], "id bigint")
    for input_df in (rows, rows.repartition(5, "value")):
        keyed_df = assign_surrogate_keys(input_df, "id", ["n"], existing_df)
        assert_same_rows(
            keyed_df.select("id", "n"), [(2**40 + 1 + n, n) for n in range(400)]
        )


@pytest.mark.parametrize("keys", [[], ["key"], ["mark"]])
def test_running_totals_match_window_functions(rows, keys):
    window = Window.partitionBy(*keys)
    result = running_totals(rows, keys, [desc("value"), "n"], ["n"])
    expected = rows.select(
        "*",
        F.sum("n").over(window.orderBy(desc("value"), "n")),
        F.sum("n").over(window),
    )
    assert_same_rows(result.select(*rows.columns, "cumulative_n", "total_n"), expected)
    assert "SinglePartition" not in get_physical_plan(result)


def test_finds_preceding_and_following_values_across_partitions(rows):
    window = Window.partitionBy("key").orderBy("n")
    result = (
        Sequences.of(rows, "key", ["n"])
        .with_preceding("before", col("n"))
        .with_preceding("last_mark", col("mark"))
        .with_following("next_mark", col("mark"))
        .rows()
    )
    expected = rows.select(
        "*",
        lag("n").over(window),
        last("mark", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("mark", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(result, expected)
    row_partitions = result.select("key", "before", spark_partition_id()).collect()
    assert (
        len({partition_id for key, _, partition_id in row_partitions if key == "hot"})
        > 3
    )


def test_order_statistics_are_exact(rows):
    groups = dict(rows.groupBy("key").agg(sort_array(collect_list("value"))).collect())
    quantiles = {"least": 0.0, "third": 1 / 3, "p99": 0.99, "most": 1.0}
    assert_same_rows(
        percentiles(rows, ["key"], "value", quantiles),
        [
            (k, len(v), *np.quantile(v, [*quantiles.values()]).tolist())
            for k, v in groups.items()
        ],
    )
    assert_same_rows(
        lower_medians(compute_value_ranks(rows, ["key"], "value")),
        [
            (key, values[(len(values) - 1) // 2], len(values))
            for key, values in groups.items()
        ],
    )
