"""Test operators that avoid all-pairs comparisons against brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import col

from fleetmart.operators import bloom
from fleetmart.operators.cooccurrence import count_cooccurrences
from fleetmart.operators.fuzzy import edit_distance_join
from fleetmart.operators.intervals import as_of_join
from fleetmart.operators.sampling import sample_per_group
from tests.support.compare import assert_same_rows
from tests.support.spark import settings


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    texts = {"".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(150)}
    left_df = spark.createDataFrame([(text,) for text in texts], "a string")
    actual_df = edit_distance_join(
        left_df, "a", left_df.toDF("b"), "b", limit
    ).distinct()
    pairs = [(a, b, edit_distance(a, b)) for a in texts for b in texts]
    assert_same_rows(actual_df, [pair for pair in pairs if pair[2] <= limit])


def test_cooccurrence_counts_aggregate_across_blocks_and_partitions(spark, as_if_huge):
    rng = random.Random(5)
    rows = [
        (rng.choice([0, rng.randrange(80)]), rng.randrange(-3, 25)) for _ in range(600)
    ]
    expected = Counter(
        pair
        for owner in range(80)
        for pair in combinations_with_replacement(
            sorted({i for o, i in rows if o == owner}), 2
        )
    )
    owner_items_df = spark.createDataFrame(rows, "owner int, item int")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual_df = count_cooccurrences(
            owner_items_df, "owner", "item", entries_per_block=30
        )
        assert_same_rows(
            actual_df, [(*pair, count) for pair, count in expected.items()]
        )


def test_as_of_join_finds_latest_change_in_long_history(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(1200)]
    changes = [("busy", day, n) for n, day in enumerate(days) if n % 3 == 2]
    changes.append(("calm", days[5], 7))
    rows = [(key, day) for key in ("busy", "calm", "unknown") for day in days]
    actual_df = as_of_join(
        spark.createDataFrame(rows, "key string, day date"),
        spark.createDataFrame(changes, "key string, day date, n int"),
        key="key",
        day="day",
        value="n",
    )

    def get_value_as_of(key: str, day: date) -> int | None:
        return max(
            (
                n
                for k, effective_date, n in changes
                if k == key and effective_date <= day
            ),
            default=None,
        )

    assert_same_rows(actual_df, [(*row, get_value_as_of(*row)) for row in rows])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).select(
        "id", col("id").cast("string").alias("text")
    )
    num_blocks = bloom.required_blocks(20_000)
    filter_df = bloom.build_filter(values_df.filter("id < 20000"), "text", num_blocks)
    matches_df = bloom.probe_filter(
        values_df, "text", filter_df, num_blocks, "maybe"
    ).filter("maybe")
    assert filter_df.count() <= num_blocks
    assert matches_df.filter("id < 20000").count() == 20_000
    assert matches_df.filter("id >= 20000").count() < 0.006 * 80_000


def test_samples_large_group_uniformly_and_keeps_entire_small_group(spark):
    df = spark.range(20_030).withColumn("key", col("id") >= 20_000)
    sampled_rows = sample_per_group(df, "key", 1000, ["id"], seed=4).collect()
    bucket_counts = Counter(row.id // 5000 for row in sampled_rows)
    assert len({row.id for row in sampled_rows}) == len(sampled_rows) == 1030
    assert bucket_counts.pop(4) == 30
    assert all(200 < count < 300 for count in bucket_counts.values())


def test_samples_duplicates_proportionally_regardless_of_partitioning(spark, tmp_path):
    df = spark.range(30_000).selectExpr("1 AS key", "if(id % 3 = 0, -1, id) AS value")
    df.repartition(5).write.parquet(f"{tmp_path}/rewritten")
    sample, repartitioned_sample = (
        sorted(
            row.value
            for row in sample_per_group(input_df, "key", 900, ["value"], 0).collect()
        )
        for input_df in (df, spark.read.parquet(f"{tmp_path}/rewritten"))
    )
    assert (
        sample == repartitioned_sample
        and len(sample) == 900
        and 250 < sample.count(-1) < 350
    )
