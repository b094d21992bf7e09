import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from fleetmart.operators import joins
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan, settings


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the keys are 0, one in 15 is null, and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id"))
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def table(spark):
    keys = [0, 0, None, *range(1, 2000)]
    return spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key int, n int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_huge, rows, table, how):
    salted_df = joins.skew_join(rows, table, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, rows.join(table, "key", how))


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salting_distributes_hot_key_across_partitions(spark, as_if_huge, rows, table):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_fraction(rows.join(table, "key", "left")) > 0.5
        assert (
            max_partition_fraction(joins.skew_join(rows, table, "key", "left")) < 0.15
        )


def test_salted_partition_assignment_is_deterministic(as_if_huge, rows, table):
    def collect_partition_assignments() -> list:
        joined_df = joins.skew_join(rows, table, "key")
        return sorted(joined_df.select("id", spark_partition_id()).collect())

    assert collect_partition_assignments() == collect_partition_assignments()


def test_salting_distributes_identical_rows_across_partitions(spark, as_if_huge, table):
    duplicates_df = spark.range(3000, numPartitions=100).selectExpr(
        "id div 3000 AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            max_partition_fraction(joins.skew_join(duplicates_df, table, "key")) < 0.2
        )


@pytest.mark.parametrize(
    ("threshold", "salted"),
    [("-1", True), ("7999", True), ("7k", True), ("8KB", False)],
)
def test_skew_join_skips_salting_within_broadcast_threshold(
    spark, as_if_huge, rows, threshold, salted
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_physical_plan(
            joins.skew_join(rows, spark.range(1000).toDF("key"), "key")
        )
    assert ("_salt" in plan, "BroadcastHashJoin" in plan) == (salted, not salted)


def test_lookup_join_broadcasts_once_table_size_is_known(lookups_only, rows, table):
    assert "Broadcast" not in get_physical_plan(joins.lookup_join(rows, table, "key"))
    sized_df = joins.with_known_size(table)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(rows, sized_df, "key")
    )
    assert joins.with_known_size(sized_df) is sized_df


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    df = spark.range(10_000)
    assert_same_rows(joins.prefilter(df, spark.range(-1, 2), "id"), [(0,), (1,)])
    assert joins.prefilter(df, spark.range(10**10), "id") is df


def test_skew_join_rejects_full_outer_join(rows, table):
    with pytest.raises(ValueError):
        joins.skew_join(rows, table, "key", "full")


def test_lookup_join_broadcasts_only_small_tables(spark, lookups_only, rows):
    def get_join_plan(num_rows: int) -> str:
        return get_physical_plan(
            joins.lookup_join(rows, spark.range(num_rows).toDF("key"), "key")
        )

    assert "BroadcastHashJoin" in get_join_plan(1_000)
    assert "Broadcast" not in get_join_plan(10**10)
