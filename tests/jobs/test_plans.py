"""Test physical query plans and report sort order."""

import re

import pytest

from fleetmart.plans import inputs, reports, steps
from tests.support.spark import get_physical_plan
from tests.support.tables import march


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.revenue_by_location, "total_revenue"),
        (reports.customer_rental_patterns, "rental_count"),
    ],
)
def test_standard_reports_are_sorted_descending(spark, sample_dir, job, column):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=True)


def test_report_prunes_unused_fact_columns(spark, sample_dir):
    plan = get_physical_plan(reports.revenue_by_location(spark, sample_dir))
    assert (
        "ReadSchema: struct<pickup_location_key:bigint,total_rental_amount:double>"
        in plan
    )


def test_fact_load_avoids_shuffle_with_small_customer_dim(spark, sample_dir):
    plan = get_physical_plan(steps.build_fact_batch(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 6
    assert "hashpartitioning" not in plan
    assert "EqualTo(is_current,true)" in plan


def test_only_salted_join_shuffles_with_large_customer_dim(
    spark, sample_dir, lookups_only
):
    plan = get_physical_plan(steps.build_fact_batch(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 5
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", plan)
    assert shuffle_keys == [("customer_id", "_salt")] * 2


def test_customer_join_shuffles_surrogate_keys_instead_of_strings(
    spark, sample_dir, lookups_only
):
    plan = get_physical_plan(steps.build_fact_batch(spark, sample_dir))
    (shuffle_projection,) = [
        line for line in plan.splitlines() if "SPARK_PARTITION_ID" in line
    ]
    assert "car_key#" in shuffle_projection
    assert not re.search(
        r"\b(make|model|pickup_location|start_date)#", shuffle_projection
    )


def test_small_lookups_are_not_broadcast_when_broadcast_is_disabled(
    spark, sample_dir, as_if_huge
):
    assert "Broadcast" not in get_physical_plan(
        steps.build_fact_batch(spark, sample_dir)
    )


def test_salting_preserves_column_pruning(spark, sample_dir, as_if_huge):
    plan = get_physical_plan(reports.location_shared_customers(spark, sample_dir))
    assert "_salt" in plan
    assert "ReadSchema: struct<customer_key:bigint,pickup_location_key:bigint>" in plan


def test_batch_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        inputs.read_feeds(spark, sample_dir).rentals([march(1), march(2)])
    )
    assert "PushedFilters: [In(batch_date, [2025-03-01,2025-03-02])]" in plan
