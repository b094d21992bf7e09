"""Test that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from fleetmart.plans import estimates
from fleetmart.sources.warehouse import read_table
from tests.support.compare import assert_same_rows, query
from tests.support.spark import settings

CUSTOMER_FACTS = """
    (SELECT customer_id, pickup_location_key, date AS start_date,
            date_trunc('month', date)::DATE AS month_start
     FROM rentals_fact
     JOIN customer_dim USING (customer_key)
     JOIN date_dim ON date_key = start_date_key)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    within_tolerance = [
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ]
    assert sum(within_tolerance) >= 0.99 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_distinct_customers_within_tolerance_at_every_cube_level(spark, folder):
    exact = query(
        folder,
        f"""
        SELECT ['location_month', 'location', 'month', 'total']
                   [grouping(pickup_location_key, month_start) + 1],
               pickup_location_key, month_start, count(*), count(DISTINCT customer_id)
        FROM {CUSTOMER_FACTS}
        GROUP BY CUBE (pickup_location_key, month_start)
        HAVING count(*) > 0
        """,
    )
    rows = estimates.approx_distinct_customers(spark, folder).collect()
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in exact])
    exact_counts = {row[:4]: row[4] for row in exact}
    assert_close_counts([(row.customers, exact_counts[row[:4]]) for row in rows])


def test_active_customers_within_tolerance_in_every_window(spark, folder):
    exact = query(
        folder,
        f"""
        SELECT date, count(*) FILTER (start_date = date),
               count(DISTINCT customer_id) FILTER (date - start_date < 7),
               count(DISTINCT customer_id) FILTER (date - start_date < 30),
               count(DISTINCT customer_id)
        FROM date_dim LEFT JOIN {CUSTOMER_FACTS} ON start_date BETWEEN date - 89 AND date
        GROUP BY date
        """,
    )
    rows = estimates.approx_active_customers(spark, folder).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in exact])
    exact_counts = {row[0]: row[2:] for row in exact}
    assert_close_counts(
        [pair for row in rows for pair in zip(row[2:], exact_counts[row.date])]
    )


def test_quantiles_are_within_rank_error_bound(spark, folder):
    groups = query(
        folder,
        """
        SELECT pickup_location_key, coalesce(list_sort(list(total_rental_amount)), [])
        FROM rentals_fact GROUP BY ROLLUP (pickup_location_key)
        """,
    )
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(values)) for key, values in groups]
    )
    for row in (row for row in rows if row.rental_count):
        values = dict(groups)[row.pickup_location_key]
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_values(spark, folder):
    exact = query(
        folder,
        """
        SELECT batch_date, field, value, count(*),
               sum(count(*)) OVER (PARTITION BY batch_date, field)
        FROM (UNPIVOT (SELECT batch_date, customer_id, rental_location.*, car.model
                       FROM rental_feed)
              ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME field VALUE value)
        GROUP BY batch_date, field, value
        """,
    )
    actual = {
        row[:3]: row for row in estimates.approx_heavy_hitters(spark, folder).collect()
    }
    assert actual.keys() <= {row[:3] for row in exact if row[3] >= 0.005 * row[4]}
    assert actual.keys() >= {row[:3] for row in exact if row[3] >= 0.01 * row[4]}
    for *key, count, total_records in exact:
        if row := actual.get(tuple(key)):
            assert row.field_records == total_records
            assert abs(row.estimated_count - count) <= 0.005 * total_records


def test_already_loaded_check_has_no_false_negatives(spark, folder):
    rows = estimates.approx_already_loaded(spark, folder).collect()
    sql = "SELECT rental_id, count(*) FROM rental_feed WHERE rental_id IS NOT NULL GROUP BY ALL"
    assert_same_rows([row[:2] for row in rows], query(folder, sql))
    loaded_ids = {row[0] for row in query(folder, "SELECT rental_id FROM rentals_fact")}
    assert all(row.maybe_loaded for row in rows if row.rental_id in loaded_ids)
    false_positive_flags = [
        row.maybe_loaded for row in rows if row.rental_id not in loaded_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_stratified_sample_has_exact_sizes_and_proportions_within_tolerance(
    spark, folder
):
    exact = query(
        folder,
        """
        SELECT pickup_location_key, count(*), least(count(*), 500), count(*) / least(count(*), 500),
               avg(is_long_rental::INT), avg((pickup_location_key != dropoff_location_key)::INT)
        FROM rentals_fact GROUP BY ALL
        """,
    )
    rows = estimates.stratified_rental_sample(spark, folder).collect()
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in exact])
    errors = defaultdict(list)
    for row, exact_row in zip(sorted(rows), sorted(exact)):
        errors[row.weight == 1] += [abs(a - b) for a, b in zip(row[4:], exact_row[4:])]
    assert max(errors[True], default=0) < 1e-12
    assert max(errors[False], default=0) <= 0.07


def test_seed_determines_sample_regardless_of_partitioning(spark, sample_dir, tmp_path):
    def collect_sample(name: str, seed: int) -> list:
        estimates.stratified_rental_sample(
            spark, sample_dir, str(tmp_path / name), seed
        )
        return sorted(
            read_table(spark, str(tmp_path / name), "rental_sample").collect()
        )

    baseline = collect_sample("first", seed=1)
    conf = {
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf):
        assert collect_sample("again", seed=1) == baseline
    assert collect_sample("other", seed=2) != baseline
