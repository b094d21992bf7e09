"""Test daily load ordering, reruns, rejections and crash recovery. All customers are synthetic."""

from unittest.mock import patch

import pytest

from fleetmart.loading import daily
from fleetmart.loading.customers import MERGE_THEN_INSERT
from fleetmart.loading.deliveries import TableFeedSource
from fleetmart.loading.progress import Progress, StaleBatchError
from fleetmart.plans import inputs, loads
from fleetmart.sources.files import Files
from fleetmart.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    march,
    make_rental,
    make_small_star_schema,
    write_tables,
)

CUSTOMERS = [
    (1, march(1), "B", "Bo", None, None),
    (2, march(1), None, "Nobody", None, None),
    (3, march(2), "A", "Ann Lee", "ann@example.org", "1"),
    (4, march(3), "C", "Cy", None, None),
]

RENTALS = [
    make_rental(1, march(1)),
    make_rental(2, march(1), customer_id="B"),
    make_rental(3, march(1), customer_id="C"),
    make_rental(4, march(1), amount=None),
    make_rental(5, march(2)),
    make_rental(6, march(3), customer_id="C"),
]

# (rental_id, customer_key) pairs. Surrogate keys: original A = 5, B = 6, renamed A = 7, C = 8.
EXPECTED_FACTS = [("R1", 5), ("R2", 6), ("R5", 7), ("R6", 8)]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("source")
    return write_tables(
        source_dir,
        **make_small_star_schema(),
        customer_feed=CUSTOMERS,
        rental_feed=RENTALS,
    )


@pytest.fixture
def warehouse(spark, source, tmp_path) -> Warehouse:
    return Warehouse(spark, source, str(tmp_path))


@pytest.fixture
def deliveries(spark, source) -> TableFeedSource:
    return inputs.read_feeds(spark, source)


def read_stored_facts(warehouse: Warehouse) -> list:
    return sorted(
        warehouse.read("rentals_fact").select("rental_id", "customer_key").collect()
    )


def test_loads_rentals_for_new_customers_and_reports_rejected_rows(
    warehouse, deliveries
):
    (counts,) = daily.run_daily_load(warehouse, deliveries, "NA", run_date=march(1))
    assert read_stored_facts(warehouse) == EXPECTED_FACTS[:2]
    assert (counts.rows_read, counts.rows_invalid, counts.rows_loaded) == (4, 1, 2)
    assert (counts.rows_unresolved, counts.null_customer_key, counts.null_car_key) == (
        1,
        1,
        0,
    )
    assert [row.name for row in warehouse.read("refused_customers").collect()] == [
        "Nobody"
    ]


def test_catch_up_matches_sequential_daily_loads(spark, source, warehouse, deliveries):
    daily_counts = []
    for day in ("20250301", "20250302", "20250303"):
        daily_counts += daily.run_daily_load(warehouse, deliveries, day)
    assert read_stored_facts(warehouse) == EXPECTED_FACTS

    catch_up_warehouse = Warehouse(spark, source)
    with patch.object(daily, "DAYS_PER_PASS", 2):
        assert (
            daily.run_daily_load(
                catch_up_warehouse, deliveries, "20250303", since="20250101"
            )
            == daily_counts
        )
    for table in ("customer_dim", "rentals_fact"):
        assert_same_rows(catch_up_warehouse.read(table), warehouse.read(table))


def test_rerun_overwrites_latest_batch_and_rejects_stale_batches(warehouse, deliveries):
    daily.catch_up(warehouse, deliveries)
    customers_df = warehouse.read("customer_dim")
    for stale_kwargs in (
        {"batch_date": "20250302"},
        {"batch_date": "20250304", "since": "20250301"},
    ):
        with pytest.raises(StaleBatchError):
            daily.run_daily_load(warehouse, deliveries, **stale_kwargs)

    daily.run_daily_load(warehouse, deliveries, "20250303")
    assert read_stored_facts(warehouse) == EXPECTED_FACTS
    feeds_without_rentals = TableFeedSource(
        deliveries.customer_feed, deliveries.rental_feed.limit(0)
    )
    daily.run_daily_load(warehouse, feeds_without_rentals, "20250303")
    assert read_stored_facts(warehouse) == EXPECTED_FACTS[:3]
    assert_same_rows(warehouse.read("customer_dim"), customers_df)


def test_rerun_with_corrected_customer_leaves_one_current_version(
    warehouse, deliveries
):
    daily.run_daily_load(warehouse, deliveries, "20250301")
    corrected_df = deliveries.customer_feed.replace("Bo", "Bob", "name")
    daily.run_daily_load(
        warehouse, TableFeedSource(corrected_df, deliveries.rental_feed), "20250301"
    )
    versions_df = warehouse.read("customer_dim").filter("customer_id = 'B'")
    assert_same_rows(
        versions_df.select("name", "is_current"), [("Bo", False), ("Bob", True)]
    )
    assert read_stored_facts(warehouse) == [("R1", 5), ("R2", 7)]


def test_merge_then_insert_duplicates_rentals_for_unchanged_customer(
    warehouse, deliveries
):
    unchanged_df = deliveries.customer_feed.replace("Ann Lee", "Ann", "name")
    resent_feeds = TableFeedSource(unchanged_df, deliveries.rental_feed)
    daily.run_daily_load(warehouse, resent_feeds, "20250302", history=MERGE_THEN_INSERT)
    assert read_stored_facts(warehouse) == [("R5", 5), ("R5", 6)]


def test_simulated_restart_detects_unfinished_batch(spark, source):
    original_load_days = daily.load_days
    unfinished_per_call = []

    def load_days_spy(warehouse, *args):
        unfinished_per_call.append(Progress.of(warehouse).unfinished)
        return original_load_days(warehouse, *args)

    with patch.object(daily, "load_days", load_days_spy):
        loads.daily_load_restart(spark, source)
    assert unfinished_per_call == [[], [], [march(3)], []]


def test_malformed_batch_date_writes_nothing(warehouse, deliveries, tmp_path):
    with pytest.raises(ValueError):
        daily.run_daily_load(warehouse, deliveries, "2025-03-01")
    assert not list(tmp_path.iterdir())


def test_writes_no_fact_files_when_all_rentals_are_invalid(
    warehouse, deliveries, tmp_path
):
    null_amount_df = deliveries.rental_feed.filter("amount IS NULL")
    invalid_feeds = TableFeedSource(deliveries.customer_feed, null_amount_df)
    daily.run_daily_load(warehouse, invalid_feeds, "20250301")
    assert not list(tmp_path.glob("rentals_fact/**/*.parquet"))
    assert Progress.of(warehouse).unfinished == []


@pytest.mark.parametrize(
    ("crashing_table", "unfinished", "rerun_since"),
    [("customer_dim", [], "20250301"), ("rentals_fact", [march(1), march(2)], None)],
)
def test_recovers_from_crash_between_data_write_and_version_commit(
    warehouse, deliveries, crashing_table, unfinished, rerun_since
):
    original_create_text = Files.create_text

    def fail_on_commit(fs, path, text):
        if f"/{crashing_table}/" in path:
            raise OSError("power cut")
        original_create_text(fs, path, text)

    with patch.object(Files, "create_text", fail_on_commit), pytest.raises(OSError):
        daily.run_daily_load(warehouse, deliveries, "20250302", since="20250301")
    assert Progress.of(warehouse).unfinished == unfinished
    assert not warehouse.table(crashing_table).exists()

    daily.run_daily_load(warehouse, deliveries, "20250303", since=rerun_since)
    assert read_stored_facts(warehouse) == EXPECTED_FACTS
