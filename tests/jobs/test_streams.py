"""Test that streaming output is consistent across restarts and micro-batch boundaries."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from fleetmart.plans.sql import load_definitions
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming import customers, inbox, rentals
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, query
from tests.support.tables import march, make_rental, write_table


def test_late_arriving_records_do_not_overwrite_newer_records(
    spark, awkward_dir, tmp_path
):
    records = generate_edge_case_tables(seed=7)["rental_feed"]
    random.Random(1).shuffle(records)
    for part in range(4):
        write_table(
            tmp_path / "rental_feed" / f"{part}.parquet",
            "rental_feed",
            records[part::4],
        )
    warehouse = Warehouse(spark, awkward_dir)
    feed = inbox.read_inbox(spark, str(tmp_path), "rental_feed", maxFilesPerTrigger="1")
    rentals.start_latest_rentals(feed, warehouse).awaitTermination()

    rollup = rentals.latest_rentals(warehouse)
    assert rollup.table.version() == 4
    actual = warehouse.read("latest_rentals").drop("bucket")
    assert_same_rows(
        actual, query(awkward_dir, load_definitions()["stream_latest_rentals"])
    )


def test_customer_stream_fails_on_late_rows_for_completed_day(
    spark, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, empty_dir)

    def ingest_day(day: int) -> None:
        row = (day, march(day), "A", f"name {day}", None, None)
        write_table(
            tmp_path / "customer_feed" / f"{day}.parquet", "customer_feed", [row]
        )
        feed = inbox.read_inbox(spark, str(tmp_path), "customer_feed")
        customers.start_customer_history(feed, warehouse).awaitTermination()

    ingest_day(2)
    with pytest.raises(StreamingQueryException, match="arrived after"):
        ingest_day(1)
    assert [row.name for row in warehouse.read("customer_dim").collect()] == ["name 2"]


@pytest.mark.parametrize("rentals_first", [True, False])
def test_splitting_days_across_micro_batches_preserves_rental_statuses(
    spark, empty_dir, tmp_path, rentals_first
):
    warehouse = Warehouse(spark, empty_dir)
    feeds = ["rental_feed", "customer_feed"]
    for feed in feeds:
        (tmp_path / feed).mkdir()

    def ingest_day(day: int, renter_ids: dict[int, str], new_customer_id: str) -> None:
        batches = [
            [
                make_rental(i, march(day), customer_id=renter)
                for i, renter in renter_ids.items()
            ],
            [(day, march(day), new_customer_id, None, None, None)],
        ]
        for feed, rows in list(zip(feeds, batches))[:: 1 if rentals_first else -1]:
            write_table(tmp_path / feed / f"{day}.parquet", feed, rows)
            streams = [inbox.read_inbox(spark, str(tmp_path), name) for name in feeds]
            customers.start_awaiting_customers(*streams, warehouse).awaitTermination()

    ingest_day(1, {1: "same day", 2: "last moment", 3: "too late"}, "same day")
    ingest_day(4, {4: "never"}, "last moment")
    assert warehouse.read("expired_rentals").isEmpty()
    ingest_day(5, {}, "too late")
    expected_by_status = {
        "released": (2, march(4)),
        "expired": (3, None),
        "waiting": (4, None),
    }
    for status, expected in expected_by_status.items():
        actual = warehouse.read(customers.TABLES_BY_STATUS[status])
        assert_same_rows(
            actual.select("status", "record_no", "released_on"), [(status, *expected)]
        )
