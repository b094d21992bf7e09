"""Test on synthetic data that consecutive jobs sharing a warehouse never lose or duplicate rows."""

from datetime import date, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from fleetmart.loading import backfill, daily
from fleetmart.loading.deliveries import TableFeedSource
from fleetmart.loading.progress import StaleBatchError
from fleetmart.plans import inputs, loads, repairs, steps
from fleetmart.schemas import CUSTOMER_DIM, RENTALS_FACT
from fleetmart.sources.warehouse import Warehouse, read_table
from fleetmart.streaming import customers, inbox, rentals
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    make_fact,
    march,
    midnight,
    make_rental,
    make_small_star_schema,
    write_tables,
)


def write_star_schema(folder, **tables) -> str:
    return write_tables(folder, **make_small_star_schema() | tables)


def make_name_changes(days: list[date]) -> list[tuple]:
    return [(i, day, "A", f"name {i}", None, None) for i, day in enumerate(days)]


def collect_fact_keys(facts) -> list[tuple]:
    return sorted(facts.select("rental_id", "customer_key").collect())


def files(spark, folder: str, table: str, mark: str) -> set[str]:
    return {
        path for path in read_table(spark, folder, table).inputFiles() if mark in path
    }


def test_loads_facts_for_all_days_after_multi_pass_customer_load(spark, tmp_path):
    days = [march(1) + timedelta(offset) for offset in range(daily.DAYS_PER_PASS + 1)]
    feed = [make_rental(i, day) for i, day in enumerate(days)]
    folder = write_star_schema(
        tmp_path, customer_feed=make_name_changes(days), rental_feed=feed
    )
    loads.customer_scd2_load(spark, folder, folder)
    expected = sorted((f"R{i}", 6 + i) for i in range(len(days)))
    assert collect_fact_keys(loads.daily_load(spark, folder, folder)) == expected


def test_loads_facts_for_all_days_after_customer_stream(spark, tmp_path):
    feed = [make_rental(day, march(day)) for day in (1, 2, 3, 4)]
    folder = write_star_schema(
        tmp_path,
        customer_feed=make_name_changes([march(1), march(3), march(4)]),
        rental_feed=feed,
    )
    warehouse = Warehouse(spark, folder, folder)
    closed_version_files = []

    def start_query(stream):
        closed_version_files.append(
            files(spark, folder, "customer_dim", "is_current=false")
        )
        return customers.start_customer_history(stream, warehouse)

    inbox.replay({"customer_feed": warehouse.read("customer_feed")}, start_query)
    loaded = loads.daily_load(spark, folder, folder)
    assert collect_fact_keys(loaded) == [("R1", 6), ("R2", 6), ("R3", 7), ("R4", 8)]
    assert closed_version_files[0] < closed_version_files[1] < closed_version_files[2]
    assert closed_version_files[2] < files(
        spark, folder, "customer_dim", "is_current=false"
    )


def test_catalog_tables_resume_from_source_warehouse_progress(spark, tmp_path):
    days = [march(1), march(2), march(3)]
    feed = [make_rental(i, day) for i, day in enumerate(days)]
    folder = write_star_schema(
        tmp_path, customer_feed=make_name_changes(days), rental_feed=feed
    )
    loads.daily_load(spark, folder, folder, "20250301")
    loads.customer_scd2_load(spark, folder, folder)
    loads.warehouse_load_and_report(spark, folder, namespace="continued")
    assert collect_fact_keys(spark.table("continued.rentals_fact")) == [
        ("R0", 6),
        ("R1", 7),
        ("R2", 8),
    ]
    assert spark.table("continued.customer_dim").count() == 4


def test_skipped_day_is_rejected_as_stale_then_backfilled(spark, tmp_path):
    customer_feed = [
        (1, march(1), "B", "Bo", None, None),
        (2, march(2), "A", "Ann Lee", None, None),
        (3, march(2), "C", "Cy", None, None),
        (4, march(2), "B", "Bob", None, None),
        (5, march(3), "A", "Ann Lee", None, None),
        (6, march(3), "B", "Bo", None, None),
        (7, march(3), "D", "Di", None, None),
    ]
    rental_specs = [(1, "B"), (2, "A"), (3, "A"), (3, "B"), (3, "C"), (3, "D")]
    feed = [
        make_rental(i, march(day), customer_id=customer)
        for i, (day, customer) in enumerate(rental_specs, 1)
    ]
    folder = write_star_schema(tmp_path, customer_feed=customer_feed, rental_feed=feed)
    for day in ("20250301", "20250303"):
        loads.daily_load(spark, folder, folder, day)
    with pytest.raises(StaleBatchError, match="2025-03-02"):
        loads.daily_load(spark, folder, folder)
    warehouse = Warehouse(spark, folder, folder)
    feed_source = inputs.read_feeds(spark, folder)
    truncated_feeds = [
        df.filter("day(batch_date) < 3") for df in vars(feed_source).values()
    ]
    with pytest.raises(ValueError, match="2025-03-03 are gone"):
        backfill.backfill_day(warehouse, TableFeedSource(*truncated_feeds), "20250302")
    first_day_files = files(spark, folder, "rentals_fact", "2025-03-01")

    march_1, march_2, march_3 = (midnight(march(day)) for day in (1, 2, 3))
    assert_same_rows(
        repairs.backfill_missed_day(spark, folder, folder, "20250302"),
        [
            (2, march(2), "R2", 0, 1, None, march_2),
            (3, march(3), "R3", 1, 1, march_3, march_2),
            (4, march(3), "R4", 1, 1, march_1, march_3),
            (5, march(3), "R5", 0, 1, None, march_2),
        ],
    )
    history = warehouse.read("customer_dim")
    facts = warehouse.read("rentals_fact")
    assert collect_fact_keys(facts) == [
        ("R1", 6),
        ("R2", 7),
        ("R3", 7),
        ("R4", 11),
        ("R5", 10),
        ("R6", 8),
    ]
    current_names = {7: "Ann Lee", 8: "Di", 10: "Cy", 11: "Bo"}
    assert_same_rows(
        history.select("customer_key", "name", "end_date", "is_current"),
        [
            (5, "Ann", march_2, False),
            (6, "Bo", march_2, False),
            (9, "Bob", march_3, False),
        ]
        + [(key, name, None, True) for key, name in current_names.items()],
    )
    assert files(spark, folder, "rentals_fact", "2025-03-01") == first_day_files

    assert repairs.backfill_missed_day(spark, folder, folder, "20250302").isEmpty()
    assert_same_rows(warehouse.read("customer_dim").select(history.columns), history)
    assert_same_rows(warehouse.read("rentals_fact"), facts)


def test_backfill_matches_in_order_load_on_sample_data(spark, sample_dir, tmp_path):
    def load_tables(name: str, job) -> list:
        job(spark, sample_dir, str(tmp_path / name))
        warehouse = Warehouse(spark, sample_dir, str(tmp_path / name))
        history = warehouse.read("customer_dim").select(*CUSTOMER_DIM)
        facts = warehouse.read_loaded_facts().join(history, "customer_key", "left")
        return [history.drop("customer_key"), facts.drop("customer_key")]

    for pair in zip(
        load_tables("late", repairs.backfill_missed_day),
        load_tables("timely", loads.daily_load),
    ):
        assert_same_rows(*pair)


def test_fact_load_resolves_new_customers_and_returns_only_current_batch(
    spark, tmp_path
):
    folder = write_star_schema(
        tmp_path,
        customer_feed=[
            *make_name_changes([march(1)]),
            (9, march(1), "B", "Bo", None, None),
        ],
        rental_feed=[
            make_rental(1, march(1)),
            make_rental(2, march(2), customer_id="B"),
        ],
    )
    loads.customer_scd2_load(spark, folder, folder)
    assert collect_fact_keys(
        loads.load_rentals_fact(spark, folder, folder, "20250301")
    ) == [("R1", 6)]
    assert collect_fact_keys(
        loads.load_rentals_fact(spark, folder, folder, "20250302")
    ) == [("R2", 7)]
    assert loads.load_rentals_fact(spark, folder, folder, "NA").isEmpty()
    expected = steps.build_fact_batch(spark, folder)
    assert_same_rows(steps.scan_table(spark, folder).select(expected.columns), expected)


@pytest.mark.parametrize("summary_first", [False, True])
def test_replayed_rental_is_counted_once_in_summary_and_facts(
    spark, tmp_path, summary_first
):
    feed = [make_rental(1, march(1)), make_rental(2, march(1), customer_id="B")]
    feed += [make_rental(3, march(2)), make_rental(4, march(2), customer_id="B")]
    folder = write_star_schema(
        tmp_path, customer_feed=[(1, march(2), "B", "Bo", None, None)], rental_feed=feed
    )
    refresh_summary = partial(loads.revenue_summary_refresh, spark, folder, folder)
    if summary_first:
        assert_same_rows(refresh_summary(), [(march(1), 1, 2, 200.0, march(2))])
    repairs.replay_rejected_rentals(spark, folder, folder)
    assert_same_rows(refresh_summary(), [(march(1), 1, 4, 400.0, march(2))])
    for _ in range(2):
        loaded = loads.daily_load(spark, folder, folder)
        assert collect_fact_keys(loaded) == [("R1", 5), ("R2", 6), ("R3", 5), ("R4", 6)]
    with patch.object(
        Warehouse, "read_facts", side_effect=AssertionError("read the old facts")
    ):
        assert_same_rows(refresh_summary(), [(march(1), 1, 4, 400.0, march(2))])


def test_write_jobs_preserve_fact_schema(spark, tmp_path):
    feed = [make_rental(1, march(1)), make_rental(2, march(1), customer_id="B")]
    folder = write_star_schema(
        tmp_path,
        rentals_fact=[make_fact("OLD"), make_fact("OLD")],
        customer_feed=[(1, march(2), "B", "Bo", None, None)],
        rental_feed=[*feed, make_rental(3, march(2), rental_id="R1", amount=7.0)],
    )
    warehouse = Warehouse(spark, folder, folder)
    start_query = partial(rentals.start_fact_load, warehouse=warehouse)
    inbox.replay({"rental_feed": warehouse.read("rental_feed")}, start_query)
    for job in (
        repairs.replay_rejected_rentals,
        repairs.rentals_fact_upsert,
        repairs.rentals_fact_dedup,
        repairs.customer_history_repair,
        repairs.repair_orphan_keys,
    ):
        job(spark, folder, folder)
        facts = warehouse.read("rentals_fact")
        assert dict(facts.dtypes) == RENTALS_FACT | {
            "record_no": "bigint",
            "batch_date": "date",
        }
    expected = [("OLD", None, 100.0), ("R1", 3, 7.0), ("R2", 2, 100.0)]
    assert_same_rows(facts.select("rental_id", "record_no", "amount"), expected)


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    feed = [
        make_rental(1, march(1)),
        make_rental(2, march(2)),
        make_rental(3, march(2)),
    ]
    folder = write_star_schema(
        tmp_path, rentals_fact=[make_fact("OLD")], rental_feed=feed
    )
    loads.daily_load(spark, folder, folder)
    list_fact_files = partial(files, spark, folder, "rentals_fact")
    unaffected_files = list_fact_files("") - list_fact_files("2025-03-02")
    correction = make_rental(4, march(3), rental_id="R2", amount=7.0)
    write_star_schema(
        tmp_path, rentals_fact=[make_fact("OLD")], rental_feed=[correction]
    )
    merged = repairs.rentals_fact_upsert(spark, folder, folder)
    unchanged_rows = [(rental_id, 100.0, "kept") for rental_id in ("OLD", "R1", "R3")]
    expected = [*unchanged_rows, ("R2", 7.0, "replaced")]
    assert_same_rows(merged.select("rental_id", "amount", "action"), expected)
    assert len(unaffected_files) == 2 and unaffected_files < list_fact_files("")


def test_orphan_key_repair_inserts_placeholders_once(spark, tmp_path):
    orphan = make_fact("X", customer=-3, car=9, route=(8, 8), keys=(20240229, 20250230))
    folder = write_star_schema(
        tmp_path, rentals_fact=[make_fact("fine"), orphan, orphan]
    )
    invalid_date_row = ("date_dim", 20250230, None, 2, 200.0)
    missing_keys = [("customer_dim", -3), ("car_dim", 9), ("location_dim", 8)]
    assert_same_rows(
        repairs.repair_orphan_keys(spark, folder, folder),
        [(table, key, f"UNKNOWN-{key}", 2, 200.0) for table, key in missing_keys]
        + [("date_dim", 20240229, "2024-02-29", 2, 200.0), invalid_date_row],
    )
    assert_same_rows(
        repairs.repair_orphan_keys(spark, folder, folder), [invalid_date_row]
    )
    placeholders = {
        "customer_dim": (
            -3,
            "UNKNOWN--3",
            None,
            None,
            None,
            datetime(1970, 1, 1),
            None,
            True,
        ),
        "car_dim": (9, "UNKNOWN-9", None, None, None),
        "location_dim": (8, "UNKNOWN-8", None),
        "date_dim": (20240229, date(2024, 2, 29), 2024, 2, 29, 1),
    }
    for table, row in placeholders.items():
        assert_same_rows(
            read_table(spark, folder, table), [*make_small_star_schema()[table], row]
        )


def test_erasure_removes_pii_from_all_output_files(spark, tmp_path):
    def make_version(
        key: int, customer_id: str, valid_from: date = date(2020, 1, 1)
    ) -> tuple:
        return (
            key,
            customer_id,
            f"name {key}",
            "x@example.org",
            "1",
            midnight(valid_from),
            None,
            True,
        )

    ids = ["gone", "gone", "returns a car", "in feed", "A", "changed"]
    folder = write_star_schema(
        tmp_path,
        customer_dim=[
            *map(make_version, range(6), ids),
            make_version(6, "changed", march(10)),
        ],
        rentals_fact=[
            make_fact("R1", customer=0),
            make_fact("R2", customer=2, keys=(1, 20250310)),
        ],
        customer_feed=[(1, march(1), "in feed", None, None, None)],
        rental_feed=[make_rental(1, march(1), amount=None)],
    )
    for _ in range(2):
        result = repairs.erase_dormant_customers(spark, folder, folder, march(10))
        retained = [(key, f"name {key}", False) for key in range(2, 7)]
        erased = [(0, None, True), (1, None, True)]
        assert_same_rows(
            result.select("customer_key", "name", "erased"), erased + retained
        )
    raw_rows = spark.read.parquet(f"{folder}/retained_customers").filter(
        "customer_id = 'gone'"
    )
    assert raw_rows.select("name", "email", "phone").distinct().collect() == [
        (None, None, None)
    ]
    assert_same_rows(
        read_table(spark, folder, "erased_customers"), [("gone", march(10))]
    )
    with pytest.raises(ValueError, match="new target"):
        repairs.erase_dormant_customers(spark, folder, folder, march(11))
