"""Tests that warehouse loads build on the source tables. All customer data is synthetic."""

import shutil
from pathlib import Path

import pytest

from fleetmart.loading import daily, dimensions
from fleetmart.plans import inputs, reports
from fleetmart.sources.warehouse import Warehouse, read_table
from tests.support.spark import get_physical_plan
from tests.support.tables import (
    march,
    make_rental,
    make_small_star_schema,
    write_tables,
)

OLD_FACT = ("OLD", 5, 1, 1, 2, 20250301, 20250302, 7.0, 1, 1, 7.0, 7.0, False)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path / "mart",
        **make_small_star_schema(),
        rentals_fact=[OLD_FACT],
        customer_feed=[
            (day, march(day), "A", f"name {day}", None, None) for day in (1, 2, 3)
        ],
        rental_feed=[make_rental(day, march(day)) for day in (1, 2, 3)],
    )


def collect_rental_ids(facts_df) -> list[str]:
    return sorted(row.rental_id for row in facts_df.collect())


def test_in_place_load_appends_to_existing_facts(spark, folder, tmp_path):
    warehouse = Warehouse(spark, folder, folder)
    daily.run_daily_load(warehouse, inputs.read_feeds(spark, folder), "20250301")
    assert reports.revenue_by_location(spark, folder).collect() == [("North", 107.0)]
    assert collect_rental_ids(warehouse.read_loaded_facts()) == ["R1"]
    assert get_physical_plan(warehouse.read_loaded_facts()).count("FileScan") == 1

    copied_df = read_table(
        spark, shutil.copytree(folder, f"{tmp_path}/copy"), "rentals_fact"
    )
    assert collect_rental_ids(copied_df) == ["OLD", "R1"]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_dry_run_resumes_from_source_state_without_modifying_source(spark, folder):
    feeds = inputs.read_feeds(spark, folder)
    daily.run_daily_load(
        Warehouse(spark, folder, folder), feeds, "20250302", since="20250301"
    )
    files_before = set(Path(folder).rglob("*"))

    dry_run = Warehouse(spark, folder)
    assert [batch.batch_date for batch in daily.catch_up(dry_run, feeds)] == [
        march(2),
        march(3),
    ]
    assert collect_rental_ids(dry_run.read("rentals_fact")) == ["OLD", "R1", "R2", "R3"]
    assert dry_run.read("customer_dim").count() == 4
    assert set(Path(folder).rglob("*")) == files_before


def test_folder_setup_preserves_unversioned_tables(spark, folder):
    dimensions.set_up_folder(Warehouse(spark, folder, folder), {})
    assert collect_rental_ids(read_table(spark, folder, "rentals_fact")) == ["OLD"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="car_dim"):
        read_table(spark, str(tmp_path), "car_dim")
