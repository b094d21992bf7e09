"""Test the daily load into tables in a catalog namespace. All customers are synthetic."""

import uuid
from unittest.mock import patch

import pytest

from fleetmart.plans import loads
from fleetmart.schemas import STAR_TABLES
from fleetmart.sources.catalog import Namespace
from fleetmart.sources.connection import Connection
from tests.support.compare import assert_same_rows
from tests.support.tables import march, make_rental, write_tables

EXPECTED_FACTS = [("R1", 1), ("R3", 2), ("R4", 3)]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    customer_specs = [(1, "A", "Ann"), (2, "A", "Ann Lee"), (2, "B", "Bo")]
    rental_specs = [(1, "A"), (1, "B"), (2, "A"), (2, "B")]
    return write_tables(
        tmp_path_factory.mktemp("source"),
        location_list=[(1, "L1", "North"), (2, "L2", "South")],
        car_list=[(1, "V1", "Aro", "Uno", 2020)],
        customer_feed=[
            (n, march(day), *customer, None, None)
            for n, (day, *customer) in enumerate(customer_specs)
        ],
        rental_feed=[
            make_rental(n, march(day), customer_id=customer_id)
            for n, (day, customer_id) in enumerate(rental_specs, 1)
        ],
    )


@pytest.fixture
def mart(spark, source, tmp_path) -> str:
    namespace = f"mart_{uuid.uuid4().hex}"
    loads.warehouse_setup(spark, source, str(tmp_path), namespace)
    return namespace


def read_stored_facts(spark, mart: str) -> list:
    return sorted(
        spark.sql(f"SELECT rental_id, customer_key FROM {mart}.rentals_fact").collect()
    )


def test_each_load_is_visible_in_catalog_tables(spark, source, mart, caplog):
    with caplog.at_level("INFO", "fleetmart"):
        loads.warehouse_load_and_report(
            spark, source, namespace=mart, batch_date="20250301"
        )
    assert read_stored_facts(spark, mart) == EXPECTED_FACTS[:1]
    assert "rental_id='R1'" in caplog.text

    for day in (None, "20250302", "NA"):
        reports_df = loads.warehouse_load_and_report(
            spark, source, namespace=mart, batch_date=day
        )
        assert read_stored_facts(spark, mart) == EXPECTED_FACTS
    customer_rows = [("customer", name, 1, 100.0, 3.0) for name in ("Ann Lee", "Bo")]
    assert_same_rows(reports_df, [("location", "North", 3, 300.0, 3.0), *customer_rows])
    assert all(
        spark.table(f"{mart}.{name}").dtypes == list(STAR_TABLES[name].items())
        for name in STAR_TABLES
    )


@pytest.mark.parametrize(
    ("method", "table", "written"),
    [
        ("replace", "customer_dim", True),
        ("append", "rentals_fact", False),
        ("append", "rentals_fact", True),
    ],
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, source, mart, method, table, written
):
    original_write = getattr(Namespace, method)

    def fail_on_write(namespace, df, name):
        if name != table or written:
            original_write(namespace, df, name)
        if name == table:
            raise OSError("power cut")

    with patch.object(Namespace, method, fail_on_write), pytest.raises(OSError):
        loads.warehouse_load_and_report(spark, source, namespace=mart)
    loads.warehouse_load_and_report(
        spark, source, namespace=mart, batch_date="20250302"
    )
    assert read_stored_facts(spark, mart) == EXPECTED_FACTS
    assert spark.table(f"{mart}.customer_dim").count() == 3


def test_rerunning_setup_resets_load_progress(spark, source, mart, tmp_path):
    loads.warehouse_load_and_report(spark, source, namespace=mart)
    loads.warehouse_setup(spark, source, str(tmp_path), mart)
    loads.warehouse_load_and_report(spark, source, namespace=mart)
    assert read_stored_facts(spark, mart) == EXPECTED_FACTS


def test_file_connection_rejects_overwrite(spark, source):
    with pytest.raises(ValueError, match="never overwritten"):
        Connection.parquet(source).replace(spark.range(1), "customer_dim")
