"""Test that write jobs are idempotent and persist the expected output."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import coalesce, col, lit

from fleetmart.loading import corrections
from fleetmart.plans import loads, repairs
from fleetmart.quality import stored
from fleetmart.schemas import RENTAL_FIELDS, RENTALS_FACT
from fleetmart.sources.versioned import VersionedTable
from fleetmart.sources.warehouse import Warehouse, read_table
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda job: job(spark, awkward_dir, str(tmp_path))


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path) -> Warehouse:
    return Warehouse(spark, awkward_dir, str(tmp_path))


@pytest.mark.parametrize("job", [loads.load_location_dim, loads.load_car_dim])
def test_dimension_reload_inserts_no_rows(run, job):
    first = run(job)
    assert_same_rows(run(job), first.withColumn("inserted", lit(False)))


def test_extend_date_dim_is_idempotent(run, warehouse):
    expected_count = (
        warehouse.read("date_dim").count() + run(loads.extend_date_dim).count()
    )
    assert run(loads.extend_date_dim).isEmpty()
    assert warehouse.read("date_dim").count() == expected_count


@pytest.mark.parametrize(
    "job",
    [
        loads.customer_scd2_load,
        loads.revenue_summary_refresh,
        loads.rentals_wide_export,
    ],
)
def test_rerun_returns_same_rows(run, job):
    assert_same_rows(run(job), run(job))


def test_export_is_partitioned_by_month(run, tmp_path):
    month_count = (
        run(loads.rentals_wide_export).select("start_month").distinct().count()
    )
    assert len(list(tmp_path.glob("rentals_wide/*/start_month=*"))) == month_count > 1


def test_fact_upsert_is_idempotent(run):
    first = run(repairs.rentals_fact_upsert)
    second = run(repairs.rentals_fact_upsert)
    assert_same_rows(second, first.replace("inserted", "replaced", "action"))


def test_fact_deduplication_is_idempotent(run):
    first = run(repairs.rentals_fact_dedup)
    second = run(repairs.rentals_fact_dedup)
    assert_same_rows(second, first.withColumn("copies", lit(1)))


def test_history_repair_passes_audit_and_preserves_fact_customer_mapping(
    run, warehouse
):
    def collect_facts_with_customer_id() -> list:
        customer_ids = warehouse.read("customer_dim").select(
            "customer_key", "customer_id"
        )
        resolved_id = coalesce("customer_id", col("customer_key").cast("string"))
        joined = warehouse.read("rentals_fact").join(
            customer_ids, "customer_key", "left"
        )
        return (
            joined.withColumn("customer_key", resolved_id)
            .select(*RENTALS_FACT)
            .collect()
        )

    before = collect_facts_with_customer_id()
    assert not stored.find_history_violations(warehouse.read("customer_dim")).isEmpty()
    run(repairs.customer_history_repair)
    assert stored.find_history_violations(warehouse.read("customer_dim")).isEmpty()
    assert_same_rows(collect_facts_with_customer_id(), before)


def test_quarantine_replay_loads_recovered_rentals_exactly_once(run, warehouse):
    num_rejected = run(repairs.rejected_rentals).count()
    assert set(RENTAL_FIELDS) < set(warehouse.read("rejected_rentals").columns)

    original_replace = VersionedTable.replace

    def crash_on_quarantine(table, rows, **metadata):
        if (
            table.path.endswith("rejected_rentals")
            and warehouse.table("rentals_fact").exists()
        ):
            raise OSError("power cut")
        original_replace(table, rows, **metadata)

    with patch.object(VersionedTable, "replace", crash_on_quarantine), pytest.raises(
        OSError
    ):
        run(repairs.replay_rejected_rentals)
    appended = warehouse.read_facts().filter("batch_date IS NOT NULL")
    quarantine = warehouse.table("rejected_rentals")
    quarantine.append(quarantine.read().limit(0))
    recovered = corrections.replay_quarantine(warehouse).filter("stage IS NULL")

    assert_same_rows(warehouse.read_facts().filter("batch_date IS NOT NULL"), appended)
    assert_same_rows(
        *[df.select("rental_id").distinct() for df in (appended, recovered)]
    )
    assert appended.join(
        warehouse.read("customer_dim"), "customer_key", "left_anti"
    ).isEmpty()
    assert (
        warehouse.read("rejected_rentals").count()
        == num_rejected - recovered.count()
        < num_rejected
    )
    assert corrections.replay_quarantine(warehouse).filter("stage IS NULL").isEmpty()


def test_corrupt_files_are_quarantined_in_full(spark, run, warehouse, tmp_path):
    for _ in range(2):
        corrupt = (
            run(loads.read_rental_files)
            .filter("corrupt")
            .select("file_name", "batch_date")
        )
        expected = warehouse.read("rental_files").join(corrupt, corrupt.columns)
        assert_same_rows(read_table(spark, str(tmp_path), "corrupt_files"), expected)
    assert not corrupt.isEmpty()
