"""Test that backfills avoid redundant scans and shuffles. All rows are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from fleetmart.plans import repairs
from fleetmart.sources.warehouse import read_table
from tests.support.compare import assert_same_rows
from tests.support.spark import get_physical_plan
from tests.support.tables import (
    march,
    midnight,
    make_rental,
    make_small_star_schema,
    write_tables,
)


@pytest.fixture
def folder(tmp_path) -> str:
    """Write tables where the car and customer B each match two dimension rows.

    On March 2, customer A is updated and customer C is inserted.
    """
    star_tables = make_small_star_schema()
    star_tables["car_dim"].append((2, "V2", "Aro", "Uno", 2020))
    for key in (6, 7):
        star_tables["customer_dim"].append(
            (key, "B", "Bo", None, None, midnight(march(1)), None, True)
        )
    customers = [
        (1, march(2), "A", "Ann Lee", None, None),
        (2, march(2), "B", "Bo", None, None),
        (3, march(2), "C", "Cy", None, None),
        (4, march(4), "A", "Ann Low", None, None),
    ]
    rental_specs = [
        (1, "A"),
        (2, "B"),
        (3, "A"),
        (3, "B"),
        (3, "C"),
        (3, "unknown"),
        (4, "A"),
    ]
    rentals = [
        make_rental(n, march(day), customer_id=customer_id)
        for n, (day, customer_id) in enumerate(rental_specs, 1)
    ]
    rentals += [
        make_rental(8, march(3), car=("Aro", "Uno", 1900)),
        make_rental(9, march(2), amount=None),
    ]
    return write_tables(
        tmp_path, **star_tables, customer_feed=customers, rental_feed=rentals
    )


def test_backfill_diff_scans_rentals_once(spark, folder, lookups_only):
    changes_df = repairs.backfill_missed_day(spark, folder, folder, "20250302")
    scans = [
        line
        for line in get_physical_plan(changes_df).splitlines()
        if "FileScan" in line
    ]
    assert sum("rental_id" in scan for scan in scans) == 1
    initial_start = make_small_star_schema()["customer_dim"][0][5]
    march_1 = midnight(march(1))
    march_2 = midnight(march(2))
    assert_same_rows(
        changes_df,
        [
            (2, march(2), "R2", 0, 4, None, march_1),
            (3, march(3), "R3", 2, 2, initial_start, march_2),
            (5, march(3), "R5", 0, 2, None, march_2),
        ],
    )


def test_large_tables_are_not_rebalanced_before_write(spark, folder, lookups_only):
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        repairs.backfill_missed_day(spark, folder, folder, "20250302")
    written_dfs = [call.args[0]._df for call in write_spy.call_args_list]
    plans = [
        get_physical_plan(df) for df in written_dfs if "customer_key" in df.columns
    ]
    assert plans and not any("REBALANCE" in plan for plan in plans)
    assert_same_rows(
        read_table(spark, folder, "rentals_fact").groupBy("rental_id").count(),
        [("R1", 2), ("R2", 4), ("R3", 2), ("R4", 4), ("R5", 2), ("R7", 2)],
    )
