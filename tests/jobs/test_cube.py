"""Test exact customer counts in the revenue cube without per-level expansion, on synthetic data."""

from datetime import date, datetime
from itertools import product
from random import Random

from fleetmart.plans import reports
from fleetmart.plans.sql import load_definitions
from tests.support.compare import assert_same_rows, query
from tests.support.spark import get_physical_plan
from tests.support.tables import calendar, make_fact, write_tables


def test_computes_subtotals_without_exploding_customer_ids(spark, tmp_path, as_if_huge):
    days = [date(2024, 12, 31), date(2025, 1, 1)]
    # Each customer has two SCD2 versions; keys 20 and above have no match in the dimension.
    samples = Random(3).choices(
        list(product(range(22), (1, 2, 3), (1, 2, 3), days)), k=120
    )
    folder = write_tables(
        tmp_path,
        customer_dim=[
            (
                key,
                f"C{key // 2}",
                None,
                None,
                None,
                datetime(2024, 1, 1),
                None,
                key % 2 == 1,
            )
            for key in range(20)
        ],
        car_dim=[
            (n, f"V{n}", make, "Uno", 2020)
            for n, make in enumerate(["Aro", "aro", None], 1)
        ],
        location_dim=[(1, "L1", "North"), (2, "L2", "South"), (3, "L3", None)],
        date_dim=calendar(*days),
        rentals_fact=[
            make_fact("R", customer, car, (pickup, 1), day)
            for customer, car, pickup, day in samples
        ],
    )
    cube = reports.revenue_cube(spark, folder)
    plan_after_explode = get_physical_plan(cube).partition("Generate")[0]
    assert "customer_id" not in plan_after_explode
    assert_same_rows(cube, query(folder, load_definitions()["revenue_cube"]))
