"""Test reports and audits against hand-computed results on small synthetic tables."""

from datetime import date, datetime

import pytest

from fleetmart.plans import all_jobs, audits, steps
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    calendar,
    make_fact,
    march,
    make_rental,
    make_small_star_schema,
    write_tables,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
FRIDAY = date(2025, 2, 28)
FIRST = march(1)
SECOND = march(2)
THIRD = march(3)
LAST_YEAR = datetime(2024, 1, 1)
NEW_YEAR = datetime(2025, 1, 1)

REPORT_TABLES = {
    "date_dim": calendar(FRIDAY, THIRD),
    "location_dim": [(1, "L1", "North"), (2, "L2", "South")],
    "car_dim": [(1, "V1", "Aro", "Uno", 2020), (2, "V2", "Bex", "Due", 2021)],
    "customer_dim": [
        (4, "A", "Annie", "a@example.org", None, LAST_YEAR, NEW_YEAR, False),
        (5, "A", "Ann", None, None, NEW_YEAR, None, True),
        (6, "B", "Bo", " A@example.org", None, NEW_YEAR, None, True),
        (7, "C", "Cy", None, None, NEW_YEAR, None, True),
    ],
    "rentals_fact": [
        *[make_fact("R1", customer=4, start=FRIDAY)] * 3,
        make_fact("R2", car=2, route=(2, 2), amount=30.0, quantity=2),
        make_fact("R3", customer=6, route=(1, 1), days=1, amount=20.0),
    ],
}

EXPECTED_REPORTS = {
    "revenue_by_location": [("North", 320.0), ("South", 60.0)],
    "revenue_by_car": [("Aro", "Uno", 2020, 4, 320.0), ("Bex", "Due", 2021, 1, 60.0)],
    "revenue_by_period": [
        ("day", FRIDAY, 3, 300.0),
        ("day", FIRST, 2, 80.0),
        ("month", FEBRUARY, 3, 300.0),
        ("month", FIRST, 2, 80.0),
        ("quarter", JANUARY, 5, 380.0),
        ("year", JANUARY, 5, 380.0),
    ],
    "duration_distribution": [(1, 1, 20.0), (2, 4, 360.0)],
    "location_flows": [
        ("North", "South", 3, 300.0),
        ("South", "South", 1, 60.0),
        ("North", "North", 1, 20.0),
    ],
    "rental_kpi_trend": [(2025, 2, 3, 50.0, 0, 0.0), (2025, 3, 2, 25.0, 0, 0.0)],
    "revenue_cube": [
        (level, *dimensions, *totals)
        for location, make, *totals in [
            ("North", "Aro", 4, 320.0, 2),
            ("South", "Bex", 1, 60.0, 1),
        ]
        for level, *dimensions in [
            (0, location, make, 2025),
            (1, location, make, None),
            (2, location, None, 2025),
            (3, location, None, None),
            (4, None, make, 2025),
            (5, None, make, None),
        ]
    ]
    + [(6, None, None, 2025, 5, 380.0, 2), (7, None, None, None, 5, 380.0, 2)],
    "top_cars_per_location": [
        (1, JANUARY, 1, "Aro", "Uno", 4, 32000),
        (2, JANUARY, 1, "Bex", "Due", 1, 6000),
    ],
    "location_revenue_growth": [
        (1, FEBRUARY, 30000, None, None, None, None),
        (1, FIRST, 2000, 30000, None, 1 / 15, None),
        (2, FIRST, 6000, None, None, None, None),
    ],
    "rolling_location_revenue": [
        (key, day, daily_total, running_total, running_total, running_total)
        for key, amounts in {
            1: [(30000, 30000), (2000, 32000), (0, 32000), (0, 32000)],
            2: [(0, 0), (6000, 6000), (0, 6000), (0, 6000)],
        }.items()
        for day, (daily_total, running_total) in zip(
            [FRIDAY, FIRST, SECOND, THIRD], amounts
        )
    ],
    "earned_revenue_by_month": [
        (1, FEBRUARY, 3, 3, 150.0),
        (1, FIRST, 4, 4, 170.0),
        (2, FIRST, 1, 2, 60.0),
    ],
    "daily_rate_percentiles": [
        ("Aro", FEBRUARY, 3, *[50.0] * 4),
        ("Aro", FIRST, 1, *[20.0] * 4),
        ("Bex", FIRST, 1, *[30.0] * 4),
    ],
    "customer_rental_patterns": [("Ann", 1, 2.0), ("Bo", 1, 1.0)],
    "customer_lifetime_value": [
        ("A", "Ann", 4, 0, 36000, 2.0, FRIDAY, FIRST, 1),
        ("B", "Bo", 1, 0, 2000, 1.0, FIRST, FIRST, 1),
        ("C", "Cy", 0, 0, 0, None, None, None, None),
    ],
    "customer_rfm_scores": [("A", 0, 4, 36000, 1, 3, 3), ("B", 0, 1, 2000, 1, 1, 1)],
    "customer_cohort_retention": [
        (FEBRUARY, 0, 1, 1, 1.0, 300.0),
        (FEBRUARY, 1, 1, 1, 1.0, 60.0),
        (FIRST, 0, 1, 1, 1.0, 20.0),
    ],
    "customer_revenue_concentration": [
        ("A", 36000, 1, 36000, 36 / 38),
        ("B", 2000, 2, 38000, 1.0),
    ],
    "customer_rental_spells": [
        ("A", FRIDAY, THIRD, 2, 3, False),
        ("B", FIRST, SECOND, 1, 1, False),
    ],
    "overlapping_rentals": [
        ("A", "R1", FRIDAY, SECOND, 1),
        ("A", "R2", FIRST, THIRD, 1),
    ],
    "make_switching": [("Aro", "Bex", 1, 1.0, 1.0)],
    "customer_identity_clusters": [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)],
    "one_way_rental_share": [
        (1, 5, 3, 3, 1.0, 50.0, None),
        (1, 6, 1, 0, 0.0, None, 20.0),
        (2, 6, 1, 0, 0.0, None, 30.0),
    ],
    "cars_on_rent_daily": [(1, FRIDAY, 3, 3), (1, FIRST, 4, 4), (1, SECOND, 4, 4)]
    + [(2, day, 1, 2) for day in (FIRST, SECOND, THIRD)],
    "peak_fleet_demand": [
        (1, 1, 4, FIRST, 2, 11, 11 / 12),
        (2, 2, 2, FIRST, 3, 6, 1.0),
    ],
    "location_car_balance": [
        (1, FRIDAY, 3, 0, -3),
        (1, FIRST, 1, 0, -4),
        (1, SECOND, 0, 1, -3),
        (2, FIRST, 2, 0, -2),
        (2, SECOND, 0, 3, 1),
        (2, THIRD, 0, 2, 3),
    ],
    "location_shared_customers": [(1, 2, 1, 2, 1, 0.5)],
    "relocation_routes": [(1, 2, 2, 1)],
    "location_flow_rank": [(1, 0, 1 / 2.85), (2, 3, 1.85 / 2.85)],
}

UPLOAD = '[{"amount": "1", "car": {"year": 2}}]'
MISSPELLED_FIELDS = {
    "customer_id": " a",
    "car": ("Aro", "Unno", 2020),
    "rental_location": ("Nort", "South"),
}
AMOUNTS = {"R1": 100.0, "X1": 102.0, "X2": 104.0, "X3": 106.0, "DEAR": 10000.0}

AUDIT_TABLES = make_small_star_schema() | {
    "car_dim": [(1, "V1", "Aro", "Uno", 2020), (2, "V2", "Aro", "Uno", 2020)],
    "customer_dim": [
        (key, name[0], name, None, None, NEW_YEAR, None, True)
        for key, name in [(5, "Ann"), (6, "Zed"), (7, "Zed")]
    ],
    "rentals_fact": [
        make_fact(rental_id, amount=amount) for rental_id, amount in AMOUNTS.items()
    ]
    + [make_fact("REFUND", customer=99, amount=-5.0)],
    "rental_feed": [
        make_rental(1, FIRST),
        make_rental(2, FIRST, rental_id="R1", amount=120.0),
        make_rental(3, FIRST, amount=None),
        make_rental(4, FIRST, amount=10.0, **MISSPELLED_FIELDS),
    ],
    "customer_feed": [(number, FIRST, "A", "Ann", None, None) for number in (1, 2)],
    "rental_files": [("a.json", FIRST, UPLOAD), ("b.json", FIRST, UPLOAD)],
    "customer_files": [("c.csv", FIRST, "customer_id,name,email,phone\nA,Ann")],
}

EXPECTED_AUDITS = {
    "load_row_counts": [(FIRST, 4, 1, 3, 5, 5, 1, 4)],
    "null_key_audit": [
        (FIRST, f"{role}_key", 1) for role in ("customer", "car", "pickup_location")
    ]
    + [
        (FIRST, f"{role}_key", 0)
        for role in ("dropoff_location", "start_date", "end_date")
    ],
    "revenue_reconciliation": [(FIRST, 23000, 0, 1000, 22000, 44000)],
    "unmatched_lookup_values": [
        ("customer", " a", 1, 10.0, FIRST),
        ("car", "Aro|Unno|2020", 1, 10.0, FIRST),
        ("location", "Nort", 1, 10.0, FIRST),
    ],
    "location_name_suggestions": [("Nort", 1, 1, "North", 1)],
    "car_name_suggestions": [("Aro", "Unno", 2020, 1, 1, "Aro", "Uno", 1)],
    "customer_id_suggestions": [(" a", 1, "A", 1)],
    "merge_insert_overcount": [(FIRST, 4, 44000, 8, 88000)],
    "revenue_restatement": [(FIRST, 1040700, 10000, 12000, 0, 1042700)],
    "rental_corrections": [(2, FIRST, "R1", 1, "amount", 2000)],
    "repeated_feed_ids": [
        ("rental", "R1", FIRST, 2, 2, 2, True),
        ("customer", "A", FIRST, 2, 1, 2, False),
    ],
    "rental_feed_profile": [
        (FIRST, field, 4, *counts)
        for fields, counts in {
            "rental_id": (0, 0, 3, 2),
            "amount": (1, 0, 3, 1),
            "customer_id model pickup_location": (0, 0, 2, 3),
            "make year start_date end_date dropoff_location quantity": (0, 0, 1, 4),
        }.items()
        for field in fields.split()
    ],
    "rental_distribution_drift": [
        (FIRST, "make", 4, 6, 0.0),
        (FIRST, "pickup_location", 4, 6, 0.25),
        (FIRST, "amount", 3, 6, 1 / 3),
        (FIRST, "quantity", 4, 6, 0.0),
        (FIRST, "duration", 4, 6, 1.0),
    ],
    "customer_history_audit": [("Z", 2, 2, 0, 1, 1, 0)],
    "fact_value_audit": [("REFUND", "amount_not_positive", 1)],
    "daily_rate_outliers": [("DEAR", 1, 5000.0, 52.0, 1.0)],
    "rental_file_schema_drift": [
        (FIRST, "amount", "string", 2, 2),
        (FIRST, "car", "object", 2, 2),
        (FIRST, "car.year", "number", 2, 2),
    ],
    "customer_file_shapes": [(FIRST, 4, True, 1, 1), (FIRST, 2, False, 1, 1)],
    "resent_files": [("rental", "b.json", FIRST, "a.json", FIRST, len(UPLOAD))],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **REPORT_TABLES)
    assert_same_rows(all_jobs()[name](spark, data_dir), EXPECTED_REPORTS[name])


@pytest.mark.parametrize("name", EXPECTED_AUDITS)
def test_audit(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **AUDIT_TABLES)
    assert_same_rows(all_jobs()[name](spark, data_dir), EXPECTED_AUDITS[name])


def test_constraints(spark, tmp_path):
    checks = audits.check_constraints(
        spark, write_tables(tmp_path, **AUDIT_TABLES)
    ).collect()
    assert len(checks) == 19
    assert sorted(check for check in checks if check.violations) == [
        ("customer_dim", "unique", "customer_id", 1),
        ("rentals_fact", "foreign_key", "customer_key", 1),
    ]


def test_initial_dimensions_include_values_from_incomplete_rentals(spark, tmp_path):
    partial_fields = {"car": ("Bex", None, 2021), "rental_location": ("East", None)}
    partial_fields["rental_period"] = ("2025-02-28", None)
    feed = [make_rental(1, FIRST, amount=None), make_rental(2, FIRST, **partial_fields)]
    data_dir = write_tables(tmp_path, rental_feed=feed)
    expected_locations = [
        (key, name, name) for key, name in enumerate(["East", "North", "South"], 1)
    ]
    assert_same_rows(steps.build_location_dim(spark, data_dir), expected_locations)
    assert_same_rows(
        steps.build_car_dim(spark, data_dir), [(1, "Aro|Uno|2020", "Aro", "Uno", 2020)]
    )
    assert_same_rows(steps.build_date_dim(spark, data_dir), calendar(FRIDAY, march(4)))
    bounded_df = steps.build_date_dim(spark, data_dir, "2025-03-02", march(9))
    assert_same_rows(bounded_df, calendar(SECOND, march(9)))


def test_json_with_trailing_content_is_marked_corrupt(spark, tmp_path):
    # All files except the first are intentionally malformed.
    json_array = '[{"rental_id":"R"}]'
    suffixes = [
        "",
        '], "x": [1',
        '], "end_reached": true} junk',
        "] junk",
        ",[{}]] junk",
        ",[{}]",
    ]
    files = [
        (f"{index}.json", FIRST, json_array + suffix)
        for index, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(tmp_path, rental_files=files)
    valid_df = steps.read_rentals_json(spark, data_dir, data_dir)
    assert_same_rows(valid_df.select("file_name", "rental_id"), [("0.json", "R")])
    assert_same_rows(steps.scan_table(spark, data_dir, "corrupt_files"), files[1:])
    drift_df = audits.rental_file_schema_drift(spark, data_dir)
    assert_same_rows(drift_df, [(FIRST, "rental_id", "string", 1, 1)])
