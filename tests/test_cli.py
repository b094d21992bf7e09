"""End-to-end CLI tests, from warehouse initialization to reports. All test data is synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from fleetmart.cli import main
from fleetmart.functions.dates import resolve_batch_date
from fleetmart.loading.dimensions import set_up_catalog
from fleetmart.plans import all_jobs
from fleetmart.sources.warehouse import Warehouse, read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    march,
    make_rental,
    make_small_star_schema,
    write_table,
    write_tables,
)


def make_rentals_json(*rentals: tuple[str, str, float]) -> str:
    records = [
        {
            "rental_id": rental_id,
            "customer_id": customer_id,
            "car": {"make": "Aro", "model": "Uno", "year": 2020},
            "rental_period": {"start_date": "2025-03-01", "end_date": "2025-03-04"},
            "rental_location": {
                "pickup_location": "North",
                "dropoff_location": "North",
            },
            "amount": amount,
            "quantity": 1,
        }
        for rental_id, customer_id, amount in rentals
    ]
    return json.dumps(records, indent=4)


def test_init_daily_load_and_query_end_to_end(spark, tmp_path, capsys):
    files = {
        "locations.csv": "record_no,location_id,location_name\n1,L1,North\n",
        "cars.csv": "record_no,car_id,make,model,year\n1,V1,Aro,Uno,2020\n",
        "people_20250301.csv": "A,Ann,,\nB,Bo,,\n",
        "people_20250302.csv": "A,Anne,,\nA,Anna,,\nB,Bo,,\n",
        "people_20250303.csv": "A,Too early,,\n",
        "hires_20250301.json": make_rentals_json(
            ("R1", "A", 10.0), ("R2", "C", 1000.0)
        ),
        "hires_20250302.json": make_rentals_json(("R3", "A", 20.0), ("R4", "B", 40.0)),
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)

    def run_cli(command: str, *extra_args: str) -> None:
        main(
            [
                *command.replace("@", f"{tmp_path}/").split(),
                *extra_args,
                f"--warehouse={tmp_path}/mart",
            ]
        )

    daily_command = (
        "daily --customers @people_{date}.csv --rentals @hires_{date}.json --date"
    )
    run_cli("init --locations @locations.csv --cars @cars.csv")
    run_cli(daily_command, "20250301")
    run_cli(daily_command, "20250302")
    with pytest.raises(FileNotFoundError):
        run_cli(daily_command, "20250303")

    run_cli("run revenue_by_location --output @revenue")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/revenue"), [("North", 70.0)])
    renters_query = (
        "SELECT rental_id, name, is_current FROM rentals_fact NATURAL JOIN customer_dim"
    )
    run_cli("sql --output @renters", renters_query)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/renters"),
        [("R1", "Ann", False), ("R3", "Anna", True), ("R4", "Bo", True)],
    )
    run_cli("run stratified_rental_sample")
    assert "sample_count" in capsys.readouterr().out


def test_replay_recovers_rejected_rental_with_late_arriving_customer(
    spark, tmp_path, capsys
):
    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    (tmp_path / "20250301.json").write_text(
        make_rentals_json(("R1", "B", 1.0), ("R2", "C", 2.0))
    )
    (tmp_path / "20250302.json").write_text(make_rentals_json(("R3", "B", 3.0)))
    (tmp_path / "20250302.csv").write_text("B,Bo,,")
    file_args = [
        f"--customers={tmp_path}/{{date}}.csv",
        f"--rentals={tmp_path}/{{date}}.json",
    ]
    date_args = ["--since=20250301", "--date=20250302"]

    def read_rental_ids(table: str) -> list[str]:
        return sorted(
            row.rental_id for row in read_table(spark, warehouse_dir, table).collect()
        )

    main(
        [
            "daily",
            *file_args,
            *date_args,
            "--keep-rejected",
            f"--warehouse={warehouse_dir}",
        ]
    )
    assert (read_rental_ids("rentals_fact"), read_rental_ids("rejected_rentals")) == (
        ["R3"],
        ["R1", "R2"],
    )
    for recovered_count in (1, 0):
        main(["replay", f"--warehouse={warehouse_dir}"])
        assert f"{recovered_count} rentals recovered" in capsys.readouterr().out
        assert (
            read_rental_ids("rentals_fact"),
            read_rental_ids("rejected_rentals"),
        ) == (["R1", "R3"], ["R2"])


def test_facts_appends_via_connection_and_rejects_corrupt_file(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path / "star", **make_small_star_schema())
    for name in make_small_star_schema():
        read_table(spark, warehouse_dir, name).write.orc(f"{tmp_path}/orc/{name}")
    connection_path = tmp_path / "connection.json"
    options = {"path": f"{tmp_path}/orc/{{table}}"}
    connection_path.write_text(json.dumps({"format": "orc", "options": options}))
    (tmp_path / "20250301.json").write_text(make_rentals_json(("R1", "A", 10.0)))
    (tmp_path / "20250302.json").write_text(make_rentals_json(("R2", "A", 10.0))[:-1])

    command = [
        "facts",
        f"--rentals={tmp_path}/{{date}}.json",
        f"--connection={connection_path}",
    ]
    main([*command, "--date=20250301"])
    with pytest.raises(ValueError, match="20250302.json"):
        main([*command, "--date=20250302"])
    assert_same_rows(
        spark.read.orc(f"{tmp_path}/orc/rentals_fact").select("rental_id"), [("R1",)]
    )


def test_loads_into_namespace_and_date_defaults_to_today(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    tables = {
        name: read_table(spark, warehouse_dir, name)
        for name in make_small_star_schema()
    }
    set_up_catalog(spark, "by_command", warehouse_dir, tables)
    (tmp_path / "20250301.csv").write_text("B,Bo,,")
    (tmp_path / "20250301.json").write_text(make_rentals_json(("R1", "B", 1.0)))
    for batch_date in (resolve_batch_date(None) + timedelta(days) for days in (0, 1)):
        (tmp_path / f"{batch_date:%Y%m%d}.json").write_text(
            make_rentals_json(("R2", "B", 2.0))
        )

    common_args = [f"--rentals={tmp_path}/{{date}}.json", "--namespace=by_command"]
    daily_args = [
        f"--customers={tmp_path}/{{date}}.csv",
        f"--warehouse={warehouse_dir}",
    ]
    main(["daily", *common_args, *daily_args, "--date=20250301"])
    main(["facts", *common_args, "--date=NA"])
    facts_df = spark.sql("SELECT rental_id, customer_key FROM by_command.rentals_fact")
    assert_same_rows(facts_df, [("R1", 6), ("R2", 6)])


def test_backfill_loads_missed_day_from_files(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    (tmp_path / "20250301.csv").write_text("B,Bo,,")
    (tmp_path / "20250301.json").write_text("[]")
    (tmp_path / "20250302.json").write_text(make_rentals_json(("R1", "B", 1.0)))
    file_args = [
        f"--customers={tmp_path}/{{date}}.csv",
        f"--rentals={tmp_path}/{{date}}.json",
    ]
    for command, batch_date, expected_count in [
        ("daily", "20250302", 0),
        ("backfill", "20250301", 1),
    ]:
        main(
            [
                command,
                *file_args,
                f"--date={batch_date}",
                f"--warehouse={warehouse_dir}",
            ]
        )
        assert (
            read_table(spark, warehouse_dir, "rentals_fact").count() == expected_count
        )


def test_stream_processes_only_new_files_on_each_run(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    for day in (1, 2):
        input_path = tmp_path / "inbox" / "rental_feed" / f"{day}.parquet"
        write_table(input_path, "rental_feed", [make_rental(day, march(day))])
        main(
            [
                "stream",
                "facts",
                f"--inbox={tmp_path}/inbox",
                f"--warehouse={warehouse_dir}",
            ]
        )
    facts_df = read_table(spark, warehouse_dir, "rentals_fact")
    assert_same_rows(facts_df.select("rental_id"), [("R1",), ("R2",)])


def test_stream_compacts_partition_and_unused_lists_superseded_directories(
    spark, tmp_path, capsys
):
    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    for record_no, day in enumerate([1, 1, 2, 2]):
        input_path = tmp_path / "inbox" / "rental_feed" / f"{record_no}.parquet"
        write_table(input_path, "rental_feed", [make_rental(record_no, march(day))])
        main(
            [
                "stream",
                "facts",
                f"--inbox={tmp_path}/inbox",
                f"--warehouse={warehouse_dir}",
            ]
        )
    fact_table = Warehouse(spark, warehouse_dir, warehouse_dir).table("rentals_fact")
    assert fact_table.partitions() == {"2025-03-01": 1, "2025-03-02": 2}
    assert_same_rows(fact_table.read().select("record_no"), [(0,), (1,), (2,), (3,)])

    main(["unused", f"--warehouse={warehouse_dir}"])
    unused_dirs = capsys.readouterr().out.splitlines()
    assert [path.rpartition("=")[2] for path in unused_dirs] == ["2025-03-01"] * 2
    assert not [
        file
        for file in fact_table.read().inputFiles()
        for path in unused_dirs
        if path in file
    ]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_job_settings_are_described_applied_and_validated(spark, tmp_path, capsys):
    main(["describe", "location_demand_forecast"])
    assert "--set origin=" in capsys.readouterr().out

    warehouse_dir = write_tables(tmp_path / "mart", **make_small_star_schema())
    command = ["run", "location_demand_forecast", f"--warehouse={warehouse_dir}"]
    main([*command, "--set=origin=2025-03-10", f"--output={tmp_path}/forecast"])
    forecast_rows = spark.read.parquet(f"{tmp_path}/forecast").collect()
    assert min(row.date for row in forecast_rows) == march(10)
    with pytest.raises(SystemExit, match="no setting 'cutoff'"):
        main([*command, "--set=cutoff=2025-03-10"])


def test_run_rejects_target_for_read_only_job():
    with pytest.raises(SystemExit, match="--output"):
        main(["run", "revenue_by_car", "--warehouse=a", "--target=b"])
