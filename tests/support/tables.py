"""Helpers for building test rows and writing them as Parquet input tables for jobs."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetmart.schemas import RENTAL_FIELDS, RENTAL_NESTED_FIELDS, TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table in ``TABLES`` to ``data_dir``. Omitted tables are written empty."""
    for table_name in TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    def get_arrow_type(column: str) -> pa.DataType:
        if column in RENTAL_NESTED_FIELDS:
            return pa.struct(
                {
                    f: _ARROW_TYPES[RENTAL_FIELDS[f]]
                    for f in RENTAL_NESTED_FIELDS[column]
                }
            )
        return _ARROW_TYPES[TABLES[table_name][column]]

    schema = pa.schema(
        {column: get_arrow_type(column) for column in TABLES[table_name]}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def march(day: int) -> date:
    return date(2025, 3, day)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def calendar(start_date: date, end_date: date) -> list[tuple]:
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [(date_key(d), d, d.year, d.month, d.day, (d.month + 2) // 3) for d in days]


def make_rental(record_no: int, batch_date: date, **overrides) -> tuple:
    """Build a rental feed row whose defaults match the dimensions in ``make_small_star_schema``."""
    defaults = {
        "rental_id": f"R{record_no}",
        "customer_id": "A",
        "car": ("Aro", "Uno", 2020),
        "rental_period": ("2025-03-01", "2025-03-04"),
        "rental_location": ("North", "South"),
        "amount": 100.0,
        "quantity": 1,
    }
    return (record_no, batch_date, *(defaults | overrides).values())


def make_fact(
    rental_id: str,
    customer: int = 5,
    car: int = 1,
    route: tuple[int, int] = (1, 2),
    start: date = date(2025, 3, 1),
    days: int = 2,
    amount: float = 100.0,
    quantity: int = 1,
    keys: tuple[int, int] | None = None,
) -> tuple:
    """Build a fact row with consistent measures. ``keys`` overrides the start and end date keys."""
    date_keys = keys or (date_key(start), date_key(start + timedelta(days)))
    total = amount * quantity
    daily_rate = round(total / days, 2) if days > 0 else 0.0
    return (
        rental_id,
        customer,
        car,
        *route,
        *date_keys,
        amount,
        quantity,
        days,
        total,
        daily_rate,
        days > 7,
    )


def make_small_star_schema() -> dict[str, list[tuple]]:
    """Build dimension rows for one synthetic customer, one car, two locations and March 2025."""
    return {
        "customer_dim": [
            (5, "A", "Ann", "ann@example.org", "1", datetime(2025, 1, 1), None, True)
        ],
        "car_dim": [(1, "V1", "Aro", "Uno", 2020)],
        "location_dim": [(1, "L1", "North"), (2, "L2", "South")],
        "date_dim": calendar(march(1), march(31)),
    }
