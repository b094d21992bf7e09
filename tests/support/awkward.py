"""Generate small random tables with a high rate of edge cases.

Values have low cardinality so that ties, duplicates, nulls and unmatched join keys are common. One
hot customer key accounts for about a third of the generated customer IDs. All people, contact
details and malformed files are synthetic.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from fleetmart.schemas import RENTAL_FEED, RENTAL_NESTED_FIELDS
from tests.support.tables import calendar, date_key, march

LOCATIONS = [
    (1, "L1", "North"),
    (2, "L2", "South Quay"),
    (3, "L3", "South Quay"),
    (5, "L5", None),
    (6, "L6", "DArcy Airport"),
    (7, "L7", "Zürich Süd"),
    (8, "L8", "A"),
    (9, "L9", "Unused"),
]

CARS = [
    (1, "V1", "Aro", "Uno", 2020),
    (2, "V2", "Aro", "Uno", 2020),
    (3, "V3", "Aro", "Due", 2021),
    (4, "V4", "Élan", "Uno", 2020),
    (6, "V6", None, "Tre", 2019),
    (7, "V7", "aro", None, None),
    (8, "V8", "", "", 2022),
    (9, "V9", "Élan", "Sei", 2018),
    (10, "V10", "Brio", "Uno", 2023),
    (11, "V11", "Brio", "Otto", 2023),
]

BATCH_DATES = [march(1), march(2), march(3), march(6), march(7), march(9)]

_CUSTOMER_IDS = [f"C{n}" for n in range(30)] + ["", " C1", "c1", "Ć", "😀", "～"]
_LATE_IDS = [f"N{n}" for n in range(40)]
_AMOUNTS = [
    100.0,
    0.25,
    1.005,
    -2.675,
    0.0,
    -0.0,
    49.99,
    12345.67,
    0.125,
    80.1,
    80.2,
    75.0,
]
_BAD_DATES = [
    "",
    "n/a",
    "2025-02-30",
    "2025-3-1",
    "2025-03-01 10:00",
    "2025-03-01\n",
    "2096-02-29",
]
_MISSPELT = [
    "north",
    " North ",
    "D'Arcy Airport",
    "Zurich Sud",
    "",
    "  ",
    "Nowhere at all",
    "West",
]

_MALFORMED_JSON = [
    "",
    " ",
    "null",
    "{}",
    "[",
    "[1]",
    "[null]",
    "[[]]",
    "[{}] x",
    "[{}],[{}]",
    "oops",
]
_EDGE_CASE_NUMBERS = [
    "2",
    "12.5",
    2.0,
    "two",
    True,
    "",
    " 1",
    "NaN",
    "1d",
    2**31,
    [1],
    {"n": 1},
]
_EXTRA_KEYS = [{"note": 'a "]},{" \\'}, {"extra": {"deep": {"er": 1}}}]
_EDGE_CASE_FILE_NAMES = [
    "",
    "_hidden",
    ".dot",
    "a/b",
    "a:b*",
    "x.gz",
    "100% +é",
    "~a.upload",
    "{a,b}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    date_rows = calendar(date(2023, 9, 1), march(20))
    facts = [_random_fact(rng) for _ in range(500)]
    return {
        "location_dim": LOCATIONS,
        "car_dim": CARS,
        "date_dim": [row for row in date_rows if row[4] != 13 and row[0] != 20240701],
        "customer_dim": [
            _random_customer_version(rng, key) for key in rng.sample(range(1, 150), 120)
        ],
        "rentals_fact": facts + rng.choices(facts, k=40) + facts[:1] * 30,
        "customer_feed": [
            (
                record_no,
                rng.choice([*BATCH_DATES[1:], march(4)]),
                *_random_customer(rng),
            )
            for record_no in rng.sample(range(1000), 160)
        ],
        "rental_feed": [
            (record_no, rng.choice(BATCH_DATES), *_random_rental(rng))
            for record_no in rng.sample(range(5000), 700)
        ],
        "customer_files": _files(
            rng, "csv", [_random_csv(rng) for _ in range(24)] + ["", "\r\n\n"]
        ),
        "rental_files": _files(
            rng, "json", [_random_json(rng) for _ in range(30)] + _MALFORMED_JSON
        ),
        "location_list": [
            (4, "L20", "West"),
            (1, "L20", "Old West"),
            (2, None, "Lost"),
            (3, "L1", "north"),
            (5, "", None),
        ],
        "car_list": [
            (1, "V20", "Aro", "Uno", 1999),
            (2, "V21", "New", "Car", 2025),
            (3, "V21", None, None, None),
            (4, None, "Aro|Uno", "X", 1),
            (5, "V1", "Aro", "Uno|X", 1),
        ],
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance: float = 0.04):
    return rng.choice(edge_cases or [None]) if rng.random() < chance else default


def _random_customer_id(rng: random.Random) -> str:
    return "HOT" if rng.random() < 1 / 3 else rng.choice(_CUSTOMER_IDS)


def _random_contact(rng: random.Random) -> tuple:
    suffix = rng.randrange(40)
    return (
        _maybe_edge_case(
            rng,
            "Ann",
            None,
            "ann",
            "Ann ",
            'O"Neil, Jo\nflat 2',
            "Zoë",
            "a\\",
            chance=0.3,
        ),
        _maybe_edge_case(
            rng, "desk@example.org", None, "", f" P{suffix}@example.org", chance=0.3
        ),
        _maybe_edge_case(
            rng,
            None,
            "555-01",
            f"+1 555 01{suffix:02d}",
            f"155501{suffix:02d}",
            chance=0.2,
        ),
    )


def _random_customer(rng: random.Random) -> tuple:
    return (
        _maybe_edge_case(rng, _random_customer_id(rng), None, *_LATE_IDS, chance=0.3),
        *_random_contact(rng),
    )


def _random_customer_version(rng: random.Random, key: int) -> tuple:
    def random_timestamp() -> datetime:
        first_of_month = datetime(
            rng.choice([2024, 2024, 2025]), rng.choice([1, 4, 10]), 1
        )
        return first_of_month + timedelta(seconds=rng.choice([0, 0, -1, 1, 400_000]))

    end = _maybe_edge_case(rng, random_timestamp(), chance=0.3)
    is_current = _maybe_edge_case(rng, end is None, None, True, False, chance=0.2)
    return (
        key,
        _random_customer_id(rng),
        *_random_contact(rng),
        random_timestamp(),
        end,
        is_current,
    )


def _random_fact(rng: random.Random) -> tuple:
    base_dates = [
        date(2023, 10, 1),
        date(2024, 1, 1),
        date(2024, 10, 1),
        date(2025, 1, 25),
    ]
    start = rng.choice(base_dates) + timedelta(rng.randrange(-35, 35))
    days = rng.choice([-2, 0, 1, 1, 2, 3, 7, 8, 40])
    amount = rng.choice(_AMOUNTS)
    quantity = rng.choice([1, 1, 1, 2, 3, 0, -1])
    location_keys = [1, 1, 2, 3, 5, 6, 7, 8, 99]
    return (
        _maybe_edge_case(rng, f"R{rng.randrange(600)}", ""),
        rng.randrange(1, 150),
        rng.randrange(1, 12),
        rng.choice(location_keys),
        rng.choice(location_keys),
        date_key(start),
        date_key(start + timedelta(days)),
        amount,
        quantity,
        _maybe_edge_case(rng, days, 5),
        _maybe_edge_case(rng, amount * quantity, 7.0),
        round(amount * quantity / days, 2) if days > 0 else 0.0,
        _maybe_edge_case(rng, days > 7, True),
    )


def _random_rental(rng: random.Random) -> tuple:
    def random_date() -> str | None:
        valid_date = (march(1) + timedelta(rng.randrange(-12, 12))).isoformat()
        return _maybe_edge_case(rng, valid_date, None, *_BAD_DATES, chance=0.08)

    def random_location() -> str | None:
        valid_location = rng.choice(
            ["North", "North", "North", "South Quay", "Zürich Süd"]
        )
        return _maybe_edge_case(rng, valid_location, None, *_MISSPELT, chance=0.1)

    unknown_cars = [
        ("Aro", "Uno", 1999),
        ("Aro|Uno", "X", 1),
        ("Aro", "Uno|X", 1),
        CARS[4][2:],
    ]
    return (
        _maybe_edge_case(
            rng, f"R{rng.randrange(400, 900)}", None, "", "", "", chance=0.1
        ),
        _random_customer(rng)[0],
        _maybe_edge_case(
            rng, rng.choice(CARS[:4])[2:], None, (None,) * 3, *unknown_cars, chance=0.12
        ),
        _maybe_edge_case(rng, (random_date(), random_date()), chance=0.01),
        _maybe_edge_case(rng, (random_location(), random_location()), chance=0.01),
        _maybe_edge_case(rng, rng.choice(_AMOUNTS), chance=0.01),
        _maybe_edge_case(rng, rng.choice([1, 1, 3, 0, -1]), chance=0.01),
    )


def _random_json(rng: random.Random) -> str:
    def random_record() -> dict:
        fields = dict(zip(list(RENTAL_FEED)[2:], _random_rental(rng)))
        for name, nested_fields in RENTAL_NESTED_FIELDS.items():
            struct_value = fields[name] and dict(zip(nested_fields, fields[name]))
            fields[name] = _maybe_edge_case(rng, struct_value, "x", [], 1)
        for name in ("amount", "quantity"):
            fields[name] = _maybe_edge_case(
                rng, fields[name], *_EDGE_CASE_NUMBERS, chance=0.15
            )
        extra_fields = _maybe_edge_case(rng, {}, *_EXTRA_KEYS, chance=0.2)
        return {
            name: value
            for name, value in (fields | extra_fields).items()
            if rng.random() > 0.02
        }

    records = [random_record() for _ in range(rng.randrange(15))]
    return json.dumps(
        records, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _random_csv(rng: random.Random) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    for _ in range(rng.randrange(1, 8)):
        writer.writerow(
            (*_random_customer(rng), "extra")[: rng.choice([4, 4, 4, 4, 0, 1, 2, 5])]
        )
    return _maybe_edge_case(
        rng, buffer.getvalue(), buffer.getvalue().rstrip("\r\n"), chance=0.4
    )


def _files(rng: random.Random, extension: str, contents: list[str]) -> list[tuple]:
    contents = contents + contents[:2] + contents[2:3] * (len(contents) // 2)
    names = _EDGE_CASE_FILE_NAMES + [
        f"upload_{n}.{extension}" for n in range(len(contents))
    ]
    rng.shuffle(contents)
    batch_dates = BATCH_DATES[1:] if extension == "json" else BATCH_DATES[:-1]
    return [
        (name, rng.choice(batch_dates), content)
        for name, content in zip(names, contents)
    ]
