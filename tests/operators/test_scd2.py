"""Compare the single-pass SCD2 merge with a reference that applies each daily batch row by row."""

import random
from dataclasses import replace
from datetime import datetime

import pytest

from fleetmart.loading.customers import CUSTOMER_HISTORY
from fleetmart.operators import scd2
from fleetmart.schemas import CUSTOMER_DIM, CUSTOMER_FEED, to_ddl
from tests.support.compare import assert_same_rows
from tests.support.tables import march, midnight

LONG_AGO = datetime(2024, 1, 1)


def reference_scd2(
    dimension: list[tuple], feed: list[tuple], config: scd2.Scd2Config
) -> list[list]:
    def has_changed(old, new) -> bool:
        return any(
            a != b and (config.null_safe or None not in (a, b))
            for a, b in zip(old, new)
        )

    versions = [list(row) for row in dimension]
    for batch_date in sorted({row[1] for row in feed}):
        batch_rows = [
            row[2:]
            for row in sorted(feed)
            if row[1] == batch_date and row[2] is not None
        ]
        if not config.insert_unchanged:
            batch_rows = list({row[0]: row for row in batch_rows}.values())
        for version in versions:
            updates = [row[1:] for row in batch_rows if row[0] == version[1]]
            if version[7] and any(
                has_changed(version[2:5], values) for values in updates
            ):
                version[6:] = midnight(batch_date), False
        current_ids = {version[1] for version in versions if version[7]}
        for row in sorted(batch_rows, key=lambda row: row[0]):
            if config.insert_unchanged or row[0] not in current_ids:
                surrogate_key = max((version[0] for version in versions), default=0) + 1
                versions.append([surrogate_key, *row, midnight(batch_date), None, True])
    return versions


def run_scd2(
    spark, dimension: list[tuple], feed: list[tuple], config=CUSTOMER_HISTORY
) -> list:
    merged_df = scd2.apply_feed(
        spark.createDataFrame(dimension, to_ddl(CUSTOMER_DIM)),
        spark.createDataFrame(feed, to_ddl(CUSTOMER_FEED)),
        config,
    )
    return sorted(merged_df.select(*CUSTOMER_DIM).collect())


@pytest.mark.parametrize(
    ("insert_unchanged", "null_safe"), [(False, True), (True, True), (True, False)]
)
def test_matches_reference_on_random_data(spark, insert_unchanged, null_safe):
    rng = random.Random(11)

    def random_customer() -> tuple:
        values = [rng.choice(["x", "x", "x", "x", "y", None]) for _ in range(3)]
        return (rng.choice([None, *map(str, range(120))]), *values)

    end_dates = [None, LONG_AGO]
    current_flags = [True, False, None]
    dimension = [
        (
            key,
            *random_customer(),
            LONG_AGO,
            rng.choice(end_dates),
            rng.choice(current_flags),
        )
        for key in range(0, 600, 2)
    ]
    dimension = [row for row in dimension if row[1] is not None]
    feed = [(n, march(rng.randrange(1, 7)), *random_customer()) for n in range(600)]
    config = replace(
        CUSTOMER_HISTORY, insert_unchanged=insert_unchanged, null_safe=null_safe
    )
    assert_same_rows(
        run_scd2(spark, dimension, feed, config),
        reference_scd2(dimension, feed, config),
    )


def test_reverted_change_creates_three_contiguous_versions_and_replay_is_idempotent(
    spark,
):
    feed = [
        (n, march(n), "A", name, None, None) for n, name in enumerate("aaba", start=1)
    ]
    versions = run_scd2(spark, [], feed)
    assert [(row.name, *row[5:]) for row in versions] == [
        ("a", midnight(march(1)), midnight(march(3)), False),
        ("b", midnight(march(3)), midnight(march(4)), False),
        ("a", midnight(march(4)), None, True),
    ]
    assert run_scd2(spark, versions, feed[-1:]) == versions


def test_rejects_config_that_would_drop_changes_to_null():
    with pytest.raises(ValueError):
        replace(CUSTOMER_HISTORY, null_safe=False)
