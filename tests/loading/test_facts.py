"""Test the standalone fact load using source and target connections."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from fleetmart.loading.facts import load_facts
from fleetmart.plans import inputs
from fleetmart.schemas import RENTALS_FACT
from fleetmart.sources.connection import Connection
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    march,
    make_rental,
    make_small_star_schema,
    write_tables,
)

RENTALS = [
    make_rental(1, march(1), quantity=2),
    make_rental(2, march(1), rental_location=("north", "Nowhere")),
    make_rental(
        3,
        march(2),
        rental_id="",
        amount=-5.0,
        rental_period=("2025-03-20", "2025-03-02"),
    ),
    make_rental(4, march(3), car=None),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("source"),
        **make_small_star_schema(),
        rental_feed=RENTALS,
    )


def load(spark, source: str, batch_date: str, target: Connection, **options):
    rentals_df = inputs.rentals(spark, source)
    return load_facts(
        spark, rentals_df, batch_date, Connection.parquet(source), target, **options
    )


def test_appends_each_batch_in_target_format(spark, source, tmp_path):
    target = Connection("orc", {"path": f"{tmp_path}/{{table}}", "compression": "zlib"})
    report = load(spark, source, "20250301", target, store_batch_date=False)
    load(spark, source, "20250302", target, store_batch_date=False)

    first_fact = (
        "R1",
        5,
        1,
        1,
        2,
        20250301,
        20250304,
        100.0,
        2,
        3,
        200.0,
        66.67,
        False,
    )
    second_fact = ("", 5, 1, 1, 2, 20250320, 20250302, -5.0, 1, -18, -5.0, 0.0, False)
    stored_df = spark.read.orc(f"{tmp_path}/rentals_fact")
    assert stored_df.dtypes == list(RENTALS_FACT.items())
    assert_same_rows(stored_df, [first_fact, second_fact])

    (counts,) = report.days
    assert (counts.rows_read, counts.rows_unresolved, counts.rows_loaded) == (2, 1, 1)
    assert (counts.null_pickup_location_key, counts.null_dropoff_location_key) == (1, 1)
    assert report.dimension_rows["date_dim"] == 31
    assert report.preview == [first_fact]


@pytest.mark.parametrize(
    "day", ["20250303", "20250304"], ids=["all rejected", "none delivered"]
)
def test_skips_write_when_batch_has_no_valid_rentals(spark, source, tmp_path, day):
    assert load(spark, source, day, Connection.parquet(str(tmp_path))).rows_loaded == 0
    assert not list(tmp_path.iterdir())


def test_propagates_read_and_write_errors(spark, source, tmp_path):
    empty_connection = Connection.parquet(str(tmp_path))
    with pytest.raises(AnalysisException):
        load_facts(
            spark,
            inputs.rentals(spark, source),
            "20250301",
            empty_connection,
            empty_connection,
        )
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Py4JJavaError):
        load(spark, source, "20250301", Connection.parquet(str(tmp_path / "file")))


def test_connection_repr_hides_options():
    # This is a dummy password used only for testing.
    assert "made-up" not in repr(Connection("jdbc", {"password": "made-up"}))
