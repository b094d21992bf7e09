from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmart.functions import measures


def test_daily_amount_and_long_rental_flag_by_duration(spark):
    expected = [
        (100.0, None, 0.0, False),
        (100.0, -1, 0.0, False),
        (100.0, 0, 0.0, False),
        (100.0, 3, 33.33, False),
        (100.0, 7, 14.29, False),
        (100.0, 8, 12.5, True),
        (0.25, 2, 0.13, False),
        (-0.25, 2, -0.13, False),
        (2.01, 2, 1.01, False),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "total double, days int")
    result = df.select(
        "*",
        measures.average_daily_rental_amount(col("total"), col("days")),
        measures.is_long_rental(col("days")),
    )
    assert result.collect() == expected


HALF_CENTS = st.integers(-(10**12), 10**12).map(lambda n: n / 200)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(HALF_CENTS | st.floats(-1e14, 1e14), min_size=100, max_size=200))
@example(
    [1.005, -1.005, 2.675, 0.125, 1.0049999999999997, -0.0, 5e-324, 99999999999.995]
)
def test_cents_matches_decimal_half_up_rounding(spark, amounts):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    result = [row[0] for row in df.select(measures.cents(col("amount"))).collect()]
    assert result == [
        (Decimal(repr(a)) * 100).quantize(1, ROUND_HALF_UP) for a in amounts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(HALF_CENTS | st.floats(-1e300, 1e300), min_size=100, max_size=200))
@example(
    [1.005, -0.004, 8.025, 1.0049999999999997, -0.0, 5e-324, 99999999999.995, 1e25]
)
def test_daily_amount_matches_spark_rounding(spark, totals):
    cases = [(total, days) for total in totals for days in (1, 2, 3)]
    total, days = col("total"), col("days")
    df = spark.createDataFrame(cases, "total double, days int").select(
        measures.average_daily_rental_amount(total, days), F.round(total / days, 2)
    )
    assert all(repr(actual) == repr(expected) for actual, expected in df.collect())
