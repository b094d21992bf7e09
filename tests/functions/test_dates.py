from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from fleetmart.functions.dates import parse_batch_date, parse_date, resolve_batch_date


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "1970-01-01": date(1970, 1, 1)}
    invalid = [
        "2025-02-29",
        "2025-9-3",
        "2025-09-03 10:00",
        " 2025-09-03",
        "2025-09-03\n",
        "2025",
    ]
    invalid += ["20250903", "0000-01-01", "２０２５-09-03", "n/a", "", None]
    df = spark.createDataFrame([(text,) for text in [*valid, *invalid]], "text string")
    parsed = dict(df.select("text", parse_date(col("text"))).collect())
    assert parsed == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "text", ["2025-03-01", "2025031", "20250230", "20250301\n", "../../x", ""]
)
def test_rejects_malformed_batch_dates(text):
    with pytest.raises(ValueError):
        parse_batch_date(text)


def test_explicit_batch_date_overrides_run_date():
    run_date = date(2025, 3, 9)
    assert resolve_batch_date("20250301", run_date) == date(2025, 3, 1)
    assert (
        resolve_batch_date("NA", run_date)
        == resolve_batch_date(None, run_date)
        == run_date
    )


def test_batch_date_defaults_to_today():
    before = datetime.now(timezone.utc).date()
    assert before <= resolve_batch_date(None) <= datetime.now(timezone.utc).date()
