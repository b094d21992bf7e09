"""Date expressions and strict parsing of the two date formats used by the feeds."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, when, year

# Sentinel passed by the scheduler when no batch date is specified.
NO_DATE = "NA"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Return a date literal unaffected by time zones or legacy calendar rebasing."""
    return expr(f"DATE '{day}'")


def date_array(dates: Iterable[date]) -> Column:
    """Return an ``array<date>`` literal."""
    return expr(f"CAST(array({_sql_date_list(dates)}) AS array<date>)")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the scan."""
    return expr(f"{column} IN ({_sql_date_list(dates) or 'NULL'})")


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def parse_batch_date(text: str) -> date:
    """Parse a ``yyyymmdd`` batch date, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"a batch date is written yyyymmdd, not {text!r}")
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError as error:
        raise ValueError(f"batch date {text!r} is not a real day") from error


def format_batch_date(batch_date: date) -> str:
    """Format a batch date as ``yyyymmdd``."""
    return batch_date.isoformat().replace("-", "")


def resolve_batch_date(requested: str | None, run_date: date | None = None) -> date:
    """Parse the requested date; for ``NA`` or ``None``, use ``run_date`` or else today in UTC."""
    if requested in (None, NO_DATE):
        return run_date or datetime.now(timezone.utc).date()
    return parse_batch_date(requested)


def _sql_date_list(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates)
