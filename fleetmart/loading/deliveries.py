"""Customer and rental sources for the daily load, backed by feed tables or raw files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from fleetmart.functions.dates import is_in_dates
from fleetmart.loading.rentals import flatten_rentals
from fleetmart.operators.profiling import union_all
from fleetmart.schemas import CUSTOMER_FIELDS
from fleetmart.sources.customer_csv import read_customers_csv
from fleetmart.sources.landing import Landing
from fleetmart.sources.rental_json import read_rentals_json
from fleetmart.sources.scratch import stage
from fleetmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class FeedSource(Protocol):
    """Source of customer and rental records by batch date."""

    @property
    def days(self) -> list[date]:
        """Sorted batch dates available in either feed."""

    def customers(self, days: Sequence[date]) -> DataFrame:
        """Return customer rows for ``days``, with ``batch_date`` and a sortable ``record_no``."""

    def rentals(self, days: Sequence[date]) -> DataFrame:
        """Return flattened rentals for ``days``, with ``batch_date``."""


@dataclass(frozen=True)
class TableFeedSource:
    """Feed source backed by typed tables."""

    customer_feed: DataFrame
    rental_feed: DataFrame

    @cached_property
    def days(self) -> list[date]:
        return distinct_batch_dates(self.customer_feed, self.rental_feed)

    def customers(self, days: Sequence[date]) -> DataFrame:
        return filter_by_batch_dates(self.customer_feed, days)

    def rentals(self, days: Sequence[date]) -> DataFrame:
        return flatten_rentals(filter_by_batch_dates(self.rental_feed, days))


@dataclass(frozen=True)
class FileDeliveries:
    """Feed source backed by CSV and JSON files in landing zones.

    Customer files are optional for a batch date, but rental input is required, even if it is an
    empty array or directory. If a customer has multiple rows on one date, the last row of the last
    file in name order takes precedence.
    """

    customer_landing: Landing
    rental_landing: Landing
    quarantine: VersionedTable

    @property
    def days(self) -> list[date]:
        return sorted({*self.customer_landing.days(), *self.rental_landing.days()})

    def customers(self, days: Sequence[date]) -> DataFrame:
        if missing_days := sorted(set(days) - set(self.rental_landing.days())):
            raise FileNotFoundError(
                f"nothing at {self.rental_landing.pattern} for {missing_days[0]}"
            )
        available_days = sorted(set(days) & set(self.customer_landing.days()))
        customers_df = read_customers_csv(self.customer_landing, available_days)
        record_no = struct("file_name", "position").alias("record_no")
        return stage(customers_df.select(record_no, "batch_date", *CUSTOMER_FIELDS))

    def rentals(self, days: Sequence[date]) -> DataFrame:
        rentals_df = read_and_quarantine(self.rental_landing, days, self.quarantine)
        return rentals_df.filter(~col("corrupt")).drop("corrupt")


def read_and_quarantine(
    landing: Landing, days: Sequence[date], quarantine: VersionedTable
) -> DataFrame:
    """Parse the rental files for ``days`` once and copy corrupt files to the quarantine table."""
    rentals_df = stage(read_rentals_json(landing, days))
    corrupt_df = rentals_df.filter(col("corrupt")).select(
        "file_name", "batch_date", "content"
    )
    quarantine.replace_partitions(corrupt_df, days)
    if affected_days := ", ".join(
        sorted(quarantine.partitions().keys() & map(str, days))
    ):
        log.warning(
            "corrupt rental files of %s are kept in %s", affected_days, quarantine.path
        )
    return rentals_df.drop("content")


def read_or_fail(landing: Landing, days: Sequence[date]) -> DataFrame:
    """Parse the rental files for ``days`` once, raising ``ValueError`` if any file is corrupt.

    Intended for loads that have no quarantine table.
    """
    rentals_df = stage(read_rentals_json(landing, days))
    if corrupt_row := rentals_df.filter(col("corrupt")).first():
        raise ValueError(
            f"{corrupt_row.file_name} is not one complete JSON array of objects"
        )
    return rentals_df.drop("corrupt", "file_name", "content")


def distinct_batch_dates(*feeds: DataFrame) -> list[date]:
    """Return the sorted distinct batch dates across the feeds."""
    dates_df = union_all(feed.select("batch_date") for feed in feeds).distinct()
    return sorted(row.batch_date for row in dates_df.collect())


def filter_by_batch_dates(feed: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows whose ``batch_date`` is in ``days``."""
    return feed.filter(is_in_dates("batch_date", days))
