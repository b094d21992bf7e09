"""Materialized revenue summary by start date and pickup location, refreshed incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetmart.functions.dates import is_in_dates
from fleetmart.loading.deliveries import filter_by_batch_dates, distinct_batch_dates
from fleetmart.loading.facts import build_facts
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import Progress
from fleetmart.sources.rollup import Rollup
from fleetmart.sources.versioned import VersionedTable
from fleetmart.sources.warehouse import Warehouse
from fleetmart.star import with_date


class RevenueSummary:
    """Revenue summary table. Merged batch dates are recorded in the same commit as their totals."""

    def __init__(self, table: VersionedTable):
        self._rollup = Rollup(table, _aggregate_totals)

    def refresh(self, warehouse: Warehouse, rentals: DataFrame) -> None:
        """Merge new batches of flattened rentals into the summary without reading existing facts.

        The summary is built from the stored facts on the first run and after a restatement. In that
        case, partially loaded days (e.g. after a replay) are taken from ``rentals`` instead.
        """
        batch_dates = distinct_batch_dates(rentals)
        sources = map(warehouse.table, ("rentals_fact", "date_dim"))
        restatement_ids = [source.notes().get("restatement") for source in sources]
        table = self._rollup.table
        if not table.exists() or table.notes().get("restatement") != restatement_ids:
            partial_days = set(batch_dates) - set(Progress.of(warehouse).loaded)
            is_partial = is_in_dates("batch_date", partial_days).eqNullSafe(True)
            facts = warehouse.read_facts().filter(~is_partial)
            table.replace(
                _aggregate_totals(
                    _to_summary_rows(with_date(facts, warehouse.read("date_dim")))
                ),
                batches=[
                    str(day)
                    for day in distinct_batch_dates(facts.dropna(subset="batch_date"))
                ],
                restatement=restatement_ids,
            )
        merged_days = table.notes()["batches"]
        if new_days := [day for day in batch_dates if str(day) not in merged_days]:
            dimensions = Dimensions.read(warehouse.read)
            extra_cols = ("batch_date", "start_date")
            new_facts = build_facts(
                filter_by_batch_dates(rentals, new_days), dimensions, extra_cols
            )
            self._rollup.merge(
                _to_summary_rows(new_facts),
                batches=merged_days + list(map(str, new_days)),
            )

    def read(self) -> DataFrame:
        """Return one row per start date and pickup location that has facts."""
        return self._rollup.read()


def _to_summary_rows(facts: DataFrame) -> DataFrame:
    return facts.select(
        col("start_date").cast("date"),
        "pickup_location_key",
        lit(1).alias("rental_count"),
        col("total_rental_amount").alias("total_revenue"),
        col("batch_date").alias("last_batch_date"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("start_date", "pickup_location_key").agg(
        F.sum("rental_count").alias("rental_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.max("last_batch_date").alias("last_batch_date"),
    )
