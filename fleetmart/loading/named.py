"""Daily load directly into the serving tables of a catalog namespace or a database.

These tables have only the star schema columns, so progress is tracked separately in ``load_log``.
Each write is logged before it starts, with the current and expected row counts, and again when it
completes. After a crash in between, the table's row count shows whether the write was committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from fleetmart.functions.dates import date_array, is_in_dates
from fleetmart.loading.customers import CUSTOMER_HISTORY
from fleetmart.loading.daily import group_days_for_load
from fleetmart.loading.deliveries import FeedSource, distinct_batch_dates
from fleetmart.loading.facts import FactBatch, log_preview
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import Progress, check_not_stale
from fleetmart.operators import scd2
from fleetmart.operators.joins import with_known_size
from fleetmart.schemas import CUSTOMER_DIM, LOAD_LOG, STAR_TABLES
from fleetmart.sources.catalog import Namespace, create_star_schema
from fleetmart.sources.connection import Tables
from fleetmart.sources.scratch import scratch_scope, stage
from fleetmart.sources.warehouse import Warehouse


def load_days(
    spark: SparkSession,
    tables: Tables,
    feed_source: FeedSource,
    days: Sequence[date],
    scd2_config: scd2.Scd2Config = CUSTOMER_HISTORY,
) -> list[Row]:
    """Apply each day's customer changes and append its facts exactly once. Return the load counts.

    Days that are already loaded are skipped. Earlier days with customers applied but no facts are
    also completed. A new day with customer changes is rejected if a later day is already applied.
    """
    load_log = _LoadLog(spark, tables)
    applied = load_log.days("customer_dim")
    earlier_applied = {day for day in applied if days and day < max(days)}
    pending = sorted({*days, *earlier_applied} - load_log.days("rentals_fact"))
    watermark = max(applied, default=date.min)
    if late_days := [day for day in pending if day < watermark and day not in applied]:
        check_not_stale(
            watermark, distinct_batch_dates(feed_source.customers(late_days))
        )

    def load_group(batch_dates: Sequence[date]) -> list[Row]:
        dimensions = Dimensions.read(
            lambda name: with_known_size(tables.read(spark, name)), batch_dates
        )
        customers = _backfill_load_columns(
            dimensions.customers, load_log.days("customer_dim")
        )
        if new_days := [day for day in batch_dates if day > watermark]:
            customers = stage(
                scd2.apply_feed(customers, feed_source.customers(new_days), scd2_config)
            )
            load_log.write(
                tables.replace,
                customers.select(*CUSTOMER_DIM),
                "customer_dim",
                new_days,
            )
        rentals = feed_source.rentals(batch_dates)
        batch = FactBatch.resolve(
            rentals, replace(dimensions, customers=customers), by_day=False
        )
        facts = batch.facts(carry=())
        log_preview(facts)
        load_log.write(tables.append, facts, "rentals_fact", batch_dates)
        return batch.report_counts()

    counts = []
    for batch_dates in group_days_for_load(pending):
        with scratch_scope(spark):
            counts += load_group(batch_dates)
    return counts


def copy_star_schema(source: Warehouse, namespace: Namespace, location: str) -> None:
    """Copy a warehouse folder's star schema to a namespace and log the days already loaded.

    Facts from a day that no daily load completed are rejected, as loading it would duplicate them.
    """
    spark = source.spark
    progress = Progress.of(source)
    if partial_days := sorted(
        set(distinct_batch_dates(source.read_loaded_facts())) - set(progress.loaded)
    ):
        raise ValueError(
            f"run the daily load for {partial_days[0]} before copying {source.source}"
        )
    contents = {name: source.read(name) for name in STAR_TABLES}
    create_star_schema(spark, namespace.name, location, contents=contents)
    for table, days in {
        "customer_dim": progress.applied,
        "rentals_fact": progress.loaded,
    }.items():
        if days:
            row_count = contents[table].count()
            _LoadLog(spark, namespace).finish(sorted(days), table, row_count, row_count)


def _backfill_load_columns(customers: DataFrame, applied_days: set[date]) -> DataFrame:
    """Derive ``opened_on`` and ``closed_on`` from version bounds at midnight of an applied day."""

    def to_load_date(timestamp_col: str) -> Column:
        return when(
            is_in_dates(timestamp_col, applied_days), col(timestamp_col).cast("date")
        )

    opened_on = to_load_date("effective_date")
    closed_on = when(~col("is_current"), to_load_date("end_date"))
    return customers.withColumns({"opened_on": opened_on, "closed_on": closed_on})


class _LoadLog:
    """Write-ahead log stored in ``load_log``, with a start and a completion row per day and write."""

    def __init__(self, spark: SparkSession, tables: Tables):
        self._spark, self._tables = spark, tables
        self._note([], "", 0, 0, 0, done=True)
        entries = tables.read(spark, LOAD_LOG).collect()
        self._done = {
            (entry.table_name, entry.batch_date) for entry in entries if entry.done
        }
        self._attempts = max((entry.attempt for entry in entries), default=0)
        latest_entries = [entry for entry in entries if entry.attempt == self._attempts]
        if latest_entries and not any(entry.done for entry in latest_entries):
            self._recover(
                latest_entries[0], [entry.batch_date for entry in latest_entries]
            )

    def days(self, table: str) -> set[date]:
        return {day for name, day in self._done if name == table}

    def write(
        self, write_fn: Callable, df: DataFrame, table: str, days: Sequence[date]
    ) -> None:
        rows_before = self._tables.read(self._spark, table).count()
        rows_to_write = df.count()
        rows_after = (
            rows_before + rows_to_write
            if write_fn == self._tables.append
            else rows_to_write
        )
        self._attempts += 1
        self._note(days, table, self._attempts, rows_before, rows_after, done=False)
        if rows_to_write:
            write_fn(df, table)
        self.finish(days, table, rows_before, rows_after)

    def finish(
        self, days: Sequence[date], table: str, rows_before: int, rows_after: int
    ) -> None:
        self._note(days, table, self._attempts, rows_before, rows_after, done=True)
        self._done |= {(table, day) for day in days}

    def _recover(self, entry: Row, days: Sequence[date]) -> None:
        row_count = self._tables.read(self._spark, entry.table_name).count()
        if row_count not in (entry.rows_before, entry.rows_after):
            raise RuntimeError(
                f"a write to {entry.table_name} was cut off: it has {row_count} rows instead of "
                f"{entry.rows_before} or {entry.rows_after}, and must be restored"
            )
        if row_count != entry.rows_before:
            self.finish(days, entry.table_name, entry.rows_before, row_count)

    def _note(
        self,
        days: Sequence[date],
        table: str,
        attempt: int,
        rows_before: int,
        rows_after: int,
        done: bool,
    ) -> None:
        counters = {
            "attempt": attempt,
            "rows_before": rows_before,
            "rows_after": rows_after,
        }
        entries = self._spark.range(1, numPartitions=1).select(
            explode(date_array(days)).alias("batch_date"),
            lit(table).alias("table_name"),
            *[lit(value).cast("long").alias(name) for name, value in counters.items()],
            lit(done).alias("done"),
        )
        self._tables.append(entries, LOAD_LOG)
