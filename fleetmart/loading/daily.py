"""Daily load: update the SCD2 customer dimension, then load the day's rental facts.

A load makes two atomic writes: the customer dimension, then the facts. Dates with only the first
write committed, because a run was interrupted or another job loaded their customers, are
completed first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import date_array, parse_batch_date, resolve_batch_date
from fleetmart.functions.logic import sum_where
from fleetmart.loading.corrections import (
    exclude_recovered,
    rejected_rentals,
    with_recovered_facts,
)
from fleetmart.loading.customers import CUSTOMER_HISTORY
from fleetmart.loading.deliveries import (
    FeedSource,
    filter_by_batch_dates,
    distinct_batch_dates,
)
from fleetmart.loading.facts import FactBatch
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import Progress, check_not_stale, restatement_metadata
from fleetmart.operators import scd2
from fleetmart.schemas import RENTALS_FACT
from fleetmart.sources.scratch import scratch_scope
from fleetmart.sources.warehouse import Warehouse

# Maximum batch dates a catch-up applies in one pass over the customer dimension. This also limits
# the per-day entries each customer carries through the joins. It does not affect results.
DAYS_PER_PASS = 31


def run_daily_load(
    warehouse: Warehouse,
    deliveries: FeedSource,
    batch_date: str | None = None,
    *,
    since: str | None = None,
    run_date: date | None = None,
    history: scd2.Scd2Config = CUSTOMER_HISTORY,
    keep_rejected: bool = False,
) -> list[Row]:
    """Run the load for ``batch_date`` (``yyyymmdd``; ``NA`` or None uses the run date).

    With ``since``, load all batches from that date through ``batch_date``. The result, including
    surrogate keys, is the same as loading them sequentially. Rerunning the latest date overwrites
    its facts; earlier dates are rejected. Returns the load counts for each date.

    With ``keep_rejected``, rejected rentals are stored for ``corrections.replay_quarantine``.
    """
    days = requested_days(deliveries, batch_date, since, run_date)
    return load_days(warehouse, deliveries, days, history, keep_rejected)


def requested_days(
    deliveries: FeedSource,
    batch_date: str | None,
    since: str | None,
    run_date: date | None = None,
) -> list[date]:
    """Return the available dates in ``[since, batch_date)``, followed by ``batch_date``."""
    last_day = resolve_batch_date(batch_date, run_date)
    first_day = parse_batch_date(since) if since else last_day
    if first_day > last_day:
        raise ValueError(f"cannot load from {first_day} through {last_day}")
    earlier_days = (
        [day for day in deliveries.days if first_day <= day < last_day]
        if first_day < last_day
        else []
    )
    return [*earlier_days, last_day]


def catch_up(warehouse: Warehouse, deliveries: FeedSource) -> list[Row]:
    """Load every available date whose facts are pending, and reload the latest loaded date.

    A previously skipped date raises an error; use ``loading.backfill`` to load it.
    """
    progress = Progress.of(warehouse)
    finalized_days = set(sorted(progress.loaded)[:-1]) - set(progress.unfinished)
    return load_days(
        warehouse,
        deliveries,
        [day for day in deliveries.days if day not in finalized_days],
    )


def catch_up_customer_dim(
    warehouse: Warehouse, feed: DataFrame, history: scd2.Scd2Config = CUSTOMER_HISTORY
) -> None:
    """Apply pending batches to the customer dimension only, and reapply the latest applied one."""
    finalized_days = sorted(Progress.of(warehouse).applied)[:-1]
    for days in group_days_for_load(
        [day for day in distinct_batch_dates(feed) if day not in finalized_days]
    ):
        load_customers(warehouse, filter_by_batch_dates(feed, days), days, history)


def load_days(
    warehouse: Warehouse,
    deliveries: FeedSource,
    days: Sequence[date],
    history: scd2.Scd2Config = CUSTOMER_HISTORY,
    keep_rejected: bool = False,
) -> list[Row]:
    """Load the given batch dates, plus the facts of any earlier partially loaded dates."""
    spark, counts = warehouse.spark, []
    fact_only_days, customer_and_fact_days = _plan_load(
        Progress.of(warehouse), deliveries, days
    )
    for batch_dates in group_days_for_load(fact_only_days):
        with scratch_scope(spark):
            counts += load_rentals(
                warehouse, deliveries.rentals(batch_dates), batch_dates, keep_rejected
            )

    def load_customers_and_facts(batch_dates: Sequence[date]) -> list[Row]:
        # Parse the rental files concurrently with the customer dimension update.
        _, rentals = run_concurrently(
            spark,
            lambda: load_customers(
                warehouse, deliveries.customers(batch_dates), batch_dates, history
            ),
            lambda: deliveries.rentals(batch_dates),
        )
        return load_rentals(warehouse, rentals, batch_dates, keep_rejected)

    for batch_dates in group_days_for_load(customer_and_fact_days):
        with scratch_scope(spark):
            counts += load_customers_and_facts(batch_dates)
    return counts


def load_customers(
    warehouse: Warehouse,
    feed: DataFrame,
    days: Sequence[date],
    history: scd2.Scd2Config = CUSTOMER_HISTORY,
    **metadata,
) -> None:
    """Quarantine rows with a null ID and publish the updated customer dimension (load step 1).

    Only current versions are rewritten. Newly closed versions are appended to the closed partition.
    """
    progress = Progress.of(warehouse)
    table = warehouse.table("customer_dim")
    check_not_stale(max(progress.applied, default=None), days)
    apply_scd2 = scd2.open_versions_after if table.is_partitioned() else scd2.apply_feed
    with scratch_scope(warehouse.spark):
        updated_dim, _ = run_concurrently(
            feed.sparkSession,
            lambda: apply_scd2(table.read(), feed, history),
            lambda: quarantine_null_id_customers(warehouse, feed, days),
        )
        metadata |= progress.after_customers(days)
        if table.is_partitioned():
            table.replace_partitions(updated_dim, [True], **metadata)
        else:
            table.replace(updated_dim, **metadata)


def quarantine_null_id_customers(
    warehouse: Warehouse, feed: DataFrame, days: Sequence[date]
) -> None:
    """Write customer rows with a null ID to the ``refused_customers`` partitions for ``days``."""
    null_id_df = feed.filter(isnull("customer_id"))
    null_id_df = null_id_df.withColumn("record_no", col("record_no").cast("string"))
    warehouse.table("refused_customers").replace_partitions(null_id_df, days)


def load_rentals(
    warehouse: Warehouse,
    rentals: DataFrame,
    days: Sequence[date],
    keep_rejected: bool = False,
) -> list[Row]:
    """Overwrite the fact partitions for the given batch dates (load step 2).

    Rentals are joined to the customer versions current as of their batch date. No files are
    written for a date with no loadable rentals. Returns the load counts for each date.
    """
    progress = Progress.of(warehouse)
    table = warehouse.table("rentals_fact")
    is_latest_day = list(days) == [max(progress.applied, default=None)]
    dimensions = Dimensions.read(warehouse.read, () if is_latest_day else days)
    if keep_rejected:
        rejected_df = exclude_recovered(
            warehouse, rejected_rentals(rentals, dimensions)
        )
        warehouse.table("rejected_rentals").replace_partitions(rejected_df, days)
    batch = FactBatch.resolve(rentals, dimensions, by_day=len(days) > 1)
    facts = with_recovered_facts(warehouse, batch.facts(), days)
    metadata = progress.after_facts(days)
    if reloaded_days := [day for day in days if day in progress.loaded]:
        if _checksum(facts, reloaded_days) != _checksum(
            warehouse.read_facts(), reloaded_days
        ):
            metadata |= restatement_metadata()
    counts, _ = run_concurrently(
        warehouse.spark,
        batch.report_counts,
        lambda: table.replace_partitions(facts, days, gather=False, **metadata),
    )
    return counts


def group_days_for_load(days: Sequence[date]) -> list[Sequence[date]]:
    """Split the dates into chunks of at most ``DAYS_PER_PASS`` to load together."""
    return [
        days[start : start + DAYS_PER_PASS]
        for start in range(0, len(days), DAYS_PER_PASS)
    ]


def daily_load_summary(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Summarize the stored versions opened and closed, fact rows and revenue per batch date.

    Dates in ``days`` are included even if they have no data.
    """
    customer_dim = scd2.with_load_columns(warehouse.read("customer_dim"))
    facts = warehouse.read_loaded_facts()
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    dates_df = single_row_df.select(explode(date_array(days)).alias("day"))

    def tag_rows(
        df: DataFrame, date_col: str, kind: str, *value_cols: str
    ) -> DataFrame:
        return df.select(
            col(date_col).alias("batch_date"), lit(kind).alias("kind"), *value_cols
        )

    kind = col("kind")
    return (
        tag_rows(dates_df, "day", "day")
        .union(tag_rows(customer_dim, "opened_on", "opened"))
        .union(tag_rows(customer_dim, "closed_on", "closed"))
        .unionByName(
            tag_rows(facts, "batch_date", "fact", "total_rental_amount"),
            allowMissingColumns=True,
        )
        .filter(isnotnull("batch_date"))
        .groupBy("batch_date")
        .agg(
            count_if(kind == "opened").alias("versions_opened"),
            count_if(kind == "closed").alias("versions_closed"),
            count_if(kind == "fact").alias("fact_rows"),
            sum_where(kind == "fact", col("total_rental_amount")).alias("revenue"),
        )
    )


def _checksum(facts: DataFrame, days: Sequence[date]) -> Row:
    row_hash = xxhash64("batch_date", *RENTALS_FACT).cast("decimal(20)")
    return filter_by_batch_dates(facts, days).agg(F.sum(row_hash)).first()


def _plan_load(
    progress: Progress, deliveries: FeedSource, days: Sequence[date]
) -> tuple[list[date], list[date]]:
    """Return the dates that need only a fact load and those that need a customer load first."""
    unfinished_days = [
        day for day in progress.unfinished if day <= max(days, default=date.max)
    ]
    days = sorted(set(days) - set(unfinished_days))
    check_not_stale(max(progress.loaded, default=None), days)
    customer_watermark = max(progress.applied, default=date.min)
    days_before_watermark = [day for day in days if day < customer_watermark]
    unapplied_days = [
        day for day in days_before_watermark if day not in progress.applied
    ]
    if unapplied_days:
        check_not_stale(
            customer_watermark,
            distinct_batch_dates(deliveries.customers(unapplied_days)),
        )
    return sorted([*unfinished_days, *days_before_watermark]), [
        day for day in days if day >= customer_watermark
    ]
