"""Backfill a missed day after later days have been loaded."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, isnull, lit, size, struct, when

from fleetmart.functions.dates import is_in_dates, parse_batch_date
from fleetmart.loading import daily, lookups
from fleetmart.loading.customers import CUSTOMER_HISTORY
from fleetmart.loading.deliveries import FeedSource, distinct_batch_dates
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import Progress
from fleetmart.loading.rentals import filter_complete_rentals
from fleetmart.operators import scd2
from fleetmart.operators.joins import skew_join
from fleetmart.operators.keys import assign_surrogate_keys
from fleetmart.operators.profiling import union_all
from fleetmart.schemas import CUSTOMER_FIELDS
from fleetmart.sources.scratch import scratch_scope, stage
from fleetmart.sources.warehouse import Warehouse


def backfill_day(
    warehouse: Warehouse, source: FeedSource, batch_date: str
) -> list[Row]:
    """Backfill a ``yyyymmdd`` day as if it had been loaded in order, and return load counts.

    The customer history is rolled back to that day and replayed, so the feeds for all later days
    must still be available. All surrogate keys are preserved, so facts always reference stored
    versions. Facts from earlier days are unchanged, and the backfill is idempotent.
    """
    day = parse_batch_date(batch_date)
    progress = Progress.of(warehouse)
    days = sorted(d for d in {day, *progress.applied, *progress.loaded} if d >= day)
    customer_dim = scd2.with_load_columns(warehouse.read("customer_dim"))
    load_dates = customer_dim.selectExpr(
        "explode(array(opened_on, closed_on)) AS batch_date"
    )
    load_dates = load_dates.union(warehouse.read_loaded_facts().select("batch_date"))
    required_days = distinct_batch_dates(
        load_dates.filter(f"batch_date >= DATE '{day}'")
    )
    if missing_days := sorted(set(required_days) - set(source.days)):
        raise ValueError(
            f"cannot backfill {day}: the deliveries of {missing_days[0]} are gone"
        )

    # A version that a correction closed on the day it opened is not in any feed, so preserve it.
    not_closed_same_day = "NOT opened_on <=> closed_on"
    is_replayed, is_reopened = (
        expr(f"coalesce({column} >= DATE '{day}' AND {not_closed_same_day}, false)")
        for column in scd2.LOAD_COLUMNS
    )
    history = customer_dim.filter(~is_replayed).withColumns(
        {
            "end_date": when(~is_reopened, col("end_date")),
            "is_current": when(is_reopened, True).otherwise(col("is_current")),
            "closed_on": when(~is_reopened, col("closed_on")),
        }
    )
    with scratch_scope(warehouse.spark):
        for batch_days in daily.group_days_for_load(days):
            feed = source.customers(batch_days)
            daily.quarantine_null_id_customers(warehouse, feed, batch_days)
            history = stage(scd2.apply_feed(history, feed, CUSTOMER_HISTORY))
        replayed = _reuse_surrogate_keys(
            history.filter(is_replayed), customer_dim.filter(is_replayed), customer_dim
        )
        rebuilt = history.filter(~is_replayed).unionByName(replayed)
        metadata = progress.after_customers(days)
        warehouse.table("customer_dim").replace(rebuilt, gather=False, **metadata)
    return daily.load_days(warehouse, source, days)


def changed_records(
    rentals: DataFrame,
    before: Dimensions,
    after: Dimensions,
    added_days: Sequence[date],
) -> DataFrame:
    """Return records whose fact count or latest customer version differs between two snapshots.

    Both dimension snapshots must cover the rentals' days, of which ``added_days`` had no facts
    before. Each record is shuffled once and joined to its customer's versions from both snapshots.
    """
    key_cols = ["record_no", "batch_date", "rental_id"]
    states = {"before": before, "after": after}
    df = filter_complete_rentals(rentals)
    for state, dimensions in states.items():
        df = lookups.with_match_counts(df, dimensions).select(
            *df.columns, lookups.fact_count(lookups.SMALL_ROLES).alias(f"each_{state}")
        )
    fanout_before = when(is_in_dates("batch_date", added_days), 0).otherwise(
        col("each_before")
    )
    df = df.select(
        *key_cols, "customer_id", fanout_before.alias("each_before"), "each_after"
    )
    df = skew_join(df, _versions_by_customer(states), "customer_id", keys_like=rentals)
    was_current = scd2.was_current_after("batch_date", "version.")
    for state in states:
        matches = expr(
            f"filter({state}, version -> each_{state} > 0 AND {was_current})"
        )
        n_facts = col(f"each_{state}") * size(matches)
        latest = array_max(matches["effective_date"])
        df = df.withColumns({f"facts_{state}": n_facts, f"version_{state}": latest})
    return (
        df.filter("facts_before != facts_after OR NOT version_before <=> version_after")
        .groupBy(*key_cols)
        .agg(
            *[F.sum(f"facts_{state}").alias(f"facts_{state}") for state in states],
            *[F.max(f"version_{state}").alias(f"version_{state}") for state in states],
        )
    )


def _versions_by_customer(states: Mapping[str, Dimensions]) -> DataFrame:
    """Collect, per customer and snapshot, only the versions that rentals on its days can match."""
    version = struct("effective_date", "is_current", *scd2.LOAD_COLUMNS).alias(
        "version"
    )
    versions = union_all(
        scd2.get_versions_current_since(dimensions.customers, min(dimensions.days))
        .dropna(subset="customer_key")
        .select("customer_id", lit(state).alias("state"), version)
        for state, dimensions in states.items()
    )
    return versions.groupBy("customer_id").agg(
        *[
            expr(f"collect_list(if(state = '{s}', version, NULL))").alias(s)
            for s in states
        ]
    )


def _reuse_surrogate_keys(
    replayed: DataFrame, previous: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Assign surrogate keys to replayed versions, reusing those of matching previous versions.

    A match has identical attributes and opened within the replayed version's validity interval:
    it is either the same version or one that first arrived on the backfilled day. Unmatched
    versions get new keys above the maximum in ``customer_dim``.
    """
    attributes = struct(*CUSTOMER_FIELDS)
    key_lookup = previous.select(
        "customer_key", attributes.alias("known"), col("opened_on").alias("began")
    )
    in_interval = expr(
        "began >= opened_on AND (closed_on IS NULL OR began < closed_on)"
    )
    joined = replayed.drop("customer_key").join(
        key_lookup, (attributes == key_lookup["known"]) & in_interval, "left"
    )
    joined = stage(joined.drop("known", "began"))
    unmatched = joined.filter(isnull("customer_key")).drop("customer_key")
    new_versions = assign_surrogate_keys(
        unmatched, "customer_key", ["opened_on", "customer_id"], customer_dim
    )
    return joined.dropna(subset="customer_key").unionByName(new_versions)
