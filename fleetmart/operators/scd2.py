"""SCD Type 2: one row per version of an entity, valid over ``[effective_date, end_date)``.

Any number of daily batches is applied in one pass over the dimension, with the same result as
applying them sequentially. This works because a current version, existing or new, expires on the
first later batch date that has different values for its business key.

A feed has the business key, the tracked columns, ``batch_date`` and ``record_no``, which orders
the rows within a batch.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    date_add,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    transform,
    when,
)

from fleetmart.functions.logic import any_of
from fleetmart.operators.joins import prefilter, skew_join
from fleetmart.operators.keys import assign_surrogate_keys
from fleetmart.operators.ordering import latest_per_key
from fleetmart.sources.scratch import stage

# The batch dates that opened and closed a version; null if that happened outside this load process.
LOAD_COLUMNS = ("opened_on", "closed_on")


@dataclass(frozen=True)
class Scd2Config:
    """Column names and change detection rules for an SCD Type 2 dimension.

    With ``insert_unchanged``, every feed row becomes a current version, as in a SQL merge followed
    by a plain insert. Otherwise only the last row per business key and batch date is used, and only
    if it is new or changed. Without ``null_safe``, a null on either side does not count as a change.
    """

    key: str
    business_id: str
    tracked: tuple[str, ...]
    insert_unchanged: bool = False
    null_safe: bool = True

    def __post_init__(self):
        if not (self.null_safe or self.insert_unchanged):
            raise ValueError(
                "a change to or from null would be neither noticed nor inserted"
            )


def apply_feed(dimension: DataFrame, feed: DataFrame, history: Scd2Config) -> DataFrame:
    """Apply every batch, effective from the start of its date, and return the full dimension."""
    candidates = get_change_candidates(feed, history)
    return close_versions(
        insert_versions(dimension, candidates, history), candidates, history
    )


def open_versions_after(
    dimension: DataFrame, feed: DataFrame, history: Scd2Config
) -> DataFrame:
    """Like ``apply_feed``, but return only the previously current versions and the new ones."""
    candidates = get_change_candidates(feed, history)
    return _expire_current_versions(
        insert_versions(dimension, candidates, history), candidates, history
    )


def get_change_candidates(feed: DataFrame, history: Scd2Config) -> DataFrame:
    """Return the feed rows that may open or close a version, excluding null business keys.

    Unless ``insert_unchanged`` is set, keep each key's first batch (``is_first``) and the batches
    that change a tracked value. The window runs over one row per key and batch date, and the result
    is staged because it is used twice.
    """
    rows = feed.filter(isnotnull(history.business_id)).select(
        history.business_id, "batch_date", "record_no", *history.tracked
    )
    if history.insert_unchanged:
        return rows
    values = struct(*history.tracked)
    window = Window.partitionBy(history.business_id).orderBy("batch_date")
    return stage(
        latest_per_key(rows, [history.business_id, "batch_date"], ["record_no"])
        .withColumn("previous", lag(values).over(window))
        .filter(~values.eqNullSafe(col("previous")))
        .select(*rows.columns, isnull("previous").alias("is_first"))
    )


def build_new_versions(
    dimension: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Build new current versions, with surrogate keys ordered by batch date, then business key."""
    inserts = (
        candidates
        if history.insert_unchanged
        else _drop_already_stored(dimension, candidates, history)
    )
    order_by = ["batch_date", history.business_id, "record_no"]
    return assign_surrogate_keys(inserts, history.key, order_by, dimension).select(
        history.key,
        history.business_id,
        *history.tracked,
        col("batch_date").cast("timestamp_ntz").alias("effective_date"),
        lit(True).alias("is_current"),
        col("batch_date").alias("opened_on"),
    )


def insert_versions(
    dimension: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Return the dimension with the rows from ``build_new_versions`` appended."""
    new_versions = build_new_versions(dimension, candidates, history)
    return with_load_columns(dimension).unionByName(
        new_versions, allowMissingColumns=True
    )


def detect_changes(
    versions: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Return the current versions with ``changed_on``, the first batch date that differs, or null.

    A version can change on its own batch date if that batch is rerun with corrected values. With
    ``insert_unchanged``, conflicting rows from one batch coexist, so only later batches are compared.
    """
    min_batch_date = (
        date_add("opened_on", 1) if history.insert_unchanged else col("opened_on")
    )
    updates = (
        _get_daily_min_max_rows(candidates, history)
        if history.insert_unchanged
        else candidates
    )
    updates_by_id = updates.groupBy(history.business_id).agg(
        collect_list(struct("batch_date", *history.tracked)).alias("deliveries")
    )

    def differs(existing: Column, incoming: Column) -> Column:
        return (
            ~existing.eqNullSafe(incoming)
            if history.null_safe
            else existing != incoming
        )

    def get_change_date(update: Column) -> Column:
        applies = min_batch_date.isNull() | (update["batch_date"] >= min_batch_date)
        changed = any_of(differs(col(name), update[name]) for name in history.tracked)
        return when(applies & changed, update["batch_date"])

    current = get_current_versions(with_load_columns(versions))
    changed_on = array_min(transform("deliveries", get_change_date)).alias("changed_on")
    joined = skew_join(current, updates_by_id, history.business_id, "left")
    return joined.select(*current.columns, changed_on)


def close_versions(
    versions: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Return all versions, expiring each changed current version on its change date."""
    historical = with_load_columns(versions).filter(~col("is_current").eqNullSafe(True))
    return historical.unionByName(
        _expire_current_versions(versions, candidates, history)
    )


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the versions where ``is_current`` is true, excluding false and null."""
    return dimension.filter(col("is_current"))


def get_versions_current_since(dimension: DataFrame, batch_date: date) -> DataFrame:
    """Return the versions that were current after loading ``batch_date`` or any later batch."""
    return with_load_columns(dimension).filter(
        f"is_current OR closed_on > DATE '{batch_date}'"
    )


def was_current_after(date_expr: str, prefix: str = "") -> str:
    """Build a SQL predicate for whether a version was current after loading through ``date_expr``.

    ``date_expr`` is a SQL expression. Use ``prefix`` to qualify version columns nested in a struct.
    """
    opened, closed, current = (
        f"{prefix}{name}" for name in (*LOAD_COLUMNS, "is_current")
    )
    return f"({opened} IS NULL OR {opened} <= {date_expr}) AND ({current} OR {closed} > {date_expr})"


def with_load_columns(dimension: DataFrame) -> DataFrame:
    """Add ``opened_on`` and ``closed_on`` as null columns if they are missing."""
    missing = [name for name in LOAD_COLUMNS if name not in dimension.columns]
    return dimension.selectExpr(
        "*", *[f"CAST(NULL AS date) AS {name}" for name in missing]
    )


def _expire_current_versions(
    versions: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Return the current versions, expiring each changed one on its change date."""
    expiry_columns = {
        "end_date": coalesce(col("changed_on").cast("timestamp_ntz"), "end_date"),
        "is_current": isnull("changed_on"),
        "closed_on": col("changed_on"),
    }
    return (
        detect_changes(versions, candidates, history)
        .withColumns(expiry_columns)
        .drop("changed_on")
    )


def _drop_already_stored(
    dimension: DataFrame, candidates: DataFrame, history: Scd2Config
) -> DataFrame:
    """Drop each business key's first candidate row if it matches a current version."""
    values = struct(history.business_id, *history.tracked)
    current = prefilter(
        get_current_versions(dimension), candidates, history.business_id
    )
    stored = current.select(values.alias("stored")).distinct()
    unmatched_first = candidates.filter("is_first").join(
        stored, values == col("stored"), "left_anti"
    )
    return unmatched_first.union(candidates.filter("NOT is_first"))


def _get_daily_min_max_rows(candidates: DataFrame, history: Scd2Config) -> DataFrame:
    """Reduce each business key and batch date to at most two rows: the min and max tracked values.

    A version matches both only if it matches all of that key's rows in the batch. Without
    ``null_safe``, each column is aggregated separately so that nulls are ignored.
    """

    def aggregate_tracked(agg_func) -> Column:
        if history.null_safe:
            return agg_func(struct(*history.tracked))
        return struct(*[agg_func(name).alias(name) for name in history.tracked])

    return (
        candidates.groupBy(history.business_id, "batch_date")
        .agg(
            array(aggregate_tracked(F.min), aggregate_tracked(F.max)).alias("extremes")
        )
        .select(history.business_id, "batch_date", inline(array_distinct("extremes")))
    )
