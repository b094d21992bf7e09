"""Correct stored facts: upsert by rental id, deduplicate, and handle late-arriving dimensions."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fleetmart.functions.dates import is_in_dates
from fleetmart.functions.logic import any_of, matching_condition_names
from fleetmart.loading import lookups
from fleetmart.loading.facts import build_facts, build_one_fact_per_rental
from fleetmart.loading.lookups import Dimensions
from fleetmart.loading.progress import restatement_metadata
from fleetmart.loading.rentals import filter_complete_rentals, is_complete
from fleetmart.operators.joins import lookup_join, skew_join, filter_duplicate_keys
from fleetmart.operators.ordering import latest_per_key
from fleetmart.schemas import RENTAL_FIELDS, RENTALS_FACT
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse

_RECORD_KEY = ["batch_date", "rental_id"]


def latest_updates(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact from each rental's latest loadable record, using the highest matching keys."""
    candidates = build_one_fact_per_rental(
        rentals, dimensions, ("record_no", "batch_date")
    )
    return latest_per_key(candidates, ["rental_id"], ["record_no"])


def with_actions(updates: DataFrame, replaced_keys: DataFrame) -> DataFrame:
    """Add ``action``: ``replaced`` for rental ids in ``replaced_keys``, otherwise ``inserted``."""
    actions = replaced_keys.select(
        "rental_id", lit("replaced").alias("action")
    ).distinct()
    return lookup_join(updates, actions, "rental_id", "left").fillna(
        "inserted", "action"
    )


def deduplicate_repeated_rentals(facts: DataFrame) -> DataFrame:
    """Return one full row per duplicated rental id, with the original row count in ``copies``.

    Keeps the row with the latest customer version; ties go to the highest values in column order.
    """
    columns = [
        *RENTALS_FACT,
        *(name for name in facts.columns if name not in RENTALS_FACT),
    ]
    max_row = F.max(struct(*(name for name in columns if name != "rental_id")))
    return (
        filter_duplicate_keys(facts, ["rental_id"])
        .groupBy("rental_id")
        .agg(max_row.alias("winner"), count("*").alias("copies"))
        .select("rental_id", "winner.*", "copies")
    )


def replace_rentals(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert facts by rental id in a single write, replacing all existing rows for each id.

    Only affected date partitions are rewritten, and the table schema is preserved. Returns the
    batch date and rental id of the replaced facts.
    """
    facts = warehouse.read_facts()
    ids = updates.select("rental_id")
    replaced_keys = stage(
        lookup_join(
            facts.select(*_RECORD_KEY), ids, "rental_id", "left_semi"
        ).distinct()
    )
    days = [
        row.batch_date
        for row in replaced_keys.select("batch_date").distinct().collect()
    ]
    is_affected = is_in_dates("batch_date", filter(None, days))
    if None in days:
        is_affected |= isnull("batch_date")
    unchanged = lookup_join(
        facts.filter(is_affected),
        replaced_keys.select("rental_id"),
        "rental_id",
        "left_anti",
    )
    merged = updates.select(*facts.columns).unionByName(unchanged)
    warehouse.table("rentals_fact").replace_partitions(
        merged, days, **restatement_metadata()
    )
    return replaced_keys


def with_rejection_reasons(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the rejection ``stage`` and ``reasons`` to flattened rentals; null for loadable rows.

    ``reasons`` lists the null fields of an ``invalid`` rental, or the failed lookups of an
    ``unresolved`` one.
    """
    is_invalid = ~is_complete()
    is_unresolved = any_of(map(lookups.misses, lookups.ROLES))
    null_fields = matching_condition_names(
        {name: isnull(name) for name in RENTAL_FIELDS}
    )
    failed_lookups = matching_condition_names(
        {role.name: lookups.misses(role) for role in lookups.ROLES}
    )
    return lookups.with_unmatched_indicators(rentals, dimensions).select(
        *rentals.columns,
        when(is_invalid, "invalid").when(is_unresolved, "unresolved").alias("stage"),
        array_join(
            when(is_invalid, null_fields).when(is_unresolved, failed_lookups), ","
        ).alias("reasons"),
    )


def rejected_rentals(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the full records rejected by the load, with their ``stage`` and ``reasons``."""
    return with_rejection_reasons(rentals, dimensions).filter(isnotnull("stage"))


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Retry the stored ``rejected_rentals``: append loadable rows and leave the rest quarantined.

    Returns the retried records with their new validation results. The results are persisted first
    under a replay id, which the fact table records when the recovered rows are appended. The next
    run can therefore resume an interrupted replay without losing or duplicating rows, even if
    other loads ran in between.
    """
    quarantine = warehouse.table("rejected_rentals")
    facts = warehouse.table("rentals_fact")
    dimensions = Dimensions.read(warehouse.read)
    if not quarantine.notes().get("replay"):
        revalidated = with_rejection_reasons(
            quarantine.read().drop("stage", "reasons"), dimensions
        )
        quarantine.replace(revalidated, replay=uuid.uuid4().hex)
    retried = quarantine.read()
    replay_id = quarantine.notes()["replay"]
    recovered = stage(build_facts(retried.filter(isnull("stage")), dimensions))
    for table in (facts, warehouse.table("recovered_facts")):
        if table.notes().get("replay") != replay_id:
            table.append(recovered, replay=replay_id, **restatement_metadata())
    quarantine.replace(retried.filter(isnotnull("stage")), replay=None)
    return filter_complete_rentals(retried)


def with_recovered_facts(
    warehouse: Warehouse, facts: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Add the facts that earlier replays recovered for ``days`` and that ``facts`` is missing."""
    recovered_table = warehouse.table("recovered_facts")
    if not recovered_table.exists():
        return facts
    recovered = recovered_table.read().filter(is_in_dates("batch_date", days))
    return facts.unionByName(
        skew_join(
            recovered, facts.select(_RECORD_KEY).distinct(), _RECORD_KEY, "left_anti"
        )
    )


def exclude_recovered(warehouse: Warehouse, rejected: DataFrame) -> DataFrame:
    """Exclude rejected rentals that a replay has already loaded, so none is recovered twice."""
    recovered_table = warehouse.table("recovered_facts")
    if not recovered_table.exists():
        return rejected
    loaded_keys = (
        recovered_table.read()
        .select(*_RECORD_KEY, lit("unresolved").alias("stage"))
        .distinct()
    )
    return skew_join(rejected, loaded_keys, loaded_keys.columns, "left_anti").select(
        *rejected.columns
    )
