"""Erase the personal data (PII) of customers who have been inactive beyond the retention period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, greatest, isnotnull, lit, when

from fleetmart.functions.dates import date_literal
from fleetmart.operators.joins import lookup_join
from fleetmart.schemas import CUSTOMER_DIM, TRACKED_FIELDS
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse
from fleetmart.star import with_period

DEFAULT_CUTOFF = date(2024, 2, 22)


def erase_dormant(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Store the erased history as ``retained_customers``, and the ids in ``erased_customers``.

    The copy is erased before it is written, so no file of it ever holds the values. Files are never
    deleted, and so a target whose earlier copy holds values that must now go is refused: take a new
    one, and retire the old along with the source. Returns the copy with an ``erased`` flag.
    """
    dormant = stage(
        find_dormant_customers(warehouse, cutoff).withColumn("erased", lit(True))
    )
    target = warehouse.table("retained_customers")
    if target.exists():
        ids_with_pii = (
            target.read().dropna(how="all", subset=TRACKED_FIELDS).select("customer_id")
        )
        if not lookup_join(ids_with_pii, dormant, "customer_id", "left_semi").isEmpty():
            raise ValueError(
                f"{target.path} holds data that must now be erased; use a new target"
            )

    def with_erased_flag(versions: DataFrame) -> DataFrame:
        joined = lookup_join(
            versions.select(*CUSTOMER_DIM), dormant, "customer_id", "left"
        )
        return joined.fillna(False, "erased").select(*CUSTOMER_DIM, "erased")

    redactions = {name: when(~col("erased"), col(name)) for name in TRACKED_FIELDS}
    target.replace(
        with_erased_flag(warehouse.read("customer_dim"))
        .withColumns(redactions)
        .drop("erased")
    )
    erasure_log = dormant.select("customer_id", date_literal(cutoff).alias("cutoff"))
    warehouse.table("erased_customers").replace(erasure_log)
    return with_erased_flag(target.read())


def find_dormant_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return IDs with no new version or rental day on or after the cutoff and no pending feed rows."""
    cutoff_date = date_literal(cutoff)
    facts = warehouse.read("rentals_fact").select(
        "customer_key", "start_date_key", "end_date_key"
    )
    recent_renters = (
        with_period(facts, warehouse.read("date_dim"), "left")
        .filter(greatest("start_date", "end_date") >= cutoff_date)
        .select("customer_key", lit(True).alias("rents"))
        .distinct()
    )
    is_active = isnotnull("rents") | (col("effective_date") >= cutoff_date)
    versions = warehouse.read("customer_dim").join(
        recent_renters, "customer_key", "left"
    )
    activity_flags = versions.select("customer_id", is_active.alias("active"))
    for feed in ("customer_feed", "rental_feed"):
        activity_flags = activity_flags.union(
            warehouse.read(feed).select("customer_id", lit(True))
        )
    activity = activity_flags.groupBy("customer_id").agg(
        bool_or("active").alias("active")
    )
    return activity.filter("NOT active").drop("active")
