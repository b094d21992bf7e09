"""Customer dimension SCD Type 2 configuration, change previews and surrogate key assignment."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fleetmart.functions.logic import any_of
from fleetmart.operators import scd2
from fleetmart.operators.keys import assign_surrogate_keys
from fleetmart.operators.ordering import latest_per_key
from fleetmart.schemas import CUSTOMER_FIELDS, TRACKED_FIELDS, VERSION_ORDER

CUSTOMER_HISTORY = scd2.Scd2Config("customer_key", "customer_id", TRACKED_FIELDS)

# Emulates a SQL MERGE with `!=` comparisons followed by an insert of the whole file. It leaves
# unchanged customers with multiple current rows, and exists for comparison with warehouses loaded
# that way.
MERGE_THEN_INSERT = replace(CUSTOMER_HISTORY, insert_unchanged=True, null_safe=False)


def pending_changes(feed: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Classify each customer as new, changed, unchanged or absent from its latest feed record."""
    incoming = latest_per_key(
        feed.filter(isnotnull("customer_id")),
        ["customer_id"],
        ["batch_date", "record_no"],
    ).select("customer_id", struct(*TRACKED_FIELDS).alias("delivered"))
    current = latest_per_key(
        scd2.get_current_versions(customer_dim).select(
            *VERSION_ORDER, *CUSTOMER_FIELDS
        ),
        ["customer_id"],
        VERSION_ORDER,
    )
    is_new = isnull("customer_key")
    is_absent = isnull("delivered")
    change_flags = {
        name: ~col(name).eqNullSafe(col("delivered")[name]) for name in TRACKED_FIELDS
    }
    status = (
        when(is_new, "new")
        .when(is_absent, "absent")
        .when(any_of(change_flags.values()), "changed")
        .otherwise("unchanged")
    )
    return incoming.join(current, "customer_id", "full").select(
        "customer_id",
        status.alias("status"),
        "customer_key",
        *[
            when(~is_new & ~is_absent, is_changed).alias(f"{name}_changed")
            for name, is_changed in change_flags.items()
        ],
    )


def keys_for_unknown_customers(
    customer_feed: DataFrame, rental_feed: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Assign surrogate keys, in id order, to customers in either feed but not in the dimension.

    ``inferred`` marks customers that appear only in the rental feed.
    """

    def select_customer_ids(feed: DataFrame, inferred: bool) -> DataFrame:
        return feed.select("customer_id", "batch_date", lit(inferred).alias("inferred"))

    new_customers = (
        select_customer_ids(customer_feed, False)
        .union(select_customer_ids(rental_feed, True))
        .filter(isnotnull("customer_id"))
        .unionByName(
            customer_dim.select("customer_id", "customer_key"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.min("batch_date").alias("first_seen"),
            bool_and("inferred").alias("inferred"),
            count("customer_key").alias("versions"),
        )
        .filter(col("versions") == 0)
    )
    return assign_surrogate_keys(
        new_customers, "customer_key", ["customer_id"], customer_dim
    ).select("customer_id", "customer_key", "first_seen", "inferred")
