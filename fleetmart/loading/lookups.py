"""The six dimension lookups that map a rental's source values to surrogate keys.

All lookups match exactly, without trimming or case folding. Join keys are not guaranteed to be
unique in a dimension, so a lookup can match zero, one or multiple rows.

Only the customer dimension grows with data volume, so only its lookup may shuffle. It runs last,
after the other five have replaced the rental's string columns with keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get

from fleetmart.functions.dates import date_array
from fleetmart.functions.logic import all_not_null
from fleetmart.operators import scd2
from fleetmart.operators.joins import lookup_join, skew_join
from fleetmart.sizes import is_auto_broadcast
from fleetmart.sources.scratch import stage


@dataclass(frozen=True)
class Role:
    """A role that a dimension plays in the fact table, and the rental columns used as join keys."""

    name: str
    dimension: str
    fields: tuple[str, ...]

    @property
    def key(self) -> str:
        """Name of the foreign key column in the fact table."""
        return f"{self.name}_key"

    @property
    def matches(self) -> str:
        """Name of the column holding the number of matching rows; see ``with_match_counts``."""
        return f"{self.name}_matches"


CUSTOMER = Role("customer", "customer", ("customer_id",))
CAR = Role("car", "car", ("make", "model", "year"))
PICKUP = Role("pickup_location", "location", ("pickup_location",))
DROPOFF = Role("dropoff_location", "location", ("dropoff_location",))
START = Role("start_date", "date", ("start_date",))
END = Role("end_date", "date", ("end_date",))

SMALL_ROLES = (CAR, PICKUP, DROPOFF, START, END)
ROLES = (CUSTOMER, *SMALL_ROLES)


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables used for rental lookups.

    By default, rentals match the current customer versions. When ``days`` is set, as in a multi-day
    load, each rental matches the versions that were current at the end of its ``batch_date``.
    """

    customers: DataFrame
    cars: DataFrame
    locations: DataFrame
    calendar: DataFrame
    days: Sequence[date] = ()

    @classmethod
    def read(
        cls, read_table: Callable[[str], DataFrame], days: Sequence[date] = ()
    ) -> "Dimensions":
        """Read the dimensions by table name."""
        table_names = ("customer_dim", "car_dim", "location_dim", "date_dim")
        return cls(*map(read_table, table_names), days=days)

    def candidates(self, role: Role) -> DataFrame:
        """Return the role's lookup table: its key and join columns, aliased to match rentals."""
        if role.dimension == "car":
            return self.cars.select(*role.fields, role.key)
        if role.dimension == "location":
            return self.locations.selectExpr(
                f"location_name AS {role.name}", f"location_key AS {role.key}"
            )
        if role.dimension == "date":
            # Joining on the date string is as strict as parsing, without the per-row cost.
            return self.calendar.selectExpr(
                f"CAST(date AS string) AS {role.name}", f"date_key AS {role.key}"
            )
        if not self.days:
            return scd2.get_current_versions(self.customers).select(
                "customer_id", role.key
            )
        recent_versions = scd2.get_versions_current_since(
            self.customers, min(self.days)
        )
        return recent_versions.select(
            "customer_id", role.key, "is_current", *scd2.LOAD_COLUMNS
        )

    def match_counts(self, role: Role) -> DataFrame:
        """Count the role's dimension rows per join key.

        For customers with ``days`` set, the count is an array with one element per date.
        """
        count_expr = "count(*)"
        if role is CUSTOMER and self.days:
            predicates = [scd2.was_current_after(f"DATE '{day}'") for day in self.days]
            count_expr = f"array({', '.join(f'count_if({predicate})' for predicate in predicates)})"
        return (
            self.candidates(role)
            .groupBy(*role.fields)
            .agg(expr(count_expr).alias(role.matches))
        )


def with_dimension_key(
    rentals: DataFrame,
    dimensions: Dimensions,
    role: Role,
    how: str = "left",
    key_distribution_df: DataFrame | None = None,
) -> DataFrame:
    """Add the role's key. Multiple matches fan out; a left join keeps unmatched rentals once."""
    if role is not CUSTOMER:
        return lookup_join(rentals, dimensions.candidates(role), role.fields, how)
    as_of_condition = (
        expr(scd2.was_current_after("batch_date")) if dimensions.days else None
    )
    joined_df = skew_join(
        rentals,
        dimensions.candidates(role),
        role.fields,
        how,
        key_distribution_df,
        as_of_condition,
    )
    return joined_df.drop("is_current", *scd2.LOAD_COLUMNS)


def with_dimension_keys(
    rentals: DataFrame,
    dimensions: Dimensions,
    keep_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Return ``keep_cols`` and all six keys, with one row per rental and combination of matches."""
    keyed_df = rentals
    for role in SMALL_ROLES:
        keyed_df = with_dimension_key(keyed_df, dimensions, role, how)
    return with_dimension_key(
        _select_lookup_columns(keyed_df, keep_cols), dimensions, CUSTOMER, how, rentals
    )


def with_max_dimension_keys(
    rentals: DataFrame, dimensions: Dimensions, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the highest matching keys for rentals that match all six lookups."""

    def get_max_keys(role: Role) -> DataFrame:
        candidates = dimensions.candidates(role)
        return candidates.groupBy(*role.fields).agg(F.max(role.key).alias(role.key))

    keyed_df = rentals
    for role in SMALL_ROLES:
        keyed_df = lookup_join(keyed_df, get_max_keys(role), role.fields)
    return skew_join(
        _select_lookup_columns(keyed_df, keep_cols),
        get_max_keys(CUSTOMER),
        CUSTOMER.fields,
        keys_like=rentals,
    )


def filter_resolved_rentals(rentals: DataFrame) -> DataFrame:
    """Return the rentals whose six dimension keys are all non-null."""
    return rentals.filter(all_not_null(role.key for role in ROLES))


def with_match_counts(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add a match count for each small-dimension lookup without duplicating or dropping rentals."""
    for role in SMALL_ROLES:
        rentals = lookup_join(
            rentals, dimensions.match_counts(role), role.fields, "left"
        )
    return rentals.fillna(0, [role.matches for role in SMALL_ROLES])


def with_unmatched_indicators(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the columns that ``misses`` needs to detect unmatched rentals in all six lookups.

    Full records are joined to the small set of unmatched customer IDs rather than to all known
    IDs. This avoids shuffling the records as long as that set can be broadcast.
    """
    join_keys = ["customer_id", "batch_date"] if dimensions.days else ["customer_id"]
    customer_match_counts = _with_customer_match_counts(
        rentals.select(*join_keys).distinct(), dimensions
    )
    unmatched_df = stage(customer_match_counts.filter(misses(CUSTOMER)))
    flagged_df = skew_join(rentals, unmatched_df, join_keys, "left").fillna(
        1, CUSTOMER.matches
    )
    return with_match_counts(flagged_df, dimensions)


def aggregate_by_match_counts(
    rentals: DataFrame,
    dimensions: Dimensions,
    group_by: Sequence[Column],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate rentals by ``group_by``, batch date and all six match counts.

    Unless the customer side can be broadcast, rentals are pre-aggregated before the customer join.
    This keeps shuffled rows narrow and limits skew: even the largest account has few rows per day.
    """
    match_counts_df = with_match_counts(rentals, dimensions)
    group_cols = ["batch_date", *group_by, *[role.matches for role in SMALL_ROLES]]
    if is_auto_broadcast(dimensions.match_counts(CUSTOMER)):
        match_counts_df = _with_customer_match_counts(match_counts_df, dimensions)
        return match_counts_df.groupBy(CUSTOMER.matches, *group_cols).agg(*agg_exprs)
    return _with_customer_match_counts(
        match_counts_df.groupBy("customer_id", *group_cols).agg(*agg_exprs), dimensions
    )


def misses(role: Role) -> Column:
    """Return a predicate that is true when the role's match count column is zero."""
    return expr(f"{role.matches} = 0")


def fact_count(roles: Sequence[Role] = ROLES) -> Column:
    """Return the number of facts a complete rental produces, based on its match counts."""
    return expr(" * ".join(role.matches for role in roles))


def joined_row_count(roles: Sequence[Role] = ROLES) -> Column:
    """Return a rental's row count after left joins for ``roles``, based on its match counts."""
    return expr(" * ".join(f"greatest({role.matches}, 1)" for role in roles))


def _select_lookup_columns(keyed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return keyed_df.select(
        *dict.fromkeys([*keep_cols, "customer_id"]), *[role.key for role in SMALL_ROLES]
    )


def _with_customer_match_counts(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the customer match count, as of each row's batch date if ``dimensions.days`` is set."""
    match_counts_df = df.join(dimensions.match_counts(CUSTOMER), "customer_id", "left")
    if dimensions.days:
        day_index = (
            array_position(date_array(dimensions.days), col("batch_date")).cast("int")
            - 1
        )
        match_counts_df = match_counts_df.withColumn(
            CUSTOMER.matches, get(CUSTOMER.matches, day_index)
        )
    return match_counts_df.fillna(0, CUSTOMER.matches)
