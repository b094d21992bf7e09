"""Restore referential integrity without dropping facts by inserting placeholder dimension rows."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_replace, when

from fleetmart.concurrency import run_concurrently
from fleetmart.functions.dates import parse_date
from fleetmart.loading.dimensions import build_date_rows
from fleetmart.loading.progress import restatement_metadata
from fleetmart.operators.profiling import union_all
from fleetmart.quality.stored import (
    BUSINESS_KEYS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    count_orphaned_facts,
)
from fleetmart.schemas import STAR_TABLES
from fleetmart.sources.scratch import stage
from fleetmart.sources.warehouse import Warehouse, empty_table

log = logging.getLogger(__name__)

_DIMENSIONS = list(dict.fromkeys(FOREIGN_KEYS.values()))


def repair_orphans(warehouse: Warehouse) -> DataFrame:
    """Insert a placeholder for each missing key; return the keys with their fact counts and revenue.

    ``added_as`` is the new row's business key, ``UNKNOWN-<key>``, or the date parsed from a date
    key. It is null for an invalid date key, which remains orphaned. The repair is idempotent.
    """
    missing_keys = stage(_find_missing_keys(warehouse))
    repairable_keys = missing_keys.dropna(subset="added_as")

    def insert_placeholders(name: str) -> None:
        placeholders = _build_placeholder_rows(
            repairable_keys.filter(col("table_name") == name), name
        )
        warehouse.table(name).append(placeholders, **restatement_metadata())

    affected_tables = [
        row.table_name
        for row in repairable_keys.select("table_name").distinct().collect()
    ]
    run_concurrently(
        warehouse.spark,
        *[partial(insert_placeholders, name) for name in affected_tables],
    )
    for check in count_orphaned_facts(
        {name: warehouse.read(name) for name in STAR_TABLES}
    ).collect():
        log.log(
            logging.WARNING if check.violations else logging.INFO,
            "after repair: %s",
            check,
        )
    return missing_keys


def _find_missing_keys(warehouse: Warehouse) -> DataFrame:
    """Find foreign keys with no dimension row. Facts are aggregated first to avoid join skew."""

    def key_struct_sql(name: str, key: str) -> str:
        return f"named_struct('dimension', {_DIMENSIONS.index(name)}, 'missing_key', {key})"

    foreign_key_structs = ", ".join(
        key_struct_sql(name, key) for key, name in FOREIGN_KEYS.items()
    )
    existing_keys = union_all(
        warehouse.read(name).selectExpr(
            f"{key_struct_sql(name, PRIMARY_KEYS[name])} AS key"
        )
        for name in _DIMENSIONS
    ).select("key.*")
    name = lit(_DIMENSIONS)[col("dimension")]
    key = col("missing_key").cast("string")
    day = parse_date(regexp_replace(key, r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3")).cast(
        "string"
    )
    added_as = when(name == "date_dim", day).otherwise(concat(lit("UNKNOWN-"), key))
    return (
        warehouse.read("rentals_fact")
        .selectExpr(
            f"inline(array_distinct(array({foreign_key_structs})))",
            "total_rental_amount",
        )
        .groupBy(*existing_keys.columns)
        .agg(
            count("*").alias("fact_rows"), F.sum("total_rental_amount").alias("revenue")
        )
        .join(existing_keys, existing_keys.columns, "left_anti")
        .withColumns({"table_name": name, "added_as": added_as})
        .select("table_name", "missing_key", "added_as", "fact_rows", "revenue")
    )


def _build_placeholder_rows(missing_keys: DataFrame, name: str) -> DataFrame:
    if name == "date_dim":
        return build_date_rows(
            missing_keys.selectExpr("CAST(added_as AS date) AS date")
        )
    columns = [
        f"missing_key AS {PRIMARY_KEYS[name]}",
        f"added_as AS {BUSINESS_KEYS[name]}",
    ]
    if name == "customer_dim":
        columns += [
            "TIMESTAMP_NTZ '1970-01-01' AS effective_date",
            "true AS is_current",
        ]
    empty_df = empty_table(missing_keys.sparkSession, STAR_TABLES[name])
    return empty_df.unionByName(
        missing_keys.selectExpr(*columns), allowMissingColumns=True
    )
