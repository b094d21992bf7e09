"""Expose the star schema as session catalog tables for SQL access."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart import schemas
from fleetmart.concurrency import run_concurrently
from fleetmart.sources.files import NO_SUCCESS_MARKER, Files
from fleetmart.sources.warehouse import read_table


@dataclass(frozen=True)
class Namespace:
    """Catalog tables queried as ``<name>.<table>``. Writes preserve each table's schema."""

    name: str

    def __post_init__(self):
        _validate_namespace_name(self.name)

    def holds_star(self, spark: SparkSession) -> bool:
        """Return whether all five star schema tables exist."""
        return all(
            spark.catalog.tableExists(self._qualified(table))
            for table in schemas.STAR_TABLES
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Refresh a table's cached metadata and read it."""
        spark.catalog.refreshTable(self._qualified(table))
        return spark.table(self._qualified(table))

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table, creating it alongside the fact table if it does not exist."""
        spark = rows.sparkSession
        qualified_name = self._qualified(table)
        if spark.catalog.tableExists(qualified_name):
            rows.select(*spark.table(qualified_name).columns).write.insertInto(
                qualified_name
            )
        else:
            path = self._new_folder(self._describe(spark, "rentals_fact"), table)
            rows.write.saveAsTable(qualified_name, format="parquet", path=path)

    def replace(self, rows: DataFrame, table: str) -> None:
        """Write rows to a new directory and atomically switch the table's location to it.

        Requires an unpartitioned external Parquet table, as created by ``create_star_schema``.
        The previous directory is not deleted.
        """
        spark = rows.sparkSession
        qualified_name = self._qualified(table)
        metadata = self._describe(spark, table)
        type_and_provider = metadata.get("Type"), metadata.get("Provider", "").lower()
        if (
            type_and_provider != ("EXTERNAL", "parquet")
            or "# Partition Information" in metadata
        ):
            raise ValueError(
                f"{qualified_name} is not an unpartitioned external Parquet table"
            )
        path = self._new_folder(metadata, table)
        rows.to(spark.table(qualified_name).schema).write.parquet(path)
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(path)}")

    def _describe(self, spark: SparkSession, table: str) -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE EXTENDED {self._qualified(table)}").collect()
        return {row.col_name: row.data_type for row in rows}

    @staticmethod
    def _new_folder(metadata: Mapping[str, str], table: str) -> str:
        return f"{metadata['Location'].rpartition('/')[0]}/{table}-{uuid.uuid4().hex}"

    def _qualified(self, table: str) -> str:
        return f"`{self.name}`.{table}"


def create_star_schema(
    spark: SparkSession,
    namespace: str,
    location: str,
    replace: bool = False,
    contents: Mapping[str, DataFrame] | None = None,
) -> str:
    """Create the namespace and its five tables, and return their directory under ``location``.

    Tables start empty unless seeded from ``contents``, which is written before any is registered.
    With ``replace``, existing tables and the load log are dropped but their files are retained.
    Managed tables are rejected because dropping them would delete their data.
    """
    _validate_namespace_name(namespace)
    fs = Files(spark)
    location = fs.qualify(location)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quote_literal(location)}"
    )
    table_names = (schemas.LOAD_LOG, *schemas.STAR_TABLES)
    existing = [
        name for name in table_names if spark.catalog.tableExists(f"{namespace}.{name}")
    ]
    for name in existing:
        if not replace:
            raise ValueError(f"{namespace}.{name} exists already")
        if spark.catalog.getTable(f"{namespace}.{name}").tableType != "EXTERNAL":
            raise ValueError(
                f"{namespace}.{name} is not an external table; drop it yourself"
            )

    base_dir = f"{location}/star-{uuid.uuid4().hex}"

    def write_initial_data(name: str) -> None:
        casts = [
            f"CAST({column} AS {data_type})"
            for column, data_type in schemas.STAR_TABLES[name].items()
        ]
        writer = contents[name].selectExpr(*casts).write.options(**NO_SUCCESS_MARKER)
        writer.parquet(f"{base_dir}/{name}.parquet")

    run_concurrently(
        spark, *[partial(write_initial_data, name) for name in contents or ()]
    )
    for name in existing:
        spark.sql(f"DROP TABLE `{namespace}`.{name}")
    for name, columns in schemas.STAR_TABLES.items():
        path = f"{base_dir}/{name}.parquet"
        fs.make_folder(path)
        spark.sql(
            f"CREATE TABLE `{namespace}`.{name} ({schemas.to_ddl(columns)}) "
            f"USING parquet LOCATION {_quote_literal(path)}"
        )
    return base_dir


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register the warehouse's five star schema tables as temporary views with the same names."""
    for name in schemas.STAR_TABLES:
        read_table(spark, warehouse_dir, name).createOrReplaceTempView(name)


def _validate_namespace_name(namespace: str) -> None:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
        raise ValueError(f"not a namespace name: {namespace!r}")


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
