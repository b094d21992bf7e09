"""Storage backends for the star schema: a data source, catalog namespace or warehouse directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.warehouse import Warehouse


class Tables(Protocol):
    """Interface for reading and writing tables by name."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table."""

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it does not exist."""

    def replace(self, rows: DataFrame, table: str) -> None:
        """Overwrite a table with ``rows``, which must not be derived from that table."""


@dataclass(frozen=True)
class FolderTables:
    """Tables in a warehouse directory, including all writes committed by jobs."""

    warehouse: Warehouse

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def append(self, rows: DataFrame, table: str) -> None:
        self.warehouse.table(table).append(rows, gather=False)

    def replace(self, rows: DataFrame, table: str) -> None:
        self.warehouse.table(table).replace(rows)


@dataclass(frozen=True)
class Connection:
    """A data source format and its options, with ``{table}`` as a placeholder for the table name.

    For example ``Connection("jdbc", {"url": url, "dbtable": "mart.{table}"})``. Options are
    excluded from ``repr`` because they may contain secrets.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def parquet(cls, base_dir: str) -> "Connection":
        """Create a connection to tables stored at ``base_dir/<table>.parquet``."""
        return cls("parquet", {"path": f"{base_dir}/{{table}}.parquet"})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Spark applies predicate pushdown and column pruning at the source."""
        return spark.read.format(self.format).options(**self._options_for(table)).load()

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table without checking for duplicates."""
        rows.write.format(self.format).options(**self._options_for(table)).mode(
            "append"
        ).save()

    def replace(self, rows: DataFrame, table: str) -> None:
        """Truncate and reload a database table. Rejects file sources to avoid deleting files."""
        if "path" in map(str.lower, self.options):
            raise ValueError(
                "files are never overwritten; use a namespace or a warehouse folder"
            )
        options = {"truncate": "true", **self._options_for(table)}
        rows.write.format(self.format).options(**options).mode("overwrite").save()

    def _options_for(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }
