"""Access to a warehouse directory: the star schema, its input feeds and derived tables."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fleetmart import schemas
from fleetmart.sources.files import Files
from fleetmart.sources.scratch import new_scratch_folder
from fleetmart.sources.versioned import Part, Version, VersionedTable

_PARTITION_COLUMNS = {
    "customer_dim": "is_current",
    "latest_rentals": "bucket",
    "customer_arrivals": "bucket",
    "rentals_fact": "batch_date",
    "rejected_rentals": "batch_date",
    "refused_customers": "batch_date",
    "corrupt_files": "batch_date",
    "rentals_wide": "start_month",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the versioned table ``name``, or plain ``name.parquet`` if it has no commits yet."""
    return _stored_table(spark, folder, name).read()


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from one directory, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    typed_nulls = [
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]
    return spark.range(0, numPartitions=1).selectExpr(*typed_nulls)


class Warehouse:
    """The tables in ``source``, overlaid with the changes that jobs write to ``target``.

    If both paths are the same, jobs update the warehouse in place. Without a target they write
    to a new scratch directory, which makes any job a dry run that leaves the source untouched.
    Derived tables, such as summaries and quarantine tables, are not inherited by a new target.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.source = source
        self.target = target or new_scratch_folder(spark, "warehouse")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def read_facts(self) -> DataFrame:
        """Read the facts with ``batch_date``, which is null for externally loaded history."""
        facts = self.read("rentals_fact")
        if "batch_date" in facts.columns:
            return facts
        return facts.selectExpr("*", "CAST(NULL AS date) AS batch_date")

    def read_loaded_facts(self) -> DataFrame:
        """Read facts that have a ``batch_date``, pruning the files of externally loaded history."""
        return self.read_facts().filter(isnotnull("batch_date"))

    def table(self, name: str) -> VersionedTable:
        """Return a writable handle to the named table."""
        if self.target == self.source:
            return _stored_table(self.spark, self.source, name)

        def get_source_snapshot() -> Version:
            if name not in schemas.TABLES:
                return Version()
            return _stored_table(self.spark, self.source, name).snapshot()

        path = f"{self.target}/{name}"
        return VersionedTable(
            self.spark, path, _PARTITION_COLUMNS.get(name), get_source_snapshot
        )

    def publish(self, name: str, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot."""
        table = self.table(name)
        table.replace(df, **notes)
        return table.read()

    def new_model_folder(self, name: str) -> str:
        """Return a new timestamped path under ``models/<name>``. Paths sort by training time."""
        return (
            f"{self.target}/models/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        )


def _stored_table(spark: SparkSession, folder: str, name: str) -> VersionedTable:
    def get_initial_version() -> Version:
        if name in schemas.TABLES and Files(spark).exists(f"{folder}/{name}.parquet"):
            return Version(
                parts=[Part("..", schemas.TABLES[name], [f"{name}.parquet"])]
            )
        return Version()

    return VersionedTable(
        spark, f"{folder}/{name}", _PARTITION_COLUMNS.get(name), get_initial_version
    )
