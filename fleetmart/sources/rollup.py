"""Aggregate tables that are updated incrementally, without rescanning historical rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleetmart.sources.versioned import VersionedTable

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Rollup:
    """A table with one row per key, maintained by an aggregation that accepts its own output.

    Small tables are fully rewritten on each merge. For tables that grow with the data, set ``key``
    to hash-partition on that column so that a merge rewrites only the affected buckets.
    The number of ``buckets`` is fixed by the first merge.
    """

    table: VersionedTable
    combine: Callable[[DataFrame], DataFrame]
    key: str | None = None
    buckets: int = DEFAULT_BUCKETS

    def merge(self, df: DataFrame, **metadata) -> None:
        """Merge new rows into the aggregate, committing the result and metadata in one write."""
        if self.key is None:
            self.table.replace(self._combined(df, lit(True)), **metadata)
            return
        num_buckets = self.table.notes().get("buckets", self.buckets)
        bucket = pmod(xxhash64(self.key), num_buckets)
        affected_buckets = [row[0] for row in df.select(bucket).distinct().collect()]
        merged = self._combined(df, col("bucket").isin(affected_buckets)).withColumn(
            "bucket", bucket
        )
        self.table.replace_partitions(
            merged, affected_buckets, buckets=num_buckets, **metadata
        )

    def read(self) -> DataFrame:
        """Return the current aggregate, with one row per key."""
        return self.table.read().drop("bucket")

    def _combined(self, df: DataFrame, is_affected: Column) -> DataFrame:
        if self.table.exists():
            df = (
                self.table.read()
                .filter(is_affected)
                .select(*df.columns)
                .unionByName(df)
            )
        return self.combine(df)
