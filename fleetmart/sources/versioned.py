"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place destroys data that the same job may be reading, and a
crash leaves a partially written table. Each write therefore goes to a new directory and is then
committed by creating a small version file that lists the table's current directories::

    customer_dim/write=w3f9.../part-*.parquet
    customer_dim/_versions/00000002.json

Unreferenced directories are ignored and nothing is deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from fleetmart.schemas import to_ddl
from fleetmart.sources.files import NO_SUCCESS_MARKER, Files

_TABLE_ROOT = "."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """Parquet directories that share a schema and a root (a URI or a table-relative path)."""

    root: str
    columns: dict[str, str]
    folders: list[str]


@dataclass(frozen=True)
class Version:
    """The manifest of a table after ``number`` commits."""

    number: int = 0
    parts: list[Part] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A versioned table, optionally partitioned by one date, numeric or boolean column.

    Extra keyword arguments to a write are committed with its rows as metadata (``notes``). Jobs
    record their progress there so that it stays consistent with the data after a crash.

    Before its first write, the table resolves to the version returned by ``origin``. This lets it
    act as a shallow clone of another table, referencing its files without copying or changing them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        origin: Callable[[], Version] = Version,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._origin = origin
        self._files = Files(spark)

    def exists(self) -> bool:
        """Return whether any write has been committed at this path."""
        return self._last_written() > 0

    def version(self) -> int:
        """Return the number of commits, including those inherited from the origin."""
        return self._describe().number

    def notes(self) -> dict:
        """Return the accumulated commit metadata, with the latest value for each key."""
        return self._describe().notes

    def snapshot(self) -> Version:
        """Return the latest version with fully qualified root paths."""

        def qualify_root(root: str) -> str:
            return (
                self._files.qualify(f"{self.path}/{root}")
                if root.startswith(".")
                else root
            )

        latest = self._describe()
        parts = [replace(part, root=qualify_root(part.root)) for part in latest.parts]
        return replace(latest, parts=parts)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        df = None
        for part in self.snapshot().parts:
            reader = self.spark.read.schema(to_ddl(part.columns)).option(
                "basePath", part.root
            )
            part_df = reader.parquet(
                *[f"{part.root}/{folder}" for folder in part.folders]
            )
            part_df = part_df.selectExpr(*part.columns)
            df = (
                part_df
                if df is None
                else df.unionByName(part_df, allowMissingColumns=True)
            )
        if df is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return df

    def replace(self, rows: DataFrame, gather: bool = True, **notes) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        rows = self._gathered(rows) if gather and len(self.partitions()) > 1 else rows
        self._write(rows, notes, keeps=lambda folder: False)

    def append(self, rows: DataFrame, gather: bool = True, **notes) -> None:
        """Append ``rows`` to the table. Columns missing from either side are read as null.

        Pass ``gather=False`` to skip the shuffle if the rows are already clustered by partition.
        """
        self._write(
            self._gathered(rows) if gather else rows, notes, keeps=lambda folder: True
        )

    def replace_partitions(
        self, rows: DataFrame, values: Sequence, gather: bool = True, **notes
    ) -> None:
        """Overwrite the partitions in ``values``, clearing any that receive no new rows.

        Rows belonging to other partitions are appended. Data inherited from an unpartitioned
        table is treated as the ``None`` partition.
        """
        rows = self._gathered(rows) if gather and len(values) != 1 else rows
        replaced = {
            _NULL_PARTITION if value is None else str(value).lower() for value in values
        }

        def is_retained(folder: str) -> bool:
            return (self._partition_of(folder) or _NULL_PARTITION) not in replaced

        self._write(rows, notes, is_retained)

    def partitions(self) -> Counter[str]:
        """Count the writes in each partition, keyed by the value in its directory name."""
        return Counter(filter(None, map(self._partition_of, self._folders())))

    def is_partitioned(self) -> bool:
        """Return whether all data, including inherited data, is in partition directories."""
        return all(map(self._partition_of, self._folders()))

    def unused_folders(self) -> list[str]:
        """List this table's superseded or orphaned directories: those not in the latest version."""
        parts = self._describe().parts
        active = {
            folder
            for part in parts
            if part.root == _TABLE_ROOT
            for folder in part.folders
        }
        write_dirs = [
            name for name in self._files.names(self.path) if name.startswith("write=")
        ]
        folders = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        return [f"{self.path}/{folder}" for folder in folders if folder not in active]

    def _folders(self) -> list[str]:
        return [folder for part in self._describe().parts for folder in part.folders]

    def _partition_of(self, folder: str) -> str:
        return folder.partition(f"/{self.partition_by}=")[2]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid writing one file per task per partition.

        Rebalancing also splits a partition that is too large for one task.
        """
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def _write(
        self, rows: DataFrame, notes: dict, keeps: Callable[[str], bool]
    ) -> None:
        base = self._describe()
        retained = [
            replace(part, folders=[*filter(keeps, part.folders)]) for part in base.parts
        ]
        owned = [
            folder
            for part in retained
            if part.root == _TABLE_ROOT
            for folder in part.folders
        ]
        parts = [
            Part(
                _TABLE_ROOT,
                self._merged_columns(retained, rows),
                owned + self._write_folders(rows),
            ),
            *[part for part in retained if part.root != _TABLE_ROOT and part.folders],
        ]
        version = Version(base.number + 1, parts, base.notes | notes)
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )

    def _merged_columns(
        self, retained_parts: Sequence[Part], rows: DataFrame
    ) -> dict[str, str]:
        columns = {}
        for part in retained_parts:
            columns |= part.columns if part.folders else {}
        for name, data_type in rows.dtypes:
            if columns.setdefault(name, data_type).replace(" ", "") != data_type:
                raise ValueError(
                    f"{self.path} holds {name} as {columns[name]}, not {data_type}"
                )
        return columns

    def _write_folders(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        writer = rows.write.options(**NO_SUCCESS_MARKER)
        writer.parquet(f"{self.path}/{write_dir}", partitionBy=self.partition_by)
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = self._files.names(f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _describe(self) -> Version:
        number = self._last_written()
        if not number:
            return self._origin()
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        return Version(
            number, [Part(**part) for part in manifest["parts"]], manifest["notes"]
        )

    def _last_written(self) -> int:
        names = self._files.names(f"{self.path}/_versions")
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"
