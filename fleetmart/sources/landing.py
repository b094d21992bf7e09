"""Landing zone for daily batches of raw files."""

import re
import uuid
from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    element_at,
    length,
    lit,
    replace,
    split,
    substring,
    to_date,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from fleetmart.functions.dates import format_batch_date, parse_batch_date
from fleetmart.sizes import estimated_bytes, shuffle_partitions
from fleetmart.sources.files import Files

DATE_PLACEHOLDER = "{date}"

_BYTES_PER_TASK = 32 * 1024 * 1024
_DAYS_PER_LISTING = 16

# Spark skips or rejects certain file names. Names that do not match the safe pattern are
# stored percent-encoded and wrapped in the prefix and suffix below.
_SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][\w.-]*\.(json|csv)\z"
_ENCODED_PREFIX, _ENCODED_SUFFIX = "~", ".upload"


class Landing:
    """A feed's files, located by a path pattern with ``{date}`` (``yyyymmdd``) in its last segment.

    A trailing slash means one directory per day, as in ``rentals/{date}/``. Otherwise there is
    one file per day, as in ``rentals/day_{date}.json``. Each file is read by a single task because
    JSON arrays and CSV with quoted line breaks are not splittable, so large batches should be
    delivered as multiple files.
    """

    def __init__(self, spark: SparkSession, pattern: str):
        self.spark = spark
        self.pattern = pattern
        self._folder_per_day = pattern.endswith("/")
        self._root, _, basename = pattern.rstrip("/").rpartition("/")
        if (
            not self._root
            or pattern.count(DATE_PLACEHOLDER) != 1
            or DATE_PLACEHOLDER not in basename
        ):
            raise ValueError(
                f"expected a path with {DATE_PLACEHOLDER} in its last part: {pattern!r}"
            )
        self._prefix, _, self._suffix = basename.partition(DATE_PLACEHOLDER)
        self._files = Files(spark)

    def days(self) -> list[date]:
        """List the available batch dates. Raises if the landing directory does not exist."""
        if not self._files.exists(self._root):
            raise FileNotFoundError(f"no landing folder {self._root}")
        name_regex = re.compile(
            f"{re.escape(self._prefix)}([0-9]{{8}}){re.escape(self._suffix)}"
        )
        matches = map(name_regex.fullmatch, self._files.names(self._root))
        return [parse_batch_date(match[1]) for match in matches if match]

    def read(self, batch_dates: Sequence[date] | None = None) -> DataFrame:
        """Read each non-empty file as a row of ``file_name``, ``batch_date`` and ``content``.

        Reads all batch dates by default. Raises if a requested batch has not landed.
        """
        paths = [f"{self._root}/{name}" for name in self._day_names(batch_dates)]
        files = self.spark.read.format("binaryFile").load(paths)
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        # Spark packs only about 30 files per task, however small; coalesce by total size instead.
        num_tasks = max(
            shuffle_partitions(self.spark), estimated_bytes(files) // _BYTES_PER_TASK
        )
        return files.select(
            *self._identify(path), col("content").cast("string")
        ).coalesce(num_tasks)

    def empty_files(self, batch_dates: Sequence[date] | None = None) -> DataFrame:
        """List zero-byte files, which Spark silently skips, using the same schema as ``read``."""
        root_uri = self._arrow_root()
        folder_per_day = self._folder_per_day

        def list_empty_files(batches):
            fs, base_dir = arrow_fs.FileSystem.from_uri(root_uri)
            for batch in batches:
                for day_name in batch["day_name"].to_pylist():
                    path = f"{base_dir}/{day_name}"
                    selector = arrow_fs.FileSelector(path) if folder_per_day else [path]
                    empty_paths = [
                        entry.path
                        for entry in fs.get_file_info(selector)
                        if entry.is_file
                        and entry.size == 0
                        and entry.base_name[0] not in "._"
                    ]
                    yield pa.record_batch({"path": pa.array(empty_paths, pa.string())})

        day_names = self._day_names(batch_dates)
        day_name = lit(day_names).cast("array<string>")[col("id")]
        paths = (
            self.spark.range(
                len(day_names), numPartitions=1 + len(day_names) // _DAYS_PER_LISTING
            )
            .select(day_name.alias("day_name"))
            .mapInArrow(list_empty_files, "path string")
        )
        return paths.select(*self._identify(col("path")), lit("").alias("content"))

    def land(self, uploads: DataFrame) -> None:
        """Write each row's ``content`` as a file named ``file_name`` under its ``batch_date``.

        Executors write each file atomically and never overwrite. An existing file with identical
        content is skipped, so retries are idempotent; different content raises an error.
        """
        if not self._folder_per_day:
            raise ValueError(f"uploads need a folder per day, not {self.pattern!r}")
        self._files.make_folder(self._root)
        root_uri = self._arrow_root()

        def write_file(fs, directory, name, content):
            if fs.get_file_info(f"{directory}/{name}").is_file:
                with fs.open_input_stream(
                    f"{directory}/{name}", compression=None
                ) as existing:
                    if existing.read() != content.to_pybytes():
                        raise FileExistsError(
                            f"another {name} has landed in {directory}"
                        )
                return
            temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.move(temp_path, f"{directory}/{name}")

        def write_files(batches):
            fs, base_dir = arrow_fs.FileSystem.from_uri(root_uri)
            for batch in batches:
                for day_name in batch["day_name"].unique().to_pylist():
                    fs.create_dir(f"{base_dir}/{day_name}")
                for day_name, file_name, content in zip(*batch.columns):
                    write_file(
                        fs, f"{base_dir}/{day_name}", file_name, content.as_buffer()
                    )
                yield batch.select(["file_name"])

        formatted_date = date_format("batch_date", "yyyyMMdd")
        files = uploads.select(
            concat(lit(self._prefix), formatted_date, lit(self._suffix)).alias(
                "day_name"
            ),
            _encode_file_name(col("file_name")).alias("file_name"),
            "content",
        )
        files.mapInArrow(write_files, "file_name string").write.format("noop").mode(
            "append"
        ).save()

    def open_days(self, batch_dates: Sequence[date]) -> None:
        """Create a directory per batch date so that it counts as landed even if no files arrive."""
        for name in self._day_names(batch_dates):
            self._files.make_folder(f"{self._root}/{name}")

    def _day_names(self, batch_dates: Sequence[date] | None) -> list[str]:
        batch_dates = self.days() if batch_dates is None else batch_dates
        return [
            f"{self._prefix}{format_batch_date(day)}{self._suffix}"
            for day in batch_dates
        ]

    def _identify(self, path: Column) -> list[Column]:
        parts = split(path, "/")
        day_name = element_at(parts, -2 if self._folder_per_day else -1)
        date_str = substring(day_name, len(self._prefix) + 1, 8)
        return [
            _decode_file_name(element_at(parts, -1)).alias("file_name"),
            to_date(date_str, "yyyyMMdd").alias("batch_date"),
        ]

    def _arrow_root(self) -> str:
        """Return the root as a URI for PyArrow's file systems, used by tasks instead of Hadoop."""
        return re.sub(
            r"^s3[an]:", "s3:", quote(self._files.qualify(self._root), safe="/:@")
        )


def _encode_file_name(name: Column) -> Column:
    escaped = replace(url_encode(name), lit("*"), lit("%2A"))
    encoded = concat(lit(_ENCODED_PREFIX), escaped, lit(_ENCODED_SUFFIX))
    return when(name.rlike(_SAFE_FILE_NAME_PATTERN), name).otherwise(encoded)


def _decode_file_name(name: Column) -> Column:
    affix_length = len(_ENCODED_PREFIX) + len(_ENCODED_SUFFIX)
    is_encoded = name.startswith(_ENCODED_PREFIX) & name.endswith(_ENCODED_SUFFIX)
    escaped = substring(name, len(_ENCODED_PREFIX) + 1, length(name) - affix_length)
    return coalesce(when(is_encoded, try_url_decode(escaped)), name)
