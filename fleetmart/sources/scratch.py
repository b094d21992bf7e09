"""Scratch space for intermediate results, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.files import NO_SUCCESS_MARKER, Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in shared scratch storage and read it back.

    The staged copy survives executor loss and truncates the lineage. Parquet also enables column
    pruning downstream and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "stage")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames created in the block may read from it, so write or collect them before exiting.
    """
    with Files(spark).temporary_folder(_application_folder(spark)) as scratch_dir:
        token = _scope_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark)}/fleetmart-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmart-"))
    return sc.getCheckpointDir()
