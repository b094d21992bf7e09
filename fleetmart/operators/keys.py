"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmart.concurrency import run_concurrently
from fleetmart.operators.ordering import number_rows


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys, starting after the maximum in ``existing`` or from 1.

    Keys follow ``order_by``, which must uniquely identify a row, so they do not depend on
    partitioning or arrival order.
    """
    numbered, max_key = run_concurrently(
        df.sparkSession,
        lambda: number_rows(df, order_by, key),
        lambda: None if existing is None else existing.agg(F.max(key)).first()[0],
    )
    return numbered.select((col(key) + (max_key or 0)).alias(key), *df.columns)
