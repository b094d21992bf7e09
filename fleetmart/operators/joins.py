"""Equi-joins that stay parallel when join keys are skewed."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from fleetmart import sizes
from fleetmart.sources.scratch import stage

LOOKUP_BROADCAST_BYTES = 16 * 1024 * 1024

_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 32
_SALT_COLUMN = "_salt"
_UNSALTABLE_TYPES = re.compile("double|map<|variant")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a lookup table expected to be small, such as locations, cars or the calendar.

    The table is broadcast only if its estimated size is within the limit and the session allows
    broadcasts. Otherwise this falls back to ``skew_join``.
    """
    broadcast_enabled = sizes.auto_broadcast_threshold(lookup_df.sparkSession) >= 0
    if broadcast_enabled and sizes.estimated_bytes(lookup_df) <= LOOKUP_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), _as_list(on), how)
    return skew_join(df, lookup_df, on, how)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``left`` with a possibly large ``right``, salting hot keys.

    Below the session's broadcast threshold Spark broadcasts ``right``, so skew is harmless. Above
    it, each hot key is salted in proportion to its row count, and the matching rows of ``right``
    are replicated for every salt. ``how`` must be an inner or left join type. The salt hashes
    whole rows, so prune unused columns from ``left`` first.

    Hot key detection scans the key columns. If ``left`` is expensive to compute, pass its source
    scan as ``keys_like``. ``condition`` is an optional additional join predicate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    keys = _as_list(on)
    if sizes.is_auto_broadcast(right):
        return _join(left, right, keys, how, condition)
    hot_keys = _sample_hot_keys(left if keys_like is None else keys_like, keys)
    if not hot_keys:
        return _join(left, right, keys, how, condition)

    salts_per_row = (
        _SALTS_PER_PARTITION
        * sizes.shuffle_partitions(left.sparkSession)
        / sum(hot_keys.values())
    )
    map_entries = ", ".join(
        f"{key}L, {math.ceil(count * salts_per_row)}" for key, count in hot_keys.items()
    )
    hash_sql = _key_hash_sql(left, keys)
    num_salts = expr(
        f"if({_in_hot_keys_sql(hash_sql, hot_keys)}, map({map_entries})[{hash_sql}], 1)"
    )
    # The salt must be deterministic on recomputation, ruling out random numbers and sums of doubles.
    # The partition id is stable across retries and spreads out exact duplicate rows.
    hash_cols = [
        name
        for name, data_type in left.dtypes
        if not _UNSALTABLE_TYPES.search(data_type)
    ]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = left.withColumn(_SALT_COLUMN, salt), right.withColumn(
        _SALT_COLUMN, all_salts
    )
    return _join(*salted, [*keys, _SALT_COLUMN], how, condition).drop(_SALT_COLUMN)


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a duplicated non-null key. Only keys are shuffled to detect them."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").drop("count")
    return lookup_join(df, stage(duplicate_keys), keys, "left_semi")


def prefilter(df: DataFrame, batch_df: DataFrame, on: str) -> DataFrame:
    """Filter ``df`` to the keys in ``batch_df`` if they can be broadcast, else return it as is.

    A left join cannot broadcast its left side, so without this filter, joining a small batch to a
    large table would shuffle the entire table.
    """
    batch_keys = batch_df.select(on)
    return (
        df.join(batch_keys, on, "left_semi")
        if sizes.is_auto_broadcast(batch_keys)
        else df
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none."""
    hot_keys = _sample_hot_keys(df, keys)
    return (
        expr(_in_hot_keys_sql(_key_hash_sql(df, keys), hot_keys)) if hot_keys else None
    )


def with_known_size(df: DataFrame) -> DataFrame:
    """Stage ``df`` if its source reports no size, so that joins have a size estimate."""
    return df if sizes.has_known_size(df) else stage(df)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    key_aliases = {key: f"_partner_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its sampled row count, most frequent first.

    Sampling affects only partitioning, never results. Capping at 1,000 keys is safe because any
    key outside the top 1,000 accounts for less than 0.1% of the rows.
    """
    threshold = sizes.hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return dict(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(expr(_key_hash_sql(df, keys)))
        .count()
        .filter(f"count >= {threshold * fraction}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, cast to their types in ``df`` so both join sides agree."""
    types = dict(df.dtypes)
    return f"xxhash64({', '.join(f'CAST({key} AS {types[key]})' for key in keys)})"


def _in_hot_keys_sql(hash_sql: str, hot_keys: Iterable[int]) -> str:
    return f"{hash_sql} IN ({', '.join(f'{key}L' for key in hot_keys)})"


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
