"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import stage


def sample_per_group(
    df: DataFrame, key: str, sample_size: int, columns: Sequence[str], seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null key, with ``columns`` and ``group_size``.

    Each row gets an exponentially distributed score, and the lowest scores are selected. Scores
    derive from the seed, the row's values and its index among its duplicates, so the sample does
    not depend on file layout, tasks or retries. Scores for duplicates are generated in ascending
    order, so only the first few need computing. Only about ``2 * sample_size + 100`` candidates
    per group are sorted; the probability that this leaves too few is below 1e-40.
    """
    hashed = df.select(*dict.fromkeys([*columns, key])).withColumn(
        "content", xxhash64(lit(seed), *columns, *map(isnull, columns))
    )
    duplicate_counts = stage(
        hashed.groupBy(key, "content").agg(count("*").alias("copies"))
    )
    group_sizes = stage(
        duplicate_counts.groupBy(key).agg(F.sum("copies").alias("group_size"))
    )

    def score_increment(copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("content", copy_index.cast("long")), 12) + 0.5
        ) / 2**52
        return -log(uniform) / (col("copies") - copy_index + 1)

    def is_candidate(score: Column) -> Column:
        return -expm1(-score) * col("group_size") <= 2 * sample_size + 100

    duplicate_window = Window.partitionBy(key, "content").orderBy("copy")
    sampled_hashes = stage(
        lookup_join(duplicate_counts, group_sizes, key)
        .filter(is_candidate(score_increment(lit(1))))
        .withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
        )
        .withColumn("lot", F.sum(score_increment(col("copy"))).over(duplicate_window))
        .filter(is_candidate(col("lot")))
        .withColumn(
            "draw", row_number().over(Window.partitionBy(key).orderBy("lot", "content"))
        )
        .filter(col("draw") <= sample_size)
        .select(key, "content", "group_size")
    )
    sampled_rows = lookup_join(
        hashed, sampled_hashes, [key, "content"], "left_semi"
    ).distinct()
    return lookup_join(sampled_rows, sampled_hashes, [key, "content"]).select(
        *hashed.columns[:-1], "group_size"
    )
