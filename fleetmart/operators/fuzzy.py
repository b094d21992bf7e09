"""Fuzzy string joins by edit distance that avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substring,
)

from fleetmart.operators.joins import lookup_join


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, adding ``distance``.

    The result may contain duplicate pairs. Candidates are generated as in Pass-Join (Li, Deng,
    Wang and Feng, 2011): when the right string is split into ``max_distance + 1`` segments, at
    least one is unedited and has a bounded shift. An equi-join on segments thus misses no match.
    """
    num_segments = max_distance + 1
    # Segment p has at most p edits before it and the remaining edits after it.
    alignments_sql = ", ".join(
        f"({length_diff}, {segment}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    )

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = floor(col("length") * col("piece") / num_segments)
        end = floor(col("length") * (col("piece") + 1) / num_segments)
        return substring(text_col, start + shift + 1, end - start)

    indexed = right.select(
        "*",
        length(right_col).alias("length"),
        explode(lit(list(range(num_segments)))).alias("piece"),
    ).withColumn("part", extract_segment(right_col, lit(0)))
    probes = (
        left.select(
            "*",
            inline(expr(f"array({alignments_sql})")).alias("growth", "piece", "shift"),
        )
        .withColumn("length", length(left_col) - col("growth"))
        .withColumn("part", extract_segment(left_col, col("shift")))
    )
    distance = levenshtein(left_col, right_col, max_distance)
    return (
        lookup_join(probes, indexed, ["length", "piece", "part"])
        .select(*left.columns, *right.columns, distance.alias("distance"))
        .filter(col("distance") >= 0)
    )
