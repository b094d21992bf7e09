"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    split,
    struct,
    transform,
    xxhash64,
)

from fleetmart.llm.frames import nest_columns, unnest_columns
from fleetmart.llm.web import trim_spaces
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import stage

# Spark searches arrays and maps linearly, so each site's boilerplate hashes are split into buckets.
_NUM_HASH_BUCKETS = 256


def remove_site_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = 0.05,
    min_pages: int = 3,
    text: str = "text",
) -> DataFrame:
    """Remove per-host boilerplate from each text and add ``n_lines`` and ``n_removed``.

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at
    least ``min_pages``, which protects small hosts. Lines are split on ``\\n`` and compared by a
    64-bit hash of their trimmed content. Blank lines and line order are always preserved.

    All rows and other columns are preserved. Rows with the same host and text count as one page,
    so repeated fetches do not turn a page into boilerplate. A null text stays null, has no lines
    and is excluded from page counts. No lines are removed from rows with a null host.

    Counting shuffles only hashes and never groups a host's pages into a single task. Only the
    boilerplate is collected per host, which is bounded by the host's average lines per page
    divided by ``max_ratio``.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie in (0, 1]")
    nested = nest_columns(
        pages, host=host.cast("string"), text=pages[text].cast("string")
    )
    boilerplate = stage(
        _find_boilerplate_hashes(
            nested.select("host", "text").dropna(), max_ratio, min_pages
        )
    )

    def should_keep(line: Column) -> Column:
        line_hash = _line_hash(line)
        return ~coalesce(
            array_contains(col("shelves")[line_hash % _NUM_HASH_BUCKETS], line_hash),
            lit(False),
        )

    def count_lines(column: str) -> Column:
        return coalesce(array_size(column), lit(0)).cast("long")

    with_lines = (
        lookup_join(nested.drop("text"), boilerplate, "host", "left")
        .withColumn("lines", split(col("row")[text].cast("string"), "\n"))
        .withColumn("kept", F.filter("lines", should_keep))
    )
    counts = {
        "n_lines": count_lines("lines"),
        "n_removed": count_lines("lines") - count_lines("kept"),
    }
    return unnest_columns(with_lines, **{text: array_join("kept", "\n")}, **counts)


def _line_hash(line: Column) -> Column:
    return xxhash64(trim_spaces(line))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a map of bucket to line hashes (``shelves``) for each host that has boilerplate."""
    line_hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    distinct_pages = stage(
        pages.select(
            "host",
            xxhash64("text").alias("page"),
            array_remove(line_hashes, _line_hash(lit(""))).alias("lines"),
        )
        .dropDuplicates(["host", "page"])
        .drop("page")
    )
    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("total"))
    repeated_lines = (
        distinct_pages.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup_join(
            stage(repeated_lines),
            stage(page_counts.filter(col("total") >= min_pages)),
            "host",
        )
        .filter(col("pages") / col("total") > max_ratio)
        .groupBy("host", (col("line") % _NUM_HASH_BUCKETS).alias("shelf"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("shelf", "lines"))).alias("shelves"))
    )
