"""Data quality checks on raw files, for issues that a fixed-schema read would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode_outer,
    flatten,
    from_json,
    inline,
    length,
    lit,
    map_entries,
    regexp_replace,
    replace,
    sha2,
    struct,
    substr,
    substring,
    transform,
    when,
)

from fleetmart.operators.joins import skew_join
from fleetmart.schemas import CUSTOMER_FIELDS
from fleetmart.sources import customer_csv
from fleetmart.sources.rental_json import STRICT_JSON_OPTIONS, with_records
from fleetmart.sources.scratch import stage

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_STRING_MAP_TYPE = "map<string, string>"


def resent_files(rental_files: DataFrame, customer_files: DataFrame) -> DataFrame:
    """Find files with duplicate content within a feed, each paired with the first occurrence.

    A resent rental file duplicates its facts. Files are compared by SHA-256 digest to avoid
    shuffling their content. ``characters`` distinguishes a real resend from two empty files.
    """

    def hash_files(files: DataFrame, feed: str) -> DataFrame:
        return files.select(
            lit(feed).alias("feed"),
            sha2("content", 256).alias("digest"),
            struct("batch_date", "file_name").alias("file"),
            length("content").alias("characters"),
        )

    digests = stage(
        hash_files(rental_files, "rental").union(hash_files(customer_files, "customer"))
    )
    originals = (
        digests.groupBy("feed", "digest")
        .agg(F.min("file").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        skew_join(digests, originals, ["feed", "digest"])
        .filter("file != original")
        .selectExpr(
            "feed",
            "file.file_name",
            "file.batch_date",
            "original.file_name AS first_file_name",
            "original.batch_date AS first_batch_date",
            "characters",
        )
    )


def profile_csv_structure(files: DataFrame) -> DataFrame:
    """Count customer records by batch date and field count, with header rows counted separately.

    The reader silently pads short records, truncates long ones and treats headers as data.
    """
    is_header = replace("record", lit('"')) == ",".join(CUSTOMER_FIELDS)
    num_fields = customer_csv.field_count(col("record"))
    return (
        customer_csv.split_records(files)
        .groupBy("batch_date", num_fields.alias("fields"), is_header.alias("is_header"))
        .agg(count("*").alias("records"), count_distinct("file_name").alias("files"))
    )


def profile_json_structure(files: DataFrame) -> DataFrame:
    """Profile key paths (two levels deep) and JSON types in valid rental files, by batch date.

    Parsed as strings, "1" and 1 are indistinguishable. Every JSON string, including keys, is
    therefore prefixed with a marker so that a value's first character identifies its type.
    """
    marked_content = regexp_replace("content", _JSON_STRING, f'"{_STRING_MARKER}$1"')
    records = with_records(
        files.withColumn("content", marked_content), _STRING_MAP_TYPE
    ).select("batch_date", "file_name", explode_outer("records").alias("record"))

    def describe_field(entry: Column, *parents: Column) -> Column:
        keys = [substr(node["key"], lit(2)) for node in (*parents, entry)]
        return struct(
            concat_ws(".", *keys).alias("path"),
            _json_type(entry["value"]).alias("json_type"),
        )

    def describe_with_children(entry: Column) -> Column:
        children = map_entries(
            from_json(entry["value"], _STRING_MAP_TYPE, STRICT_JSON_OPTIONS)
        )
        nested = transform(children, lambda child: describe_field(child, entry))
        parent = array(describe_field(entry))
        return when(entry["value"].startswith("{"), concat(nested, parent)).otherwise(
            parent
        )

    field_types = flatten(transform(map_entries("record"), describe_with_children))
    return (
        records.groupBy("batch_date", "file_name", field_types.alias("shapes"))
        .count()
        .select("batch_date", "file_name", "count", inline(array_distinct("shapes")))
        .groupBy("batch_date", "path", "json_type")
        .agg(
            F.sum("count").alias("records"), count_distinct("file_name").alias("files")
        )
    )


def _json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
