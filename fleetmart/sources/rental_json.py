"""Reader for rental files, each containing a single JSON array of nested records."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from fleetmart.schemas import RENTAL_FIELDS, RENTAL_NESTED_FIELDS
from fleetmart.sources.landing import Landing

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Valid numeric formats, quoted or unquoted. Spark's casts alone would also accept "NaN" or "1d".
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
}

_PARENT_BY_FIELD = {
    field: parent for parent, fields in RENTAL_NESTED_FIELDS.items() for field in fields
}


def read_rentals_json(
    landing: Landing, batch_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read rental files for the given batch dates (default: all) via ``parse_rental_files``."""
    return parse_rental_files(
        landing.read(batch_dates).unionByName(landing.empty_files(batch_dates))
    )


def parse_rental_files(files: DataFrame) -> DataFrame:
    """Parse records into flat, typed rows. A bad file yields one ``corrupt`` row with ``content``.

    All values are read as strings and numbers are cast afterwards, so an invalid value becomes
    null without invalidating its record or file.

    Spark reports a scalar in place of an object the same way as a syntax error. To distinguish
    them, failed files are reparsed with nested objects as strings. Other files are parsed once.
    """
    top_level_types = dict.fromkeys(
        (_PARENT_BY_FIELD.get(field, field) for field in RENTAL_FIELDS), "string"
    )
    nested_types = {
        key: _struct_ddl(dict.fromkeys(fields, "string"))
        for key, fields in RENTAL_NESTED_FIELDS.items()
    }

    def parse_nested_objects(record: Column) -> Column:
        parsed = {
            key: from_json(record[key], schema, STRICT_JSON_OPTIONS)
            for key, schema in nested_types.items()
        }
        return struct(
            *[parsed.get(key, record[key]).alias(key) for key in top_level_types]
        )

    records = coalesce(
        _parse_records(_struct_ddl(top_level_types | nested_types)),
        transform(_parse_records(_struct_ddl(top_level_types)), parse_nested_objects),
    )
    return (
        _replace_content_with_records(files, records)
        .withColumn("record", explode(coalesce("records", array(lit(None)))))
        .selectExpr(
            "file_name",
            "batch_date",
            "record IS NULL AS corrupt",
            "record.*",
            "content",
        )
        .select(
            "file_name",
            "batch_date",
            "corrupt",
            *map(_cast_field, RENTAL_FIELDS),
            "content",
        )
    )


def with_records(files: DataFrame, record_type: str) -> DataFrame:
    """Parse ``content`` into ``records`` and clear it if it is one valid JSON array of objects."""
    return _replace_content_with_records(files, _parse_records(record_type))


def _replace_content_with_records(files: DataFrame, records: Column) -> DataFrame:
    parsed = files.withColumn("records", records)
    return parsed.withColumn("content", when(isnull("records"), col("content")))


def _parse_records(record_type: str) -> Column:
    """Parse ``content`` as exactly one JSON array of ``record_type``, or return null if invalid.

    Spark accepts a single object as an array and ignores anything after the closing bracket.
    To catch this, the content is wrapped in an envelope and followed by a random sentinel, which
    cannot be forged and is displaced if the content closes the envelope early. Spark also
    continues past some syntax errors, which only show up in the corrupt record column.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    prefix = f'{{"{sentinel}": ['
    suffix = f', [{{"rental_id": "{sentinel}"}}]]}}'
    envelope = from_json(
        concat(lit(prefix), "content", lit(suffix)),
        _struct_ddl({sentinel: f"array<array<{record_type}>>", "flawed": "string"}),
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flawed"},
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        records = get(parsed[sentinel], 0)
        trailer = get(parsed[sentinel], 1)
        is_valid = parsed["flawed"].isNull() & (
            get(trailer, 0)["rental_id"] == sentinel
        )
        return when(
            is_valid & forall(records, lambda record: record.isNotNull()), records
        )

    # Bind the envelope to a lambda argument so it is parsed once rather than on every reference.
    return transform(array(envelope), unwrap_if_valid)[0]


def _struct_ddl(types: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{field}: {data_type}" for field, data_type in types.items())
        + ">"
    )


def _cast_field(field: str) -> Column:
    raw_value = col(
        f"{_PARENT_BY_FIELD[field]}.{field}" if field in _PARENT_BY_FIELD else field
    )
    data_type = RENTAL_FIELDS[field]
    if data_type == "string":
        return raw_value.alias(field)
    number = raw_value.try_cast(data_type)
    is_valid = raw_value.rlike(_NUMBER_PATTERNS[data_type]) & (
        F.abs(number * 1.0) < float("inf")
    )
    return when(is_valid, number).alias(field)
