"""Reader for customer files: headerless CSV with ID, name, email and phone columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

from fleetmart.schemas import CUSTOMER_FIELDS, to_ddl
from fleetmart.sources.landing import Landing

# Quotes are escaped by doubling them, so backslashes are treated literally.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n"}

# Quoting only begins at the start of a field, so a stray quote inside a name cannot consume
# subsequent lines. A record ends at the next LF or CRLF outside a quoted field.
_QUOTED_FIELD = r'(?<![^,\n])(?:"[^"]*+")++'
_RECORD = rf'(?:{_QUOTED_FIELD}|[^"\r\n]++|"|\r(?!\n))++'

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_customers_csv(
    landing: Landing, batch_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read customer files for the given batch dates (default: all) via ``parse_customer_files``."""
    return parse_customer_files(landing.read(batch_dates))


def parse_customer_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with file name, batch date and 1-based ``position``.

    Missing and empty fields become null, extra fields are ignored and whitespace is preserved.
    """
    fields = from_csv("record", to_ddl(CUSTOMER_FIELDS), _CSV_OPTIONS)
    parsed = split_records(files).withColumn("fields", fields)
    return parsed.select("file_name", "batch_date", "position", "fields.*")


def split_records(files: DataFrame) -> DataFrame:
    """Split files into raw ``record`` strings, with file name, batch date and ``position``.

    Avoids Spark's multiline reader, which infers the line separator from the first line break
    and so misreads CRLF files whose first break is an LF inside a quoted field.
    """
    content = regexp_replace("content", _BYTE_ORDER_MARK, "")
    records = posexplode(regexp_extract_all(content, lit(_RECORD), 0))
    numbered = files.select(
        "file_name", "batch_date", records.alias("position", "record")
    )
    return numbered.withColumn("position", col("position") + 1)


def field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    return regexp_count(regexp_replace(record, _QUOTED_FIELD, ""), lit(",")) + 1
