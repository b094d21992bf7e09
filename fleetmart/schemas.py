"""Column names and types for the star schema and its source feeds."""

from collections.abc import Mapping

LOCATION_DIM = {
    "location_key": "bigint",
    "location_id": "string",
    "location_name": "string",
}

CAR_DIM = {
    "car_key": "bigint",
    "car_id": "string",
    "make": "string",
    "model": "string",
    "year": "int",
}

DATE_DIM = {
    "date_key": "bigint",
    "date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "quarter": "int",
}

CUSTOMER_FIELDS = {
    "customer_id": "string",
    "name": "string",
    "email": "string",
    "phone": "string",
}

# A change to any of these fields creates a new SCD2 version of the customer.
TRACKED_FIELDS = ("name", "email", "phone")

# Sort order for a customer's versions, oldest first.
VERSION_ORDER = ("effective_date", "customer_key")

CUSTOMER_DIM = {
    "customer_key": "bigint",
    **CUSTOMER_FIELDS,
    "effective_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "is_current": "boolean",
}

RENTALS_FACT = {
    "rental_id": "string",
    "customer_key": "bigint",
    "car_key": "bigint",
    "pickup_location_key": "bigint",
    "dropoff_location_key": "bigint",
    "start_date_key": "bigint",
    "end_date_key": "bigint",
    "amount": "double",
    "quantity": "int",
    "rental_duration_days": "int",
    "total_rental_amount": "double",
    "average_daily_rental_amount": "double",
    "is_long_rental": "boolean",
}

STAR_TABLES = {
    "location_dim": LOCATION_DIM,
    "car_dim": CAR_DIM,
    "date_dim": DATE_DIM,
    "customer_dim": CUSTOMER_DIM,
    "rentals_fact": RENTALS_FACT,
}

# Audit table that records the batch dates loaded into named tables.
LOAD_LOG = "load_log"

# The eleven rental fields, all required by the fact load.
RENTAL_FIELDS = {
    "rental_id": "string",
    "customer_id": "string",
    "make": "string",
    "model": "string",
    "year": "int",
    "start_date": "string",
    "end_date": "string",
    "pickup_location": "string",
    "dropoff_location": "string",
    "amount": "double",
    "quantity": "int",
}

# Nested objects in a source rental record, mapped to their fields.
RENTAL_NESTED_FIELDS = {
    "car": ("make", "model", "year"),
    "rental_period": ("start_date", "end_date"),
    "rental_location": ("pickup_location", "dropoff_location"),
}

RENTAL_FEED = {
    "record_no": "bigint",
    "batch_date": "date",
    "rental_id": "string",
    "customer_id": "string",
    "car": "struct<make: string, model: string, year: int>",
    "rental_period": "struct<start_date: string, end_date: string>",
    "rental_location": "struct<pickup_location: string, dropoff_location: string>",
    "amount": "double",
    "quantity": "int",
}

CUSTOMER_FEED = {"record_no": "bigint", "batch_date": "date", **CUSTOMER_FIELDS}

UPLOADS = {"file_name": "string", "batch_date": "date", "content": "string"}

LOCATION_LIST = {
    "record_no": "bigint",
    "location_id": "string",
    "location_name": "string",
}

CAR_LIST = {
    "record_no": "bigint",
    "car_id": "string",
    "make": "string",
    "model": "string",
    "year": "int",
}

TABLES = {
    **STAR_TABLES,
    "rental_feed": RENTAL_FEED,
    "customer_feed": CUSTOMER_FEED,
    "rental_files": UPLOADS,
    "customer_files": UPLOADS,
    "location_list": LOCATION_LIST,
    "car_list": CAR_LIST,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
