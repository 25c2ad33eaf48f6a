"""Column names and types for yellow and green taxi trip data."""

YELLOW = "yellow"
GREEN = "green"
SERVICES = (YELLOW, GREEN)

# A source file's service is inferred from its pickup and dropoff datetime column names.
DATETIME_COLUMNS = {
    YELLOW: ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    GREEN: ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

# All remaining source columns, followed by the subset specific to one service.
COLUMN_TYPES = {
    "vendorid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    "airport_fee": "double",
    "ehail_fee": "double",
    "trip_type": "int",
    "taxi_type": "string",
    "note": "string",
    "source_file": "string",
    "file_month": "date",
}
SERVICE_SPECIFIC_COLUMNS = {
    "airport_fee": YELLOW,
    "ehail_fee": GREEN,
    "trip_type": GREEN,
}

# Cleaned trip columns for both services, in canonical order.
_LEADING_COLUMNS = ("service_color", "vendorid", "pickup_ts", "dropoff_ts")
TRIP_COLUMNS = (
    *_LEADING_COLUMNS,
    *(name for name in COLUMN_TYPES if name not in _LEADING_COLUMNS),
)

MEASURES = ("trip_distance", "fare_amount")
LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}
ROUTE_KEY = tuple(LOCATION_COLUMNS.values())

# Used by the analyses but optional in source files. Missing columns are filled with null.
OPTIONAL_COLUMNS = ("passenger_count", *ROUTE_KEY)

# The source data has no primary key. Rows that match on these columns are treated as duplicates.
TRIP_KEY = ("service_color", "pickup_ts", "dropoff_ts", *ROUTE_KEY, *MEASURES)


def to_ddl(column_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def raw_column_types(service: str) -> dict[str, str]:
    """Return a service's declared raw column types. Datetimes are unvalidated strings."""
    excluded = {
        name for name, owner in SERVICE_SPECIFIC_COLUMNS.items() if owner != service
    }
    columns = {
        name: data_type
        for name, data_type in COLUMN_TYPES.items()
        if name not in excluded
    }
    return dict.fromkeys(DATETIME_COLUMNS[service], "string") | columns
