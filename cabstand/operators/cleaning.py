"""Normalize and clean raw trip data.

A trip is clean when both datetimes are valid wall-clock times in ``yyyy-MM-dd HH:mm:ss`` format and
its distance and fare are finite and non-negative. Nothing else is validated: duplicates,
out-of-range years and dropoffs before pickups are kept, and :mod:`cabstand.analyses.quality`
reports on them.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.numbers import is_non_negative, to_integer
from cabstand.functions.times import parse_wall_clock
from cabstand.operators.frames import quote_identifier, union_all, with_columns_once
from cabstand.periods import Period
from cabstand.schema import COLUMN_TYPES, DATETIME_COLUMNS, MEASURES, OPTIONAL_COLUMNS

# Maps each unparsed datetime column to its parsed timestamp column.
DATETIME_NAMES = {"pickup_text": "pickup_ts", "dropoff_text": "dropoff_ts"}


def detect_service(raw: DataFrame) -> str:
    """Detect the service from its datetime columns, since ``taxi_type`` values are unreliable."""
    column_names = {name.lower() for name in raw.columns}
    for service, datetime_cols in DATETIME_COLUMNS.items():
        if column_names.issuperset((*datetime_cols, *MEASURES)):
            return service
    raise ValueError(f"unknown trip layout with columns {raw.columns}")


def _cast(value: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        return to_integer(value, data_type)
    return value.try_cast(data_type)


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast known trip columns to their declared types. Values that cannot be cast become null."""
    casts = {}
    for name, data_type in df.dtypes:
        if name in DATETIME_NAMES and data_type != "string":
            casts[name] = F.substring_index(F.col(name).cast("string"), ".", 1)
        elif COLUMN_TYPES.get(name, data_type) != data_type:
            casts[name] = _cast(F.col(name), COLUMN_TYPES[name])
    return df.withColumns(casts) if casts else df


def _normalize_one(raw: DataFrame) -> DataFrame:
    service = detect_service(raw)
    renames = dict(zip(DATETIME_COLUMNS[service], DATETIME_NAMES))
    renamed = raw.toDF(
        *(renames.get(name.lower(), name.lower()) for name in raw.columns)
    )
    missing_cols = [name for name in OPTIONAL_COLUMNS if name not in renamed.columns]
    null_cols = [
        F.lit(None).cast(COLUMN_TYPES[name]).alias(name) for name in missing_cols
    ]
    return cast_columns(renamed).select(
        F.lit(service).alias("service_color"), "*", *null_cols
    )


def normalize_trips(*raw: DataFrame) -> DataFrame:
    """Union raw trips from either service into a common schema, without dropping rows.

    Column names are lowercased, ``service_color`` comes first, and the unvalidated datetimes are
    renamed to ``pickup_text`` and ``dropoff_text``. Unknown columns pass through.
    """
    return union_all(map(_normalize_one, raw))


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` to normalized rows, null where parsing fails."""
    timestamps = {
        ts_col: parse_wall_clock(F.col(text_col))
        for text_col, ts_col in DATETIME_NAMES.items()
    }
    return with_columns_once(df, timestamps)


def keep_valid_timestamps(df: DataFrame) -> DataFrame:
    """Parse the datetimes into ``pickup_ts`` and ``dropoff_ts``, keeping rows where both parse."""
    return (
        with_timestamps(df)
        .filter("pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL")
        .selectExpr(
            *(quote_identifier(DATETIME_NAMES.get(name, name)) for name in df.columns)
        )
    )


def keep_non_negative(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows where all ``columns`` are finite and non-negative."""
    return df.filter(reduce(and_, (is_non_negative(F.col(name)) for name in columns)))


def pickup_text_in_period(period: Period) -> Column:
    """Return a predicate for ``pickup_text`` falling in ``period``. Assumes the text is valid."""
    return F.col("pickup_text").between(
        f"{period.first} 00:00:00", f"{period.last} 23:59:59"
    )


def clean(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Filter normalized rows to clean trips, optionally only those picked up in ``period``.

    Valid datetime strings sort chronologically, so the period filter is applied to the unparsed
    text. This allows predicate pushdown and avoids parsing rows outside the period.
    """
    if period:
        df = df.filter(pickup_text_in_period(period))
    return keep_valid_timestamps(keep_non_negative(df))


def failed_checks() -> dict[str, Column]:
    """Return a non-null failure flag for each check, for rows from :func:`with_timestamps`."""
    return {
        "bad_pickup": F.col("pickup_ts").isNull(),
        "bad_dropoff": F.col("dropoff_ts").isNull(),
        "bad_distance": ~is_non_negative(F.col("trip_distance")).eqNullSafe(True),
        "bad_fare": ~is_non_negative(F.col("fare_amount")).eqNullSafe(True),
    }


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the full normalized rows that :func:`clean` drops, with a failure flag per check."""
    flags = failed_checks()
    flagged = with_timestamps(df).withColumns(flags).drop(*DATETIME_NAMES.values())
    return flagged.filter(reduce(or_, map(F.col, flags)))


def filter_by_period(trips: DataFrame, period: Period) -> DataFrame:
    """Keep the clean trips picked up in ``period``."""
    return trips.filter(period.covers(trip.pickup_date()))


def filter_by_service(df: DataFrame, service: str) -> DataFrame:
    return df.filter(F.col("service_color") == service)
