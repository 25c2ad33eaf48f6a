"""Parse raw CSV lines into typed trips, resolving columns from each file's own header.

The input has ``file_path``, ``line_no`` and ``line_text``. Headers are joined onto the lines rather
than grouping lines by file, so a large file is parsed with the same parallelism it is read with.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions.csv_text import column_name, split_fields, unquote
from cabstand.functions.numbers import parse_decimal, parse_integer
from cabstand.functions.times import parse_wall_clock
from cabstand.operators.cleaning import DATETIME_NAMES, failed_checks
from cabstand.operators.frames import alias_columns, explode_records, with_columns_once
from cabstand.operators.materialize import broadcast_if_small, checkpoint, join_hint
from cabstand.schema import COLUMN_TYPES, DATETIME_COLUMNS, MEASURES, OPTIONAL_COLUMNS

# Values of the ``verdict`` column. A line that fails a cleaning check gets that check's name.
HEADER = "header"
EMPTY = "empty"
BROKEN_QUOTING = "broken_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
UNKNOWN_LAYOUT = "unknown_layout"
ACCEPTED = "accepted"


def _parse_headers(headers: DataFrame) -> DataFrame:
    names = F.transform(split_fields(F.col("header_text")), column_name)
    service_matches = [
        F.when(
            F.array_contains("names", pickup) & F.array_contains("names", dropoff),
            service,
        )
        for service, (pickup, dropoff) in DATETIME_COLUMNS.items()
    ]
    return headers.withColumn("names", names).withColumns(
        {
            "field_count": F.array_size("names"),
            "service_color": F.coalesce(*service_matches),
        }
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_no``, ``header_text`` and lowercase ``names``.

    ``field_count`` is the number of column names. ``service_color`` is detected from the datetime
    column names, or null if no service matches.
    """
    first_lines = checkpoint(
        lines.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    )
    # A literal bound is pushed down to the scan, which then reads only each file's first pages.
    max_header_no = first_lines.agg(F.max("line_no")).first()[0]
    return _parse_headers(
        lines.filter(F.col("line_no") <= max_header_no)
        .join(
            first_lines.hint(join_hint(first_lines)),
            ["file_path", "line_no"],
            "left_semi",
        )
        .selectExpr("file_path", "line_no AS header_no", "line_text AS header_text")
    )


def _column_positions() -> dict[str, Column]:
    """Return each needed column's first 0-based header position; negative or null if missing."""
    positions = {
        name: F.array_position("names", name) for name in (*OPTIONAL_COLUMNS, *MEASURES)
    }
    for i, name in enumerate(DATETIME_NAMES):
        positions[name] = F.coalesce(
            *(
                F.when(
                    F.col("service_color") == service,
                    F.array_position("names", datetime_cols[i]),
                )
                for service, datetime_cols in DATETIME_COLUMNS.items()
            )
        )
    return {name: (position - 1).cast("int") for name, position in positions.items()}


def with_layout(headers: DataFrame) -> DataFrame:
    """Parse ``header_text`` as in :func:`file_headers` and add column positions as ``places``."""
    return _parse_headers(headers).withColumn(
        "places", F.struct(*alias_columns(_column_positions()))
    )


def parse_number(name: str, text: Column) -> Column:
    """Parse ``text`` as numeric trip column ``name``; null unless it is a decimal fitting the type."""
    return (
        parse_decimal(text)
        if name in MEASURES
        else parse_integer(text, COLUMN_TYPES[name])
    )


def with_trip_values(records: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
    """Add the typed columns that the analyses need, parsed from ``fields`` at ``positions``."""
    raw_values = {
        name: unquote(F.get("fields", position)) for name, position in positions.items()
    }
    numbers = {
        name: parse_number(name, F.col(name)) for name in (*OPTIONAL_COLUMNS, *MEASURES)
    }
    timestamps = {
        ts_col: parse_wall_clock(F.col(text_col))
        for text_col, ts_col in DATETIME_NAMES.items()
    }
    return records.withColumns(raw_values).select(
        *records.columns, explode_records(numbers | timestamps)
    )


def _classify_line() -> Column:
    status = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("fields").isNull(), BROKEN_QUOTING)
        .when(
            ~F.array_size("fields").eqNullSafe(F.col("field_count")), WRONG_FIELD_COUNT
        )
        .when(F.col("service_color").isNull(), UNKNOWN_LAYOUT)
    )
    for check_name, failed in failed_checks().items():
        status = status.when(failed, check_name)
    return status.otherwise(ACCEPTED)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array of raw values, null if its quoting is malformed."""
    return with_columns_once(lines, {"fields": split_fields(F.col("line_text"))})


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Return all lines with typed values, a ``verdict`` and the file's service and ``header_no``."""
    layouts = with_layout(file_headers(lines)).drop("header_text", "names")
    positions = {
        name: F.col(f"places.{name}")
        for name in layouts.schema["places"].dataType.names
    }
    tokenized = with_fields(lines.join(broadcast_if_small(layouts), "file_path"))
    classified = with_trip_values(tokenized, positions).withColumn(
        "verdict", _classify_line()
    )
    return classified.drop("field_count", "places", "fields")
