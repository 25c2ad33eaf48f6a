"""Source file audits: late-arriving data, reissued files, malformed lines and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.csv_text import unquote
from cabstand.functions.numbers import DECIMAL_PATTERN
from cabstand.functions.times import parse_wall_clock
from cabstand.operators import csv_lines
from cabstand.operators.counting import count_by, sum_where, sum_columns, trip_count
from cabstand.operators.frames import union_tagged
from cabstand.operators.materialize import broadcast_if_small, checkpoint, join_hint

# One bit flag per CSV value type, so a bitwise OR gives the set of types found in a column.
_WHOLE, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def late_trips_by_file(trips: DataFrame) -> DataFrame:
    """Count each file's trips picked up before, in or after its month, with the maximum delay."""
    file_keys = ["service_color", "source_file", "file_month"]
    pickup_month = F.col("pickup_month")
    file_month = F.trunc("file_month", "month")
    days_late = F.when(
        pickup_month < file_month, F.datediff("file_month", "first_date")
    )
    return (
        trips.groupBy(*file_keys, trip.pickup_month())
        .agg(trip_count(), F.min(trip.pickup_date()).alias("first_date"))
        .groupBy(*file_keys)
        .agg(
            sum_where(pickup_month < file_month).alias("late_trips"),
            sum_where(pickup_month > file_month).alias("early_trips"),
            sum_where(pickup_month == file_month).alias("on_time_trips"),
            F.max(days_late).alias("max_days_late"),
            F.count("*").alias("months_touched"),
        )
    )


def get_latest_revisions(reissues: DataFrame) -> DataFrame:
    """Return the highest ``revision`` for each ``source_file``."""
    return reissues.groupBy("source_file").agg(F.max("revision").alias("revision"))


def reissued_files_diff(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count unchanged, removed and added raw records in the latest revision of each file.

    Records are compared on all columns of ``originals``, so a corrected trip counts as one removal
    and one addition. Only the rows of reissued files are shuffled.
    """
    revision_keys = ["source_file", "revision"]
    latest_revisions = broadcast_if_small(get_latest_revisions(reissues))
    sides = {
        "original_rows": originals.join(latest_revisions, "source_file"),
        "reissued_rows": reissues.join(latest_revisions, revision_keys),
    }
    unchanged_count = F.sum(F.least(*sides))
    return (
        union_tagged(sides, "side")
        .groupBy(*originals.columns, "revision")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
        .groupBy(*revision_keys)
        .agg(
            *sum_columns(*sides),
            unchanged_count.alias("unchanged_rows"),
            (F.sum("original_rows") - unchanged_count).alias("removed_rows"),
            (F.sum("reissued_rows") - unchanged_count).alias("added_rows"),
        )
    )


def csv_file_audit(lines: DataFrame) -> DataFrame:
    """Count each file's non-header lines as empty, malformed, accepted or rejected by cleaning."""
    file_keys = ["file_path", "service_color"]
    status = F.col("verdict")
    is_data = status != csv_lines.HEADER
    is_empty = status == csv_lines.EMPTY
    is_accepted = status == csv_lines.ACCEPTED
    is_malformed = status.isin(csv_lines.BROKEN_QUOTING, csv_lines.WRONG_FIELD_COUNT)
    return (
        count_by(csv_lines.parse_trip_lines(lines), *file_keys, "verdict")
        .groupBy(*file_keys)
        .agg(
            sum_where(is_data).alias("data_lines"),
            sum_where(is_empty).alias("empty_lines"),
            sum_where(is_malformed).alias("malformed_lines"),
            sum_where(is_accepted).alias("accepted_lines"),
            sum_where(is_data & ~(is_empty | is_malformed | is_accepted)).alias(
                "unclean_lines"
            ),
        )
    )


def _infer_value_type(text: Column) -> Column:
    return (
        F.when(parse_wall_clock(text).isNotNull(), _TIME)
        .when(~text.contains(".") & text.rlike(r"\A[+-]?\d{1,18}+\z"), _WHOLE)
        .when(
            text.rlike(DECIMAL_PATTERN) | text.isin("NaN", "Infinity", "-Infinity"),
            _DECIMAL,
        )
        .otherwise(_TEXT)
    )


def _resolve_column_type(type_mask: Column) -> Column:
    return (
        F.when(type_mask == _WHOLE, "bigint")
        .when(type_mask.isin(_DECIMAL, _WHOLE | _DECIMAL), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )


def csv_schema_inference(lines: DataFrame) -> DataFrame:
    """Infer each column's type and count the files that contain it, per top-level folder.

    Empty lines, malformed lines and repeated headers are skipped. If a header has duplicate
    column names, the first occurrence is used.
    """
    headers_with_id = csv_lines.file_headers(lines).withColumn(
        "file_no", F.monotonically_increasing_id()
    )
    headers = checkpoint(headers_with_id)
    file_metadata = headers.select("file_path", "file_no", "header_text", "field_count")
    line = F.col("line_text")
    enriched_lines = lines.join(
        file_metadata.hint(join_hint(file_metadata)), "file_path"
    )
    value_stats = (
        csv_lines.with_fields(
            enriched_lines.filter((line != "") & (line != F.col("header_text")))
        )
        .filter(F.array_size("fields") == F.col("field_count"))
        .select("file_no", F.posexplode("fields").alias("place", "field"))
        .filter(~F.col("field").isin("", '""'))
        .withColumn("value", unquote(F.col("field")))
        .groupBy("file_no", "place")
        .agg(
            F.count("*").alias("value_count"),
            F.bit_or(_infer_value_type(F.col("value"))).alias("kinds"),
        )
    )
    columns = headers.select(
        "*", F.posexplode("names").alias("place", "column_name")
    ).filter(F.array_position("names", F.col("column_name")) == F.col("place") + 1)
    return (
        columns.join(value_stats, ["file_no", "place"], "left")
        .groupBy(F.substring_index("file_path", "/", 1).alias("folder"), "column_name")
        .agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("value_count"), F.lit(0)).alias("value_count"),
            _resolve_column_type(F.bit_or("kinds")).alias("inferred_type"),
        )
    )
