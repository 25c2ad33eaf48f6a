"""Counts, percentages, rankings and gap filling.

Counting scales to any number of trips, because partial aggregation reduces a hot key to one row
per task. Percentages, running totals and gap filling process each group in a single task, so use
them on aggregated counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.numbers import percent
from cabstand.schema import SERVICES


def trip_count() -> Column:
    return F.count("*").alias("trip_count")


def count_by(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``trip_count`` per group. Null keys are included and empty groups are omitted."""
    return trips.groupBy(*keys).agg(trip_count())


def service_counts() -> list[Column]:
    """Return one count aggregate per service: ``count_yellow`` and ``count_green``."""
    color = F.col("service_color")
    return [
        F.count_if(color == service).alias(f"count_{service}") for service in SERVICES
    ]


def sum_where(condition: Column) -> Column:
    """Sum ``trip_count`` over rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col("trip_count")).otherwise(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in columns]


def partition_total(column: str, *keys: Column | str) -> Column:
    """Sum ``column`` over a window partitioned by ``keys``."""
    return F.sum(column).over(Window.partitionBy(*keys))


def running_total(
    column: str, keys: Sequence[Column | str], *order: Column | str
) -> Column:
    """Return the cumulative sum of ``column`` through the current row, partitioned by ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def percent_of_partition(*keys: str) -> Column:
    """Return ``trip_count`` as a percentage of its total over a window partitioned by ``keys``."""
    return percent(F.col("trip_count"), partition_total("trip_count", *keys))


def order_by_count_desc(*tie_breakers: str, count: str = "trip_count") -> list[Column]:
    """Return a sort order of ``count`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [F.desc(count), *(F.asc_nulls_last(name) for name in tie_breakers)]


def top_k(
    counts: DataFrame, k: int, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, per group or overall, with a 1-based ``rank``."""
    if not within:
        counts = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= k)


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], time_col: str, calendar: Column
) -> DataFrame:
    """Return each group's ``trip_count`` for every value in the ``calendar`` array, 0 if missing.

    Each group's counts are collected into one map, bounded by the size of the calendar. A row with
    a null ``time_col`` only ensures that its group appears in the output.
    """
    entry = F.when(F.col(time_col).isNotNull(), F.struct(time_col, "trip_count"))
    series = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_known")
    )
    filled_count = F.coalesce(F.try_element_at("_known", F.col(time_col)), F.lit(0))
    return series.withColumn(time_col, F.explode(calendar)).select(
        *keys, time_col, filled_count.alias("trip_count")
    )
