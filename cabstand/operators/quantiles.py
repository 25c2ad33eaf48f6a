"""Exact order statistics per group.

Spark's ``percentile`` holds all of a group's values in one task's memory. These operators work on
a histogram instead: one row per group and distinct value, with its ``trip_count``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.counting import running_total, sum_columns, partition_total
from cabstand.operators.frames import join_null_safe
from cabstand.operators.ordering import RANGE_ID

# Maps a group's size to the 1-based target rank within the group.
RankFunction = Callable[[Column], Column]


def nearest_rank(numerator: int, denominator: int) -> RankFunction:
    """Return the rank function ``ceil(n * numerator / denominator)``, using integer arithmetic."""
    return lambda n: F.call_function(
        "div", n * numerator + (denominator - 1), F.lit(denominator)
    )


lower_median_rank = nearest_rank(1, 2)


def upper_middle(n: Column) -> Column:
    return lower_median_rank(n + 1)


def _quantile_aggregates(value: str, ranks: Mapping[str, RankFunction]) -> list[Column]:
    return [
        F.min(
            F.when(F.col("_reached") >= rank_fn(F.col("_total")), F.col(value))
        ).alias(name)
        for name, rank_fn in ranks.items()
    ]


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFunction],
    *also: Column
) -> DataFrame:
    """Return ``trip_count``, the value at each of ``ranks`` and the ``also`` aggregates per group.

    Each group's histogram is sorted in a single task, so use this for values of bounded cardinality,
    such as whole seconds under ten hours. Otherwise use :func:`ranged_order_statistics`.
    """
    window_cols = {
        "_reached": running_total("trip_count", keys, value),
        "_total": partition_total("trip_count", *keys),
    }
    grouped = histogram.withColumns(window_cols).groupBy(*keys)
    return grouped.agg(
        *sum_columns("trip_count"), *_quantile_aggregates(value, ranks), *also
    )


def ranged_order_statistics(
    ranged: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return ``trip_count`` and the value at each of ``ranks`` per group, for groups of any size.

    ``ranged`` is the output of ``partition_by_range(histogram, [*keys, value])``. A group's counts
    per range partition identify the slices that contain the target ranks. Only those are searched.
    """
    slice_keys = [*keys, RANGE_ID]
    slices = ranged.groupBy(*slice_keys).agg(F.sum("trip_count").alias("_size"))
    slices = slices.withColumns(
        {
            "_before": running_total("_size", keys, RANGE_ID) - F.col("_size"),
            "_total": partition_total("_size", *keys),
        }
    )
    local_ranks = [
        rank_fn(F.col("_total")) - F.col("_before") for rank_fn in ranks.values()
    ]
    target_slices = slices.filter(
        reduce(or_, (rank.between(1, F.col("_size")) for rank in local_ranks))
    )
    return (
        join_null_safe(ranged, target_slices, slice_keys)
        .withColumn(
            "_reached",
            F.col("_before") + running_total("trip_count", slice_keys, value),
        )
        .groupBy(*keys)
        .agg(F.max("_total").alias("trip_count"), *_quantile_aggregates(value, ranks))
    )
