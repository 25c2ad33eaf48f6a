"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.frames import union_all
from cabstand.operators.materialize import checkpoint


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``matched_time`` and ``matched_value`` to each left row, or nulls if there is no match.

    The match is the right row with the same ``keys`` and the latest ``time_col`` at or before the left
    row's, with no lookback limit. Ties are broken by the lowest ``value_col``. Nulls never match.

    To avoid a range join, both sides are aggregated to one row per key and timestamp. The window is
    partitioned by key and month to spread skewed keys across tasks. A row with no match in its own
    month falls back to the latest right row from earlier months.
    """
    left_rows = left.select(*keys, time_col, F.lit(True).alias("_asked")).dropna()
    right_rows = right.select(
        *keys, time_col, value_col, F.lit(False).alias("_asked")
    ).dropna()
    timeline = (
        union_all([left_rows, right_rows])
        .groupBy(*keys, time_col)
        .agg(F.min(value_col).alias(value_col), F.max("_asked").alias("_asked"))
        .withColumn("_month", F.trunc(F.to_date(time_col), "month"))
    )
    candidate = F.when(
        F.col(value_col).isNotNull(),
        F.struct(
            F.col(time_col).alias("matched_time"),
            F.col(value_col).alias("matched_value"),
        ),
    )
    month_window = Window.partitionBy(*keys, "_month").orderBy(time_col)
    month_to_date = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = checkpoint(
        timeline.select(
            *keys,
            time_col,
            "_month",
            "_asked",
            F.last(candidate, ignorenulls=True).over(month_to_date).alias("_recent"),
            F.lead(time_col).over(month_window).isNull().alias("_closes_month"),
        ).filter("_asked OR _closes_month")
    )
    prior_months = (
        Window.partitionBy(*keys)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = forward_filled.filter("_closes_month").select(
        *keys,
        "_month",
        F.last("_recent", ignorenulls=True).over(prior_months).alias("_carried"),
    )
    left_timestamps = forward_filled.filter("_asked")
    same_month_matches = left_timestamps.filter("_recent IS NOT NULL").select(
        *keys, time_col, "_recent.*"
    )
    prior_month_matches = (
        left_timestamps.filter("_recent IS NULL")
        .join(carried_forward, [*keys, "_month"])
        .select(*keys, time_col, "_carried.*")
    )
    return left.join(
        same_month_matches.unionByName(prior_month_matches), [*keys, time_col], "left"
    )
