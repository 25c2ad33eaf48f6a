"""Build the data series for the report's figures from a published run, for any plotting tool.

Each point has ``series``, ``x`` and ``y``. Depending on the figure, it may also have a ``label``,
a ``service_color``, and the ``mean``, ``lower`` and ``upper`` reference line values at that ``x``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.analyses.durations import trim_outliers
from cabstand.functions.numbers import percent_label
from cabstand.functions.times import month_name
from cabstand.jobs import datasets
from cabstand.jobs.datasets import DATASETS, DatasetLayout
from cabstand.jobs.runs import ReportRun, union_in_stored_order
from cabstand.operators.frames import (
    alias_columns,
    create_local_df,
    explode_records,
    union_all,
    union_tagged,
)
from cabstand.operators.ordering import with_row_index
from cabstand.schema import SERVICES

SERIES = (*DATASETS, "task8/yellow_trimmed")
POINT_COLUMNS = ("series", "x", "y", "label", "service_color", "mean", "lower", "upper")


def _summary_points(layout: DatasetLayout) -> list[Column]:
    """Return the point columns for a summary. Bars without ``x`` use their position in the file."""
    first_col = F.col(layout.first_column)
    count = F.col("count")
    if layout is datasets.BUSIEST_MONTH:
        bars = [
            {
                "x": F.lit(index),
                "y": F.col(f"count_{service}"),
                "service_color": F.lit(service),
            }
            for index, service in enumerate(SERVICES)
        ]
        return [explode_records(*bars), month_name(first_col).alias("label")]
    if layout is datasets.PASSENGER_SHARES:
        share = F.when(first_col.isNotNull(), F.col("percent_pass_count"))
        return alias_columns(
            {"x": first_col, "y": share, "label": percent_label(share)}
        )
    if layout is datasets.ANOMALY_DAYS:
        reference_cols = {
            "mean": "mean_trips",
            "lower": "anom_lower",
            "upper": "anom_upper",
        }
        reference_lines = {alias: F.col(name) for alias, name in reference_cols.items()}
        return alias_columns({"x": F.col("pickup_day"), "y": count} | reference_lines)
    if layout is datasets.HIGH_FARE_DAYS:
        return alias_columns({"x": first_col, "y": count})
    if layout is datasets.SERVICE_BOROUGHS:
        return alias_columns(
            {"label": first_col, "y": count, "service_color": F.col("service_color")}
        )
    return alias_columns({"label": first_col, "y": count})


def _bar_and_line_points(run: ReportRun) -> DataFrame:
    summaries = {
        dataset: run.read(dataset).select(*_summary_points(layout))
        for dataset, layout in DATASETS.items()
        if layout.is_summary
    }
    return union_in_stored_order(summaries, "series").withColumn(
        "x", F.coalesce("x", "position")
    )


def _scatter_points(run: ReportRun) -> DataFrame:
    fare_rates = run.read("task6/yellow").selectExpr(
        "fare_per_mile AS y", "mean_fpm AS mean"
    )
    fare_points = union_tagged(
        {"task6/yellow": with_row_index(fare_rates, name="x")}, "series"
    )
    # Explode each trip into both series to avoid scanning the files twice.
    series_col = F.explode(F.lit(["task8/yellow", "task8/yellow_trimmed"]))
    exploded_trips = run.read("task8/yellow").withColumn("series", series_col)
    durations = trim_outliers(exploded_trips, exempt=F.col("series") == "task8/yellow")
    axis_exprs = ["trip_duration_hours AS x", "trip_distance AS y"]
    return union_all([fare_points, durations.selectExpr("series", *axis_exprs)])


def figure_points(run: ReportRun) -> DataFrame:
    """Return the points for all series. Fails if the run is missing a dataset."""
    points = union_all([_bar_and_line_points(run), _scatter_points(run)])
    return points.filter("y IS NOT NULL").select(*POINT_COLUMNS)


def write_figure_points(run: ReportRun, path: str) -> DataFrame:
    """Write :func:`figure_points` to Parquet and read it back. Fails if ``path`` exists."""
    figure_points(run).write.parquet(path)
    return run.spark.read.parquet(path)


def describe_series(points: DataFrame) -> DataFrame:
    """Return the point count and the min, max and sum of y per series, including empty series."""
    series_df = create_local_df(
        points.sparkSession, [(name,) for name in SERIES], {"series": "string"}
    )
    return (
        union_all([points.select("series", "y"), series_df])
        .groupBy("series")
        .agg(
            F.count("y").alias("point_count"),
            F.min("y").alias("y_min"),
            F.max("y").alias("y_max"),
            F.sum("y").alias("y_sum"),
        )
    )
