"""Check and compare published runs using only their stored datasets. Runs are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.analyses.fares import fare_per_mile_outliers
from cabstand.defaults import SAMPLE_SEED
from cabstand.jobs.datasets import DATASETS, DatasetLayout
from cabstand.jobs.runs import ReportRun
from cabstand.operators.counting import trip_count
from cabstand.operators.frames import union_tagged
from cabstand.operators.sampling import mark_sample
from cabstand.schema import SERVICES
from cabstand.sources.csv_files import read_csv, write_csv

_FARE_RATES_DATASET = "task6/yellow"
_ROW_KEY = ("dataset", "label", "service_color")


def check_run(run: ReportRun, sample_folder: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Run data quality checks on the data behind a run's charts; return one ``finding`` per row.

    Reports every ``extreme_fare`` per mile, each service's ``missing_passengers``, and the size
    of a ``half_sample`` of the fares, which is saved as CSV in the new ``sample_folder``.
    """
    rates = run.read(_FARE_RATES_DATASET)
    shares = {
        name: run.read(name) for name in (f"task7/{service}" for service in SERVICES)
    }
    write_csv(
        mark_sample(rates, 0.5, seed).filter("drawn").drop("drawn"), sample_folder
    )
    sample_df = read_csv(run.spark, sample_folder, rates.schema)
    missing_passengers = union_tagged(shares, "dataset").filter(
        "passenger_count IS NULL"
    )
    findings = {
        "extreme_fare": fare_per_mile_outliers(rates).withColumn(
            "trip_count", F.lit(1)
        ),
        "missing_passengers": missing_passengers.withColumnRenamed(
            "count", "trip_count"
        ),
        "half_sample": sample_df.agg(trip_count()),
    }
    return (
        union_tagged(findings, "finding")
        .fillna({"dataset": _FARE_RATES_DATASET})
        .select(
            "finding", "dataset", "trip_count", "percent_pass_count", *rates.columns
        )
    )


def _normalize_for_comparison(summary: DataFrame, layout: DatasetLayout) -> DataFrame:
    """Convert a summary to a common schema. Casting to string is lossless, as doubles round-trip."""
    cells = F.array(*(F.col(name).cast("string") for name in layout.columns))
    service = (
        F.col("service_color") if "service_color" in layout.columns else F.lit(None)
    )
    return summary.select(
        cells[0].alias("label"),
        service.cast("string").alias("service_color"),
        F.lit(list(layout.columns)).alias("headers"),
        F.struct(F.col(layout.count_column).alias("trips"), cells.alias("cells")).alias(
            "row"
        ),
    )


def _summary_rows(run: ReportRun) -> DataFrame:
    layouts = {name: layout for name, layout in DATASETS.items() if layout.is_summary}
    summaries = {
        name: _normalize_for_comparison(run.read(name), layout)
        for name, layout in layouts.items()
    }
    return union_tagged(summaries, "dataset")


def compare_runs(old: ReportRun, new: ReportRun) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` summary rows, and which columns changed.

    Rows are matched on their first column and, if present, their service. Fails if either run is
    missing a summary.
    """
    sides = {"old": _summary_rows(old), "new": _summary_rows(new)}
    before = F.col("old.cells")
    after = F.col("new.cells")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = F.filter("headers", lambda _, i: ~before[i].eqNullSafe(after[i]))
    return (
        union_tagged(sides, "side")
        .groupBy(*_ROW_KEY, "headers")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("row"))).alias(side)
                for side in sides
            )
        )
        .filter(~before.eqNullSafe(after))
        .select(
            *_ROW_KEY,
            change.alias("change"),
            F.col("old.trips").alias("old_count"),
            F.col("new.trips").alias("new_count"),
            F.when(change == "changed", F.array_join(changed_cols, ",")).alias(
                "changed_columns"
            ),
        )
    )
