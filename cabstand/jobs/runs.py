"""Publish report runs, read them back, and check whether they completed.

Each run has its own timestamped folder and nothing is ever overwritten. A dataset is finished
once Spark has written its ``_SUCCESS`` marker.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.jobs.datasets import DATASETS
from cabstand.operators.frames import create_local_df, union_tagged
from cabstand.schema import to_ddl
from cabstand.session import run_concurrently
from cabstand.sources import filesystem
from cabstand.sources.csv_files import read_csv, write_csv, write_single_csv

# A run's folder name is this prefix followed by its start time in this format.
RUN_PREFIX = "cw_out_"
STAMP_FORMAT = "%d-%m-%Y_%H-%M-%S"

_MANIFEST_COLUMNS = {
    "run_folder": "string",
    "dataset": "string",
    "row_count": "bigint",
    "run_complete": "boolean",
}


@dataclass(frozen=True)
class ReportRun:
    """A report run stored under ``root`` and identified by ``stamp``."""

    spark: SparkSession
    root: str
    stamp: str

    @classmethod
    def starting_now(cls, spark: SparkSession, root: str) -> "ReportRun":
        return cls(spark, root, datetime.now().strftime(STAMP_FORMAT))

    @property
    def name(self) -> str:
        return RUN_PREFIX + self.stamp

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def is_finished(self, dataset: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{dataset}/_SUCCESS")

    def finished_datasets(self) -> list[str]:
        return [dataset for dataset in DATASETS if self.is_finished(dataset)]

    def require_unused(self) -> None:
        if filesystem.list_names(self.spark, self.folder):
            raise FileExistsError(
                f"{self.folder} already holds output; start under a new stamp"
            )

    def publish(self, datasets: Mapping[str, DataFrame]) -> None:
        """Write DataFrames keyed by dataset name. Column order must match the dataset's headers.

        Summaries are written as a single sorted file, and trip-level datasets as one file per task.
        """
        run_concurrently(
            self.spark, [partial(self._write, *entry) for entry in datasets.items()]
        )

    def _write(self, dataset: str, df: DataFrame) -> None:
        layout = DATASETS[dataset]
        path = f"{self.folder}/{dataset}"
        renamed_df = df.toDF(*layout.columns)
        if layout.is_summary:
            write_single_csv(renamed_df, path, layout.sort_keys())
        else:
            write_csv(renamed_df, path)

    def read(self, dataset: str) -> DataFrame:
        """Read a finished dataset with its declared schema. Summaries keep their stored order."""
        layout = DATASETS[dataset]
        path = f"{self.folder}/{dataset}"
        if not self.is_finished(dataset):
            raise FileNotFoundError(f"{self.folder} has no finished dataset {dataset}")
        return read_csv(
            self.spark, path, to_ddl(layout.columns), multiline=layout.is_summary
        )


def union_in_stored_order(
    summaries: Mapping[str, DataFrame], tag_column: str
) -> DataFrame:
    """Union summaries read directly from a run, adding each row's 0-based file ``position``."""
    row_id = F.monotonically_increasing_id()
    numbered = {
        name: summary.withColumn("position", row_id)
        for name, summary in summaries.items()
    }
    position = (
        F.row_number().over(Window.partitionBy(tag_column).orderBy("position")) - 1
    )
    return union_tagged(numbered, tag_column).withColumn("position", position)


def read_summaries(run: ReportRun) -> DataFrame:
    """Return the dataset, position, label (first column) and trip count of every summary row."""
    summaries = {
        dataset: run.read(dataset).select(
            F.col(layout.first_column).cast("string").alias("label"),
            F.col(layout.count_column).alias("trip_count"),
        )
        for dataset, layout in DATASETS.items()
        if layout.is_summary
    }
    combined_df = union_in_stored_order(summaries, "dataset")
    return combined_df.select("dataset", "position", "label", "trip_count")


def list_runs(spark: SparkSession, root: str) -> list[ReportRun]:
    """List all runs under ``root``, including incomplete ones."""
    names = [
        name
        for name in filesystem.list_names(spark, root)
        if name.startswith(RUN_PREFIX)
    ]
    return [ReportRun(spark, root, name.removeprefix(RUN_PREFIX)) for name in names]


def _manifest_rows(run: ReportRun) -> list[tuple]:
    """Build a run's manifest rows, counting all finished datasets in a single query."""
    finished = run.finished_datasets()
    if not finished:
        return []
    combined_df = union_tagged(
        {name: run.read(name).select() for name in finished}, "dataset"
    )
    counts = combined_df.agg(
        *(F.count_if(F.col("dataset") == name) for name in finished)
    ).first()
    is_complete = len(finished) == len(DATASETS)
    return [
        (run.name, name, count, is_complete) for name, count in zip(finished, counts)
    ]


def build_manifest(spark: SparkSession, runs: list[ReportRun]) -> DataFrame:
    """Return the ``row_count`` per run and finished dataset, and whether all 16 are finished."""
    by_run = run_concurrently(spark, [partial(_manifest_rows, run) for run in runs])
    return create_local_df(
        spark, [row for rows in by_run for row in rows], _MANIFEST_COLUMNS
    )
