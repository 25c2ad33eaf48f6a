"""Read trips from CSV folders. All entry points accept the same lines as the ingest job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.times import date_literal
from cabstand.operators.cleaning import failed_checks, filter_by_period
from cabstand.operators.csv_lines import parse_number, with_trip_values
from cabstand.operators.frames import alias_columns, union_all
from cabstand.operators.materialize import scratch_folder
from cabstand.periods import Period
from cabstand.schema import MEASURES, OPTIONAL_COLUMNS, TRIP_KEY, raw_column_types
from cabstand.sources.csv_folders import LINE_COLUMNS, CsvFolder, has_unbalanced_quotes

ANALYSED_COLUMNS = (*TRIP_KEY, "passenger_count")

# Index of a trip's source folder among the folders staged together.
FOLDER_NO = "folder_no"

_PARTITION_MONTH = "stored_month"
_LEFTOVER = "leftover"
_NON_EMPTY_LINE_PATTERN = r"(?dm)^(?!\r?$)"


def read_raw_csv_trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Read a service's records with all declared columns. ``source_file`` defaults to file name."""
    source = CsvFolder.open(spark, folder)
    columns = {
        name: source.field(name) for name in (*source.names, *raw_column_types(service))
    }
    columns |= {
        name: parse_number(name, columns[name])
        for name in (*OPTIONAL_COLUMNS, *MEASURES)
    }
    file_name = F.substring_index("file_uri", "/", -1)
    columns["source_file"] = F.coalesce(columns["source_file"], file_name)
    return source.records().select(*alias_columns(columns))


def _month_in_period(period: Period, month: Column) -> Column:
    return month.between(
        date_literal(period.first.replace(day=1)), date_literal(period.last)
    )


def filter_by_pickup_period(trips: DataFrame, period: Period) -> DataFrame:
    """Filter cleaned trips to ``period``, pruning month partitions if they were staged for it."""
    if _PARTITION_MONTH in trips.columns:
        trips = trips.filter(_month_in_period(period, F.col(_PARTITION_MONTH)))
    return filter_by_period(trips, period)


@dataclass(frozen=True)
class StagedTrips:
    """Cleaned trips and rejected line counts. The counts exclude empty lines and file headers."""

    trips: DataFrame
    set_aside_by_folder: list[int]

    @property
    def lines_set_aside(self) -> int:
        return sum(self.set_aside_by_folder)


def _classify_records(
    source: CsvFolder, folder_index: int, records: DataFrame
) -> DataFrame:
    layouts = source.layouts
    positions = {
        name: source.by_layout([layout.places[name] for layout in layouts], "int")
        for name in layouts[0].places.asDict()
    }
    service = source.by_layout([layout.service_color for layout in layouts], "string")
    is_valid = F.col("whole") & ~reduce(or_, failed_checks().values())
    new_columns = {
        "service_color": service,
        "ok": is_valid,
        FOLDER_NO: F.lit(folder_index),
    }
    return with_trip_values(records, positions).withColumns(new_columns)


@contextmanager
def staged_trips(
    folders: Sequence[CsvFolder], periods: Sequence[Period] = (), multiline: bool = True
) -> Iterator[StagedTrips]:
    """Scan the CSV files once and stage ``ANALYSED_COLUMNS`` as Parquet until the context exits.

    The data is partitioned by service, month within ``periods`` and source folder; see
    :func:`filter_by_pickup_period`. Possible fragments of multiline records are also staged, then
    reassembled from the staged data.
    """
    spark = folders[0].lines.sparkSession
    is_valid = F.col("ok")
    month = trip.pickup_month()
    in_periods = reduce(
        or_, (_month_in_period(period, month) for period in periods), F.lit(False)
    )
    trip_columns = {name: F.col(name) for name in ANALYSED_COLUMNS} | {
        "service_color": F.when(is_valid, F.col("service_color")).otherwise(_LEFTOVER),
        _PARTITION_MONTH: F.when(is_valid & in_periods, month),
        FOLDER_NO: F.col(FOLDER_NO),
    }
    is_fragment = ~F.col("whole") & F.lit(multiline)
    fragment_columns = {name: F.when(is_fragment, F.col(name)) for name in LINE_COLUMNS}
    is_rejected = ~is_valid & (F.col("line_text") != "")
    folder_filters = {i: F.col(FOLDER_NO) == i for i in range(len(folders))}
    scan_metrics = Observation()
    multiline_metrics = Observation()
    lines = union_all(
        _classify_records(source, i, source.split(source.lines))
        for i, source in enumerate(folders)
    ).observe(
        scan_metrics,
        *(
            F.count_if(is_rejected & cond).alias(f"refused_{i}")
            for i, cond in folder_filters.items()
        ),
        F.count_if(is_fragment & has_unbalanced_quotes()).alias("quote_ends"),
    )
    rows = lines.filter(is_valid | is_fragment).select(
        *alias_columns(trip_columns | fragment_columns)
    )

    with scratch_folder(spark) as folder:

        def append_and_reload(df: DataFrame) -> DataFrame:
            writer = df.write.partitionBy("service_color", _PARTITION_MONTH, FOLDER_NO)
            writer.parquet(folder, mode="append")
            return spark.read.schema(rows.schema).parquet(folder)

        staged = append_and_reload(rows)
        header_counts = [
            sum(layout.files for layout in source.layouts) for source in folders
        ]
        rejected_counts = [
            scan_metrics.get[f"refused_{i}"] - header_counts[i] for i in folder_filters
        ]
        if scan_metrics.get["quote_ends"] > 1:
            fragments = staged.filter(F.col("service_color") == _LEFTOVER)
            reassembled = union_all(
                _classify_records(
                    source, i, source.mend(fragments.filter(folder_filters[i]))
                )
                for i, source in enumerate(folders)
            ).filter(is_valid)
            line_count = F.regexp_count("raw", F.lit(_NON_EMPTY_LINE_PATTERN))
            line_totals = (
                F.sum(F.when(cond, line_count)).alias(f"lines_{i}")
                for i, cond in folder_filters.items()
            )
            staged = append_and_reload(
                reassembled.observe(multiline_metrics, *line_totals).select(
                    *alias_columns(trip_columns)
                )
            )
            for i in folder_filters:
                rejected_counts[i] -= multiline_metrics.get.get(f"lines_{i}") or 0
        trips = staged.filter(F.col("service_color") != _LEFTOVER).select(*trip_columns)
        yield StagedTrips(trips, rejected_counts)
