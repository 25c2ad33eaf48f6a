"""Paths, schemas and sort orders for the report's 16 CSV datasets."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.operators.counting import order_by_count_desc


class RowOrder(Enum):
    BUSIEST_FIRST = auto()
    BY_FIRST_COLUMN = auto()
    NONE = auto()


@dataclass(frozen=True)
class DatasetLayout:
    """A dataset's schema and sort order. Summaries are sorted; trip-level datasets are not."""

    columns: dict[str, str]
    order: RowOrder

    @property
    def is_summary(self) -> bool:
        return self.order is not RowOrder.NONE

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))

    @property
    def count_column(self) -> str:
        return "total_trips" if "total_trips" in self.columns else "count"

    def sort_keys(self) -> list[Column]:
        if self.order is RowOrder.BUSIEST_FIRST:
            return order_by_count_desc(
                *(name for name in self.columns if name != "count"), count="count"
            )
        return [F.asc(self.first_column)]


# Published column names and paths. Downstream consumers depend on their exact spelling.
PICKUPS = DatasetLayout(
    {"Pickup_Borough": "string", "count": "bigint"}, RowOrder.BUSIEST_FIRST
)
DROPOFFS = DatasetLayout(
    {"Dropoff_Borough": "string", "count": "bigint"}, RowOrder.BUSIEST_FIRST
)
HIGH_FARE_DAYS = DatasetLayout(
    {"pickup_day": "int", "count": "bigint"}, RowOrder.BY_FIRST_COLUMN
)
ANOMALY_DAYS = DatasetLayout(
    {
        "pickup_date": "date",
        "count": "bigint",
        "pickup_day": "int",
        "mean_trips": "double",
        "anom_upper": "double",
        "anom_lower": "double",
        "anomaly": "boolean",
    },
    RowOrder.BY_FIRST_COLUMN,
)
FARE_RATES = DatasetLayout(
    {
        "fare_per_mile": "double",
        "mean_fpm": "double",
        "fare_amount": "double",
        "trip_distance": "double",
    },
    RowOrder.NONE,
)
PASSENGER_SHARES = DatasetLayout(
    {"passenger_count": "int", "count": "bigint", "percent_pass_count": "double"},
    RowOrder.BUSIEST_FIRST,
)
DURATIONS = DatasetLayout(
    {"trip_distance": "double", "trip_duration_hours": "double"}, RowOrder.NONE
)
SERVICE_BOROUGHS = DatasetLayout(
    {"Pickup_Borough": "string", "count": "bigint", "service_color": "string"},
    RowOrder.BUSIEST_FIRST,
)
BUSIEST_MONTH = DatasetLayout(
    {
        "pickup_month_yellow": "int",
        "count_yellow": "bigint",
        "pickup_month_green": "int",
        "count_green": "bigint",
        "total_trips": "bigint",
    },
    RowOrder.BY_FIRST_COLUMN,
)

DATASETS = {
    "task2/pu_green": PICKUPS,
    "task2/pu_yellow": PICKUPS,
    "task2/do_green": DROPOFFS,
    "task2/do_yellow": DROPOFFS,
    "task3/yellow": HIGH_FARE_DAYS,
    "task4/pu_green": PICKUPS,
    "task4/pu_yellow": PICKUPS,
    "task4/do_green": DROPOFFS,
    "task4/do_yellow": DROPOFFS,
    "task5/yellow": ANOMALY_DAYS,
    "task6/yellow": FARE_RATES,
    "task7/yellow": PASSENGER_SHARES,
    "task7/green": PASSENGER_SHARES,
    "task8/yellow": DURATIONS,
    "task9/union": SERVICE_BOROUGHS,
    "task10/join": BUSIEST_MONTH,
}
