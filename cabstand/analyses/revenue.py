"""Revenue reporting and gross-to-net reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.numbers import is_finite, percent
from cabstand.operators.cleaning import keep_non_negative, keep_valid_timestamps
from cabstand.operators.counting import trip_count
from cabstand.schema import TRIP_KEY

_AMOUNT_TOLERANCE = 0.005


def monthly_revenue_statement(trips: DataFrame) -> DataFrame:
    """Sum revenue components per service, calendar month and payment type.

    Also counts trips whose components do not add up to the total. Amounts that are null,
    non-finite or missing from a service's schema are treated as zero.
    """

    def sum_amounts(*names: str) -> Column:
        available_cols = (F.col(name) for name in names if name in trips.columns)
        return sum(
            (F.when(is_finite(col), col).otherwise(0.0) for col in available_cols),
            F.lit(0.0),
        )

    components = {
        "fare_sum": sum_amounts("fare_amount"),
        "tip_sum": sum_amounts("tip_amount"),
        "tolls_sum": sum_amounts("tolls_amount"),
        "surcharge_sum": sum_amounts("extra", "airport_fee", "ehail_fee"),
    }
    total = sum_amounts("total_amount")
    return trips.groupBy("service_color", trip.pickup_month(), "payment_type").agg(
        trip_count(),
        *(F.sum(component).alias(name) for name, component in components.items()),
        F.sum(total).alias("total_sum"),
        percent(F.sum(components["tip_sum"]), F.sum(components["fare_sum"])).alias(
            "percent_tip"
        ),
        F.count_if(F.abs(total - sum(components.values())) > _AMOUNT_TOLERANCE).alias(
            "unbalanced_trips"
        ),
    )


def net_monthly_trips(raw_trips: DataFrame) -> DataFrame:
    """Split gross trips and fares into duplicate, cancelled and net per service and month number.

    Requires raw trips, because cleaning drops the reversals. A trip is cancelled by any matching
    row with the negated fare. Duplicates and reversals are found in one aggregation, without a join.
    """
    fare = F.col("fare_amount")
    match_keys = [name for name in TRIP_KEY if name != "fare_amount"]
    charges = F.col("copies")
    cancelled = F.col("reversed").cast("bigint")
    counts = {
        "gross": charges,
        "repeated": charges - 1,
        "cancelled": cancelled,
        "net": 1 - cancelled,
    }
    return (
        keep_valid_timestamps(
            keep_non_negative(raw_trips, ["trip_distance"]).filter(is_finite(fare))
        )
        .groupBy(*match_keys, F.abs(fare).alias("amount"))
        .agg(
            F.count_if(fare >= 0).alias("copies"), F.bool_or(fare < 0).alias("reversed")
        )
        .filter(charges > 0)
        .groupBy("service_color", trip.pickup_month_number())
        .agg(
            *(F.sum(n).alias(f"{category}_trips") for category, n in counts.items()),
            *(
                F.sum(n * F.col("amount")).alias(f"{category}_fare")
                for category, n in counts.items()
            ),
        )
    )
