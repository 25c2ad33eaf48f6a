"""Mergeable quantile sketches stored as rows. Uses only built-in Spark functions.

A sketch counts values in geometrically growing buckets (Masson, Rim and Lee, "DDSketch", 2019).
Every quantile has a bounded relative error, and a sketch has at most a few thousand rows. Sketches
are merged by summing counts, so the result is independent of how the input is partitioned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.counting import running_total, partition_total


@dataclass(frozen=True)
class QuantileSketch:
    """DDSketch for non-negative values. Zero maps to the null ``bucket``, which sorts first."""

    relative_error: float = 0.002

    @property
    def _growth(self) -> float:
        return (1 + self.relative_error) / (1 - self.relative_error)

    def build(self, df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
        """Build one sketch per group, with the ``count`` of values in each ``bucket``."""
        bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(self._growth)))
        return df.groupBy(*keys, bucket.alias("bucket")).count()

    def merge(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge sketches into the coarser groups defined by ``keys``."""
        return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))

    def quantiles(
        self, sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Return each group's ``count`` and an array of its nearest-rank ``quantiles``."""
        estimate = F.coalesce(
            2 * F.pow(self._growth, "bucket") / (self._growth + 1), F.lit(0.0)
        )
        rank = running_total("count", keys, "bucket")
        total = partition_total("count", *keys)
        rank_conditions = (F.col("rank") >= p * F.col("total") for p in probabilities)
        return (
            sketches.withColumns({"rank": rank, "total": total})
            .groupBy(*keys)
            .agg(
                F.sum("count").alias("count"),
                F.array(
                    *(F.min(F.when(cond, estimate)) for cond in rank_conditions)
                ).alias("quantiles"),
            )
        )
