"""Exact-size random samples that are deterministic for a given input and seed.

Uses systematic sampling: rows are ordered by a seeded hash of their content and selected at evenly
spaced positions from a random offset. Every row has the same inclusion probability, no key is
needed, and heavily duplicated rows are sampled in proportion to their count instead of all or none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.counting import running_total, partition_total
from cabstand.operators.frames import join_null_safe, with_global_aggregate
from cabstand.operators.materialize import broadcast_if_small
from cabstand.operators.ordering import with_row_index

# More buckets mean more counts in a stratified sample's first pass, and fewer rows in its second.
_BUCKETS_PER_DRAW = 32


def _with_sampling_hash(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_ticket", F.xxhash64(F.lit(seed), *df.columns))


def _count_draws_between(
    start: Column, end: Column, size: Column, total: Column, seed: int
) -> Column:
    """Count how many of ``size`` evenly spaced draws from ``total`` rows fall in ``[start, end)``."""
    offset = F.pmod(F.xxhash64(F.lit(seed), total), total)

    def count_draws_before(position: Column) -> Column:
        scaled = position.cast("decimal(18,0)") * size.cast("decimal(18,0)")
        return F.call_function("div", scaled + offset, total)

    return count_draws_before(end) - count_draws_before(start)


def mark_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Flag exactly ``fraction`` of the rows as ``drawn``, rounding the sample size half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    indexed = with_row_index(
        _with_sampling_hash(df, seed), ["_ticket", *df.columns], "_place"
    )
    position, total = F.col("_place"), F.col("_total")
    is_sampled = (
        _count_draws_between(
            position, position + 1, F.rint(total * fraction), total, seed
        )
        > 0
    )
    with_total = with_global_aggregate(indexed, "_total", F.count("*"))
    return with_total.select(*df.columns, is_sampled.alias("drawn"))


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping all rows of smaller strata.

    Adds ``stratum_size``, the stratum's row count, and ``weight``, the number of rows each sampled
    row represents. A first pass counts rows per hash bucket to find the few buckets that contain a
    sampled position. Only the rows in those buckets are shuffled.
    """
    bucket_keys = [*strata, "_bucket"]
    bucket = F.pmod("_ticket", F.lit(size * _BUCKETS_PER_DRAW))
    bucketed = _with_sampling_hash(df, seed).withColumn("_bucket", bucket)
    total = F.col("stratum_size")
    start = F.col("_start")
    row_count = F.col("_held")
    sample_size = F.least(total, F.lit(size))
    draw_count = _count_draws_between(
        start, start + row_count, sample_size, total, seed
    )

    sampled_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_held"))
        .withColumns(
            {
                "_start": running_total("_held", strata, "_bucket") - row_count,
                "stratum_size": partition_total("_held", *strata),
            }
        )
        .filter(draw_count > 0)
        .drop("_held")
    )
    offset_in_bucket = (
        running_total("_held", bucket_keys, "_ticket", *df.columns) - row_count
    )
    return (
        join_null_safe(bucketed, broadcast_if_small(sampled_buckets), bucket_keys)
        .groupBy(*bucketed.columns, "_start", "stratum_size")
        .agg(F.count("*").alias("_held"))
        .withColumn("_start", start + offset_in_bucket)
        .withColumn(
            "_copy", F.explode(F.array_repeat(F.lit(0), draw_count.cast("int")))
        )
        .select(*df.columns, total, (total / sample_size).alias("weight"))
    )
