"""Helpers for materializing intermediate tables to shared storage and for skew-safe joins."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.columns import KEY_COLUMN
from cabstand.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    scratch_folder,
)
from cabstand.session import overriding

Materializer = Callable[[DataFrame], DataFrame]

HOT_KEYS = 10_000

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches of full texts would otherwise use several times 64 MB of off-heap memory per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to ``path`` and read the table back. Shuffle files are freed immediately."""
    spark = df.sparkSession
    with overriding(spark, _LOW_FOOTPRINT_CONF):
        df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to shared storage until the context exits.

    Materialized DataFrames survive executor loss. Any result used outside the context must be
    checkpointed first.
    """
    table_ids = itertools.count()
    with scratch_folder(spark) as folder:
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, key: str, frequency_col: str | None = None
) -> DataFrame:
    """Left-join ``rows`` to a materialized ``table`` that is unique on ``key``, handling skew.

    The ``HOT_KEYS`` most frequent keys use a broadcast join and only the remaining rows are
    shuffled, so no join key sends more than 1 / ``HOT_KEYS`` of the rows to a single task.
    ``frequency_col`` optionally names a precomputed count in ``table``, to avoid counting keys.
    """
    value_cols = [name for name in table.columns if name != key]
    if table.count() <= HOT_KEYS:
        return rows.join(F.broadcast(table), key, "left").select(
            *rows.columns, *value_cols
        )
    with_counts = table if frequency_col else table.join(rows.groupBy(key).count(), key)
    top_keys = with_counts.orderBy(F.desc(frequency_col or "count"), key).limit(
        HOT_KEYS
    )
    hot_lookup = F.broadcast(checkpoint(top_keys.select(key, *value_cols)))
    cold_joined = rows.join(hot_lookup, key, "left_anti").join(table, key, "left")
    return (
        rows.join(hot_lookup, key)
        .unionByName(cold_joined)
        .select(*rows.columns, *value_cols)
    )


def without(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``excluded``, using a left anti join."""
    keys = broadcast_if_small(excluded.select(KEY_COLUMN).distinct())
    return docs.join(keys, key == keys[KEY_COLUMN], "left_anti")
