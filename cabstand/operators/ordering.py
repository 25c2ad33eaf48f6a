"""Global ordering and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.counting import running_total
from cabstand.operators.materialize import checkpoint, staged

RANGE_ID = "_range"
ROW_ID = "_serial"


def _checkpoint_row_positions(df: DataFrame) -> DataFrame:
    position_cols = {
        RANGE_ID: F.spark_partition_id(),
        ROW_ID: F.monotonically_increasing_id(),
    }
    return checkpoint(df.withColumns(position_cols))


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows with distinct ``order`` keys into range partitions of roughly equal size.

    ``RANGE_ID`` numbers the partitions in order, and ``ROW_ID`` is consecutive within each one.
    Range boundaries come from a random sample; the checkpoint keeps them the same for all readers.
    """
    return _checkpoint_row_positions(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def with_row_index(
    df: DataFrame, order: Sequence[str] = (), name: str = "row_index"
) -> DataFrame:
    """Add a consecutive 0-based row index, ascending by ``order`` or else in input order.

    ``df`` is computed once. Input position breaks ties, so that a large run of equal keys is spread
    across partitions instead of causing skew.
    """
    if order:
        with staged(
            df.withColumn(ROW_ID, F.monotonically_increasing_id())
        ) as staged_df:
            partitioned = partition_by_range(staged_df, [*order, ROW_ID])
    else:
        partitioned = _checkpoint_row_positions(df)
    sizes = partitioned.groupBy(RANGE_ID).agg(
        F.count("*").alias("size"), F.min(ROW_ID).alias("first")
    )
    rows_before = running_total("size", [], RANGE_ID) - F.col("size")
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = F.broadcast(
        sizes.select(RANGE_ID, (rows_before - F.col("first")).alias("_shift"))
    )
    index = (F.col(ROW_ID) + F.col("_shift")).alias(name)
    return partitioned.join(offsets, RANGE_ID).select(index, *df.columns)
