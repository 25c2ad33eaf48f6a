"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from cabstand.operators.frames import quote_identifier
from cabstand.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.cabstand.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the whole cluster"
            )
        folder = tempfile.mkdtemp(prefix="cabstand-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared folder."""
    return filesystem.scratch_folder(spark, get_shared_folder(spark))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` as temporary Parquet, so each pass in the block gets column pruning."""
    with scratch_folder(frame.sparkSession) as folder:
        frame.write.parquet(f"{folder}/rows")
        yield frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether the estimated size of ``frame`` fits the broadcast limit. Runs a full scan."""
    row_bytes = F.lit(8 * (len(frame.columns) + 1))
    for field in frame.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
            string_value = F.col(quote_identifier(field.name)).cast("string")
            row_bytes += F.coalesce(F.octet_length(string_value), F.lit(0))
    limit = frame.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return (frame.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def join_hint(frame: DataFrame) -> str:
    """Return ``"broadcast"`` if ``frame`` fits the broadcast limit, otherwise ``"merge"``.

    Spark cannot tell at planning time that an aggregate of the trips is small, and would shuffle
    the trips for the join. Above the limit that shuffle still happens, and adaptive query execution
    splits the skewed partitions.
    """
    return "broadcast" if fits_broadcast(frame) else "merge"


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and apply its :func:`join_hint`."""
    checkpointed = checkpoint(frame)
    return checkpointed.hint(join_hint(checkpointed))
