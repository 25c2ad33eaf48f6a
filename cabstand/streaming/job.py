"""Shared streaming job setup: file sources, checkpointing, and file and ``foreachBatch`` sinks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabstand.functions import times, trip
from cabstand.operators.cleaning import clean, normalize_trips
from cabstand.operators.frames import union_all
from cabstand.schema import to_ddl, raw_column_types
from cabstand.session import copy_session, overriding
from cabstand.sources import filesystem
from cabstand.sources.stored_table import StoredTable, load_schema, save_schema

# Watermark delay. Trips arrive out of order within a month, so a pickup can be this late.
_MAX_MONTH_DURATION = "31 days"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint when restarted with the same ``folder``.

    ``inboxes`` maps each service to its Parquet landing directory. ``folder`` holds the job's
    output and checkpoint. With a trigger ``interval`` such as ``"1 minute"`` the job keeps running;
    without one it processes the available files and stops. ``state_partitions`` cannot change after
    the first run, and defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    inboxes: Mapping[str, str]
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> StoredTable:
        """The output table of a job that uses :meth:`for_each_batch`."""
        return StoredTable(self.spark, f"{self.folder}/table")

    def with_open_files(self, max_writers: int = 64) -> "StreamJob":
        """Return a copy of the job that uses concurrent file writers, one per output partition.

        Otherwise a task buffers all its rows, uncompressed, to sort them by partition. It still
        sorts the remaining rows once ``max_writers`` files are open. Spark reads this limit from
        the session on every batch, so the job gets a session copy whose ``streams`` lists its query.
        """
        conf = {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
        return replace(self, spark=copy_session(self.spark, conf))

    def trips(self) -> DataFrame:
        """Return the stream of cleaned trips. Files may arrive in any order."""
        return union_all(map(self._arrivals, self.inboxes))

    def timely_trips(self) -> DataFrame:
        """Stream cleaned trips picked up in their file's month. Files must arrive in month order.

        Adds the pickup time as ``event_time``. Each service has its own watermark and Spark uses
        the minimum, so one service may lag months behind the other.
        """
        in_file_month = trip.pickup_month() == F.trunc("file_month", "month")
        event_time = F.timestamp_seconds(times.to_seconds(F.col("pickup_ts")))
        return union_all(
            self._arrivals(service)
            .filter(in_file_month)
            .withColumn("event_time", event_time)
            .withWatermark("event_time", _MAX_MONTH_DURATION)
            for service in self.inboxes
        )

    def append_to_files(
        self, stream: DataFrame, partition_by: Sequence[str]
    ) -> StreamingQuery:
        """Append to a Parquet file sink, whose metadata log makes batch replays idempotent.

        Build ``stream`` from a job returned by :meth:`with_open_files` to avoid a per-task sort.
        """
        if not filesystem.exists(self.spark, f"{self.folder}/schema.json"):
            save_schema(stream, f"{self.folder}/schema.json")
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        return self._start(writer.partitionBy(*partition_by))

    def read_appended(self) -> DataFrame:
        """Read the output written by :meth:`append_to_files`."""
        schema = load_schema(self.spark, f"{self.folder}/schema.json")
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/table")
            .select(*schema.names)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        store: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call ``store`` with each micro-batch and its label. A restart may replay the last one."""
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: store(df, f"batch-{batch_id}")
        )
        return self._start(writer.outputMode(output_mode))

    def _arrivals(self, service: str) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(raw_column_types(service)))
        # The default maxFileAge would skip files copied in with an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return clean(normalize_trips(reader.parquet(self.inboxes[service])))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # No output waits for the watermark to advance, so no-data micro-batches are unnecessary.
        conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with overriding(self.spark, conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
