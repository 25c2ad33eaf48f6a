"""A Parquet table with atomic commits, so an interrupted job never exposes a partial write.

::

    <table>/rows/commit=<number>-<attempt>/...   data files of each write attempt
    <table>/commits/<number>                     commit marker, written last; lists active attempts

Writers use optimistic concurrency: if two start from the same commit, only one can create the next
marker and the other fails. Readers need only the latest marker and never replay the history. Files
are never rewritten or renamed, so these guarantees also hold on object stores.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.sources import filesystem

ROWS = "rows"
LEDGER = "ledger"

_COMMIT = "commit"
_SMALL_FILE_BYTES = 32 * 2**20


def save_schema(df: DataFrame, path: str) -> None:
    """Save the schema as JSON, since an empty partitioned write leaves no file to infer it from."""
    filesystem.create_file(df.sparkSession, path, df.schema.json())


def load_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(json.loads(filesystem.read_file(spark, path)))


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table after a commit. The defaults describe a table with no commits.

    ``rows`` and ``ledger`` list the active write attempts, oldest first. ``rows`` also maps each
    attempt to the number of appends it contains.
    """

    number: int = -1
    label: str | None = None
    rows: dict[str, int] = field(default_factory=dict)
    ledger: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class StoredTable:
    """A transactional table in ``folder``. A commit may also store job state in the ledger."""

    spark: SparkSession
    folder: str
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def commits(self) -> range:
        """Return all commit numbers, using binary search to avoid listing the markers."""
        low, high = -1, 0
        while filesystem.exists(self.spark, self._marker(high)):
            low, high = high, 4 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            exists = filesystem.exists(self.spark, self._marker(mid))
            low, high = (mid, high) if exists else (low, mid)
        markers = (
            [] if high else filesystem.list_names(self.spark, f"{self.folder}/commits")
        )
        if not all(name.isdigit() for name in markers):
            raise ValueError(
                f"{self.folder} has commit markers of another format; load it anew"
            )
        return range(high)

    def head(self) -> Commit:
        """Return the latest snapshot. Pass it as ``after`` to detect read-then-write conflicts."""
        versions = self.commits()
        return replace(
            next(self._newest_first(versions), Commit()), number=len(versions) - 1
        )

    def has(self, label: str) -> bool:
        """Return whether any commit has this label. Streaming jobs only need to check the head."""
        return any(
            commit.label == label for commit in self._newest_first(self.commits())
        )

    def append(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        ledger: DataFrame | None = None,
        sort_by: Sequence[str] = (),
        after: Commit | None = None,
    ) -> Commit:
        """Atomically append ``rows`` and their ``ledger`` entries.

        Columns are matched by name. Those missing from the table or ``rows`` are filled with nulls.
        """
        head = after or self.head()
        table_schema = self._schema(list(head.rows)[-1], ROWS) if head.rows else []
        missing_cols = [
            column for column in table_schema if column.name not in rows.columns
        ]
        null_cols = {
            column.name: F.lit(None).cast(column.dataType) for column in missing_cols
        }
        base = replace(head, label=label, partition_by=partition_by, sort_by=sort_by)
        return self._commit(base, rows.withColumns(null_cols), ledger)

    def replace(self, rows: DataFrame, label: str) -> Commit:
        """Overwrite the table with ``rows``. Data from earlier commits is no longer read."""
        return self._commit(Commit(self.head().number, label), rows)

    def compact(
        self,
        keys: Sequence[str] = (),
        rows: DataFrame | None = None,
        after: Commit | None = None,
    ) -> Commit:
        """Rewrite the rows and ledger in a single commit, compacting small files.

        Duplicates are preserved unless ``keys`` is given, which keeps only the latest row per key.
        Pass ``rows`` to specify the retained rows explicitly.
        """
        head = after or self.head()
        rows = self._merged(head.rows, keys) if rows is None else rows
        ledger = self.read(LEDGER, head).hint("rebalance") if head.ledger else None
        rows = rows if head.partition_by else rows.coalesce(self._files_needed(head))
        empty_base = replace(head, rows={}, ledger=())
        return self._commit(empty_base, rows, ledger, sum(head.rows.values()))

    def merge_recent(
        self, head: Commit, keys: Sequence[str] = (), fan_in: int = 16
    ) -> Commit:
        """Compact the last ``fan_in`` attempts into one whenever their append counts are equal.

        Run after every append, this tiered compaction keeps read and write amplification
        logarithmic in the number of appends. See :meth:`compact` for ``keys``.
        """
        while len(head.rows) >= fan_in:
            attempts = list(head.rows.items())
            older = dict(attempts[:-fan_in])
            recent = dict(attempts[-fan_in:])
            if len(set(recent.values())) > 1:
                break
            rows = self._merged(recent, keys)
            head = self._commit(
                replace(head, rows=older), rows, appends=sum(recent.values())
            )
        return head

    def finish(self, commit: Commit) -> None:
        """Publish an attempt by writing its marker. Fails if another writer committed first."""
        commit_json = json.dumps(asdict(commit))
        try:
            filesystem.create_file(self.spark, self._marker(commit.number), commit_json)
        except FileExistsError as error:
            raise RuntimeError(
                f"{self.folder} changed since this commit began; retry"
            ) from error

    def read(self, part: str = ROWS, at: Commit | None = None) -> DataFrame:
        """Read the table's rows or ledger as of commit ``at``, which defaults to the latest."""
        return self._read(getattr(at or self.head(), part), part).drop(_COMMIT)

    def read_partitions(self, values: Iterable[str], at: Commit) -> DataFrame:
        """Read rows whose first partition column is in ``values``, without listing other files."""
        dir_glob = f"{at.partition_by[0]}={{{','.join(values)}}}"
        patterns = (
            f"{self._part_folder(attempt, ROWS)}/{dir_glob}" for attempt in at.rows
        )
        folders = [
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, pattern)
        ]
        return self._read(at.rows, ROWS, folders).drop(_COMMIT)

    def read_newest(self, keys: Sequence[str], at: Commit | None = None) -> DataFrame:
        """Read the latest row for each key, which gives appends upsert semantics."""
        return self._merged((at or self.head()).rows, keys)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data directories, safe to delete while no job is running."""
        head = self.head()
        return [
            f"{self.folder}/{part}/{name}"
            for part in (ROWS, LEDGER)
            for name in filesystem.list_names(self.spark, f"{self.folder}/{part}")
            if name.startswith(f"{_COMMIT}=")
            and name.partition("=")[2] not in getattr(head, part)
        ]

    def remove_own_unused(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by this instance and return the rest."""
        unused = self.unused_folders()
        for folder in self._written.intersection(unused):
            filesystem.remove_work_folder(self.spark, folder)
        return [folder for folder in unused if folder not in self._written]

    def _marker(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}"

    def _newest_first(self, versions: range) -> Iterator[Commit]:
        """Iterate over commits, newest first, skipping empty markers left by crashed writers."""
        markers = (
            filesystem.read_file(self.spark, self._marker(n))
            for n in reversed(versions)
        )
        return (Commit(**json.loads(text)) for text in markers if text)

    def _part_folder(self, attempt: str, part: str) -> str:
        return f"{self.folder}/{part}/{_COMMIT}={attempt}"

    def _schema(self, attempt: str, part: str) -> StructType:
        return load_schema(
            self.spark, f"{self._part_folder(attempt, part)}/_schema.json"
        )

    def _files_needed(self, at: Commit) -> int:
        """Return a file count that avoids small files on average, capped at the current count."""
        folders = (self._part_folder(attempt, ROWS) for attempt in at.rows)
        total_bytes = sum(
            filesystem.folder_bytes(self.spark, folder) for folder in folders
        )
        return max(
            1, min(total_bytes // _SMALL_FILE_BYTES, len(self.read(at=at).inputFiles()))
        )

    def _commit(
        self,
        base: Commit,
        rows: DataFrame,
        ledger: DataFrame | None = None,
        appends: int = 1,
    ) -> Commit:
        attempt = f"{base.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        commit = replace(
            base, number=base.number + 1, rows=base.rows | {attempt: appends}
        )
        if base.partition_by:
            # Rebalance so that each small partition is written as one file and large ones are split.
            rows = rows.hint("rebalance", *base.partition_by)
        if base.sort_by:
            rows = rows.sortWithinPartitions(*base.partition_by, *base.sort_by)
        self._write(rows, self._part_folder(attempt, ROWS), base.partition_by)
        if ledger is not None:
            self._write(ledger, self._part_folder(attempt, LEDGER))
            commit = replace(commit, ledger=[*base.ledger, attempt])
        self.finish(commit)
        return commit

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._written.add(folder)
        df.write.partitionBy(*partition_by).parquet(folder)
        save_schema(df, f"{folder}/_schema.json")

    def _read(
        self, attempts: Iterable[str], part: str, folders: list[str] | None = None
    ) -> DataFrame:
        attempts = list(attempts)
        if not attempts:
            raise FileNotFoundError(f"{self.folder} has no committed {part}")
        if folders is None:
            folders = [self._part_folder(attempt, part) for attempt in attempts]
        schema = self._schema(attempts[-1], part).add(_COMMIT, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{part}"
        )
        return reader.parquet(*folders)

    def _merged(self, attempts: Iterable[str], keys: Sequence[str]) -> DataFrame:
        rows = self._read(attempts, ROWS)
        if not keys:
            return rows.drop(_COMMIT)
        version = F.substring_index(_COMMIT, "-", 1).cast("bigint")
        value_cols = [col for col in rows.columns if col not in (*keys, _COMMIT)]
        return rows.groupBy(*keys).agg(
            *(F.max_by(col, version).alias(col) for col in value_cols)
        )
