"""Read CSV folders with parallelism that scales with input size.

Spark's built-in reader maps columns by position, silently pads and repairs malformed lines, and
cannot split files in multiline mode, so this module reads files as plain text instead.
Lines that form a complete record according to their file's header are parsed without a shuffle.
Only the few remaining lines are shuffled and, where possible, reassembled into multiline records.
"""

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.functions.csv_text import split_fields, unquote
from cabstand.operators.counting import running_total
from cabstand.operators.csv_lines import with_layout
from cabstand.operators.frames import create_local_df, with_columns_once
from cabstand.operators.materialize import broadcast_if_small, checkpoint
from cabstand.session import copy_session, overriding
from cabstand.sources import filesystem

LINE_COLUMNS = ("file_uri", "block", "serial", "layout", "raw")

# Force one task per file by preventing Spark from splitting or combining files.
_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def _read_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw"),
    )


def _line_text() -> Column:
    raw = F.col("raw")
    return F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)


def _is_header_candidate() -> Column:
    return (F.col("block") == 0) & F.col("raw").rlike(r"\S")


def _common_header(
    spark: SparkSession, folder: str | list[str], file_count: int
) -> str | None:
    """Return the first non-blank line if it is identical in all files, without reading past it.

    The limit stops each file's task at that line, while the observation aggregates over all tasks.
    """
    session = copy_session(spark, {})
    observation = Observation()
    text = _line_text()
    all_match = (F.count("*") == file_count) & (F.min(text) == F.max(text))
    with overriding(session, _FILE_PER_TASK):
        candidates = _read_lines(session, folder).filter(_is_header_candidate())
        candidates.observe(
            observation, F.when(all_match, F.min(text)).alias("header")
        ).limit(1).count()
    return observation.get.get("header")


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the first non-blank line of each ``file``. Requires a full scan."""
    candidates = lines.filter(_is_header_candidate())
    headers = candidates.groupBy("file").agg(F.min_by("raw", "serial").alias("raw"))
    return checkpoint(headers.select("file", _line_text().alias("header_text")))


def has_unbalanced_quotes() -> Column:
    """Check for an odd quote count, as on the first and last lines of a multiline record."""
    return F.regexp_count("raw", F.lit('"')) % 2 == 1


def _column_names(layouts: Iterable[Row]) -> list[str]:
    sorted_layouts = sorted(layouts, key=lambda layout: layout.header_text)
    return list(
        dict.fromkeys(name for layout in sorted_layouts for name in layout.names or ())
    )


@dataclass(frozen=True, eq=False)
class CsvFolder:
    """The raw ``lines`` of all files under a folder, each tagged with its file's ``layout`` index.

    ``layouts`` has one row per distinct header, with ``with_layout`` metadata and a ``files`` count.
    """

    lines: DataFrame
    layouts: list[Row]

    @classmethod
    def open(cls, spark: SparkSession, folder: str | list[str]) -> "CsvFolder":
        """Read headers on the executors and collect only the distinct ones to the driver."""
        lines = _read_lines(spark, folder)
        file_count = len(lines.inputFiles())
        if header := _common_header(spark, folder, file_count):
            columns = {"header_text": "string", "files": "bigint"}
            header_counts = create_local_df(spark, [(header, file_count)], columns)
        else:
            headers = _extract_headers(lines)
            header_counts = headers.groupBy("header_text").agg(
                F.count("*").alias("files")
            )
        layouts = sorted(
            with_layout(header_counts).collect(), key=lambda layout: layout.header_text
        )
        if not layouts:
            raise FileNotFoundError(f"no CSV file with a header in {folder}")
        if len(layouts) == 1:
            lines = lines.withColumn("layout", F.lit(0))
        else:
            header_texts = F.lit([layout.header_text for layout in layouts])
            layout_index = (
                F.array_position(header_texts, F.col("header_text")) - 1
            ).cast("int")
            file_layouts = headers.select("file", layout_index.alias("layout"))
            lines = lines.join(broadcast_if_small(file_layouts), "file")
        return cls(lines.select(*LINE_COLUMNS), layouts)

    @property
    def names(self) -> list[str]:
        """The distinct lowercase column names across all headers."""
        return _column_names(self.layouts)

    def without_rows(self, *others: "CsvFolder") -> DataFrame:
        """Return an empty DataFrame with the merged string schema of this folder and ``others``."""
        names = _column_names(
            layout for source in (self, *others) for layout in source.layouts
        )
        return create_local_df(
            self.lines.sparkSession, [], dict.fromkeys(names, "string")
        )

    def by_layout(self, values: list, data_type: str) -> Column:
        """Look up each line's value in ``values``, which has one entry per layout."""
        if len(values) == 1:
            return F.lit(values[0]).cast(data_type)
        return F.lit(values).cast(f"array<{data_type}>")[F.col("layout")]

    def field(self, name: str) -> Column:
        """Return a record's first field called ``name`` as a string, or null if empty or absent."""
        headers = (layout.names or [] for layout in self.layouts)
        positions = [names.index(name) if name in names else -1 for names in headers]
        return F.nullif(
            unquote(F.get("fields", self.by_layout(positions, "int"))), F.lit("")
        )

    def split(self, lines: DataFrame) -> DataFrame:
        """Add ``line_text``, its parsed ``fields`` and a ``whole`` flag for complete records."""
        field_count = self.by_layout(
            [layout.field_count for layout in self.layouts], "int"
        )
        fields = split_fields(F.col("line_text"))
        parsed = with_columns_once(
            lines.withColumn("line_text", _line_text()), {"fields": fields}
        )
        is_complete = (F.array_size("fields") == field_count) & (
            F.col("line_text") != ""
        )
        return parsed.withColumn("whole", F.coalesce(is_complete, F.lit(False)))

    def mend(self, fragments: DataFrame) -> DataFrame:
        """Reassemble complete multiline records from the lines in ``fragments``.

        Every span from one line with unbalanced quotes to the next is a candidate, so a line
        truncated inside quotes cannot corrupt later records. Quotes are counted per block, so even
        a file containing only multiline records is processed in parallel. Text is aggregated only
        for spans with both boundary lines and no gaps.
        """
        unbalanced = F.col("odd")
        sort_keys = ["block", "serial"]
        block_keys = ["file_uri", "block"]
        flagged = fragments.withColumn("odd", has_unbalanced_quotes().cast("int"))
        span_offset = running_total("odd", ["file_uri"], "block") - unbalanced
        block_counts = flagged.groupBy(*block_keys).agg(F.sum(unbalanced).alias("odd"))
        prev_serial = F.lag("serial").over(
            Window.partitionBy(*block_keys).orderBy("serial")
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct(*sort_keys, "raw")))
        span_keys = ["file_uri", "layout", "stretch"]
        span_lines = (
            flagged.join(
                block_counts.select(*block_keys, span_offset.alias("earlier")),
                block_keys,
            )
            .withColumn("apart", F.col("serial") > prev_serial + 1)
            .withColumn(
                "opened", F.col("earlier") + running_total("odd", block_keys, "serial")
            )
            .withColumn(
                "stretch", F.explode(F.sequence(F.col("opened") - unbalanced, "opened"))
            )
            .filter("stretch > 0")
        )
        contiguous_spans = (
            span_lines.groupBy(*span_keys)
            .agg(
                F.sum(unbalanced).alias("ends"),
                F.count_if(F.expr("apart AND stretch = opened - odd")).alias("gaps"),
            )
            .filter("ends = 2 AND gaps = 0")
        )
        reassembled = (
            span_lines.join(contiguous_spans, span_keys, "left_semi")
            .groupBy(*span_keys)
            .agg(F.array_join(sorted_lines["raw"], "\n").alias("raw"))
        )
        return self.split(reassembled).filter("whole")

    def records(self, multiline: bool = True) -> DataFrame:
        """Return all complete records with their ``fields`` and ``file_uri``, excluding headers."""
        parsed = self.split(self.lines)
        columns = ["file_uri", "layout", "line_text", "fields"]
        records = parsed.filter("whole").select(*columns)
        if multiline:
            reassembled = self.mend(
                checkpoint(parsed.filter("NOT whole").select(*LINE_COLUMNS))
            )
            records = records.union(reassembled.select(*columns))
        header = self.by_layout(
            [layout.header_text for layout in self.layouts], "string"
        )
        return records.filter(F.col("line_text") != header)


def open_folder_parts(
    spark: SparkSession, folders: Iterable[str]
) -> dict[str, list[CsvFolder]]:
    """Map each folder or Hadoop glob to its parts, opening overlaps once as a shared part."""
    parts = {folder: [] for folder in folders}
    single_group = {tuple(parts): list(parts)}
    groups = filesystem.group_matches(spark, parts) if len(parts) > 1 else single_group
    for matching_folders, paths in groups.items():
        # Empty parts are allowed as long as each folder has at least one non-empty part.
        with suppress(FileNotFoundError):
            part = CsvFolder.open(spark, paths)
            for folder in matching_folders:
                parts[folder].append(part)
    for folder, folder_parts in parts.items():
        if not folder_parts:
            raise FileNotFoundError(f"no CSV file with a header in {folder}")
    return parts


def read_csv_folder(
    spark: SparkSession, folder: str, multiline: bool = True
) -> DataFrame:
    """Read all CSV files under ``folder`` as strings, resolving columns by each file's header.

    Headers may differ in column order, case and which columns are present. Names are lowercased,
    and empty fields and missing columns are null. Lines with malformed quoting or the wrong field
    count are dropped. If ``multiline`` is false, multiline records are dropped too.
    """
    source = CsvFolder.open(spark, folder)
    return source.records(multiline).select(
        *(source.field(name).alias(name) for name in source.names)
    )
