"""I/O for CSV files with headers: the zone lookup, raw lines and result exports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.functions.numbers import parse_integer
from cabstand.operators.counting import running_total
from cabstand.operators.frames import quote_identifier
from cabstand.operators.materialize import broadcast_if_small, staged
from cabstand.sources import filesystem

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps zone lookup headers to the library's column names.
ZONE_HEADERS = {
    "LocationID": "locationid",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a common header. Without a ``schema``, all columns are strings.

    Each file's header is validated, so mismatched columns fail the read instead of being
    mislabelled. Empty fields are null. ``multiline`` allows line breaks inside quoted fields,
    but prevents Spark from splitting a file across tasks.
    """
    return spark.read.csv(
        path, schema=schema, multiLine=multiline, enforceSchema=False, **_DIALECT
    )


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a DataFrame as CSV in parallel, one file per task. Fails if ``path`` exists.

    ``options``, such as ``compression``, are passed to the DataFrameWriter.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.options(**options).csv(path, mode="errorifexists", **_DIALECT)


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a small or aggregated DataFrame as one sorted CSV file. Fails if ``path`` exists."""
    write_csv(df.coalesce(1).sortWithinPartitions(*order_by), path)


@contextmanager
def numbered_lines(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield raw lines under ``folder`` as ``file_path``, 1-based ``line_no`` and ``line_text``.

    Paths are relative to the folder. The text is read once and staged until the context exits.
    """
    raw_lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    prefix = (
        unquote(urlsplit(filesystem.full_uri(spark, folder)).path).rstrip("/") + "/"
    )
    with staged(raw_lines) as lines:
        yield _number_lines(lines, prefix)


def _number_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Number lines per file, offsetting each block by the line count of the preceding blocks."""
    blocks = lines.groupBy("file_uri", "block").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    line_offset = running_total("size", ["file_uri"], "block") - F.col("size")
    path = F.url_decode(
        F.replace(F.parse_url("file_uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    blocks = blocks.select(
        "file_uri",
        "block",
        F.substr(path, F.lit(len(prefix) + 1)).alias("file_path"),
        (line_offset - F.col("first") + 1).alias("shift"),
    )
    return lines.join(broadcast_if_small(blocks), ["file_uri", "block"]).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup by header name and validate that each zone has a unique integer ID.

    Duplicate IDs would fan out trips in every join. ``N/A`` and ``Unknown`` are kept as strings.
    """
    raw_zones = read_csv(spark, path, multiline=True)
    columns = {name.lower(): quote_identifier(name) for name in raw_zones.columns}
    missing = [header for header in ZONE_HEADERS if header.lower() not in columns]
    if missing:
        raise ValueError(f"zone lookup {path} lacks the columns {missing}")
    zones = raw_zones.select(
        *(
            F.col(columns[header.lower()]).alias(name)
            for header, name in ZONE_HEADERS.items()
        )
    ).withColumn("locationid", parse_integer(F.col("locationid"), "bigint"))

    id_counts = zones.groupBy("locationid").count()
    invalid_row = id_counts.filter(
        (F.col("count") > 1) | F.col("locationid").isNull()
    ).first()
    if invalid_row and invalid_row.locationid is None:
        raise ValueError(f"zone lookup {path} has a row without a whole LocationID")
    if invalid_row:
        raise ValueError(
            f"zone lookup {path} repeats LocationID {invalid_row.locationid}"
        )
    return zones
