"""File system operations that the Spark DataFrame API does not provide.

They use the Hadoop FileSystem API with the session's configuration, so they support any path that
Spark can read. Existing files are never overwritten.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of ``path``, as Spark reports it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def group_matches(
    spark: SparkSession, patterns: Iterable[str]
) -> dict[tuple[str, ...], list[str]]:
    """Expand Hadoop glob patterns and group the paths by the patterns that match them.

    Glob characters in each path are escaped. Paths nested under another match of the same pattern
    are skipped.
    """
    patterns_by_path = defaultdict(list)
    groups = defaultdict(list)
    for pattern in patterns:
        paths = set(glob(spark, pattern))
        for path in sorted(paths):
            if paths.isdisjoint(
                path[: slash.start()] for slash in re.finditer("/", path)
            ):
                patterns_by_path[path].append(pattern)
    for path, matching_patterns in patterns_by_path.items():
        groups[tuple(matching_patterns)].append(
            re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
        )
    return groups


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    try:
        stream = fs.create(hadoop_path, False)
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise
    with closing(stream):
        stream.write(text.encode())


def read_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove_work_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only use on one the caller named and created in this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        remove_work_folder(spark, temp_dir)
