"""SparkSession utilities. The library works with any session; the CLI builds its own."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a column expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with skew handling enabled. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("cabstand")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def copy_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with the context and config of ``spark``, falling back to ``defaults``."""
    session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        # Cluster-level configs cannot be set at runtime, but are already shared across sessions.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[Future]:
    """Run ``action`` in a background thread and wait for it to finish when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Concurrently run actions too small to saturate the cluster, and return their results."""
    # Wrap each action separately so every thread gets its own copy of Spark's local properties.
    wrapped = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        return list(pool.map(lambda action: action(), wrapped))
