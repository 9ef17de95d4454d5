"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Split skewed join partitions even if the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages and documents are large, and Arrow batches are held off-heap in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

NEW_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8

# Target compressed input size (scan or shuffle) for tasks that must hold all their rows in memory.
SMALL_TASK_BYTES = 8 << 20
TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply the default job settings without overriding values already set on the session."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily cap partition size and request at least `min_partitions` for scans and shuffles.

    Spark sizes tasks by compressed bytes, but short, repetitive rows need many times that much
    memory in a sort. Session settings that already produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), SMALL_TASK_BYTES)
        for key in TASK_SIZE_CONFIG_KEYS
    }
    n_scan_tasks = (
        spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    settings[MIN_SCAN_PARTITIONS_KEY] = max(int(n_scan_tasks), min_partitions)
    settings["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), min_partitions
    )
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Master, memory and partition counts are left to the launcher."""
    config = NEW_SESSION_DEFAULTS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    apply_job_defaults(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
