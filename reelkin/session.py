"""SparkSession setup for the CLI, and helpers for running jobs on any session."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Upper bound on the task count. Beyond it, each task processes multiple work units sequentially.
MAX_TASKS = 100_000
# Arrow batch size for sending large rows to Python workers.
ARROW_BATCH_BYTES = 2_000_000

_OPTIONS_LOCK = threading.RLock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default config, extended or overridden by ``options``."""
    conf = {**DEFAULT_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("reelkin").config(map=conf).getOrCreate()


def round_up_to_core_multiple(spark: SparkSession, task_count: float) -> int:
    """Round a task count up to a multiple of the core count, so no core idles in the last wave."""
    core_count = spark.sparkContext.defaultParallelism
    return core_count * max(1, math.ceil(task_count / core_count))


def set_default_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already has one configured."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_thread_context(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set runtime config options, restoring the previous values on exit."""
    with _OPTIONS_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in options}
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
