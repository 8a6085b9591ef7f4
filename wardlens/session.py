"""Create a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 6

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report generates more classes than the 100 cached by default, and the next one reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders force generated code to be recompiled for tasks and streams.
    "spark.sql.artifact.isolation.enabled": "false",
}

Result = TypeVar("Result")


def build_session(app_name: str = "wardlens") -> SparkSession:
    """Get or create the CLI's session. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``compute`` across threads: the first caller runs it while any others block."""
    lock, cached_compute = Lock(), cache(compute)

    def get_or_compute() -> Result:
        with lock:
            return cached_compute()

    return get_or_compute


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the jobs concurrently, so that a job's small final stages don't leave the cluster idle.

    The jobs inherit the caller's job group and tags, so cancelling those cancels the jobs too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
