"""SparkSession setup, library configuration, and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Performance tuning for wide plans (about 200 columns) and long runs. Does not affect results.
TUNING_CONFIG = {
    # The JVM does not JIT-compile methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cache generated classes and share them with streaming queries so each is compiled once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing column call sites and building verbose plan descriptions slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class Setting:
    """An integer library setting that is read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across several tasks.
HOT_KEY_ROWS = Setting("spark.crisol.hotKeyRows", 10_000)

# Broadcast threshold, applied to the measured size of tables that grow with the data.
BROADCAST_BYTES = Setting("spark.crisol.broadcastBytes", 64 * 2**20)

# Bucket count for new product tables. It is fixed once the table is created.
BUCKETS = Setting("spark.crisol.buckets", 16)


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("crisol")
    return builder.config(map={**TUNING_CONFIG, **(config or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so that small jobs do not leave the cluster idle.

    Each job inherits the caller's job group and is cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
