"""Spark session setup for the CLI, and helpers that work with any session."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect query plans and logging, never results.
DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing bronze text costs far more than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The jobs run many similar plans; these settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

MAX_CONCURRENT_JOBS = 8
PARSE_PARTITIONS = "spark.hearthmart.parsePartitions"

_BYTE_UNITS = "bkmgtp"
_BYTE_SIZE = re.compile(rf"\s*(-?\d+)([{_BYTE_UNITS}]?)")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("hearthmart").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    number, unit = _BYTE_SIZE.match(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit or "b")


def repartition_for_parsing(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition JSON rows to the partition count configured in `PARSE_PARTITIONS`; a no-op if it is unset.

    Parsing costs far more than shuffling, so this helps when the input has fewer partitions than there are cores.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(num_partitions), unique_key) if num_partitions else df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return list(map(action, items))
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the action once per item: threads must not share one copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
