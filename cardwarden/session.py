"""Session settings, shared working folders and concurrent Spark jobs."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardwarden.sources.folders import Folder

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tables and intermediate files hold mostly IDs and names, which Snappy compresses poorly.
PARQUET_CODEC = "zstd"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("cardwarden").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at one task per core. By default, Spark runs one per path."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key, min(int(original_value), spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def _temporary_defaults(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE choose a shuffled hash join when every partition on one side is small."""
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return _temporary_defaults(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": threshold}
    )


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = os.path.join(tempfile.gettempdir(), "cardwarden")
    return Folder(spark, checkpoint_dir).make_temporary(f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared working folder and read them back.

    This truncates the lineage of a reused DataFrame, and the result survives executor loss.
    """
    spark = rows.sparkSession
    path = f"{create_work_folder(spark, label)}/rows"
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
