"""Spark runtime utilities: session setup, shared storage, checkpointing and caching."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopclock.sinks.folders import remove_dir, remove_dir_on_exit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    # Clean up unreferenced checkpoints so they don't fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans. Avoid per-session class loaders so each compiles only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# The default state store keeps all streaming state on the heap, which only suits single-machine workloads.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the jobs. Any other session works too; cluster settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("shopclock")
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if not is_local_mode(spark) and spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopclock-"))
    return sc.getCheckpointDir()


def generate_run_dir(spark: SparkSession, job: str) -> str:
    """Generate a unique path in the shared directory, for jobs without an explicit output directory."""
    return f"{shared_folder(spark).rstrip('/')}/shopclock/{job}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so downstream steps can recover from executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that lasts until the application exits.

    A plain :func:`checkpoint` keeps the optimizer's size estimate. A table exposes its actual size, so
    Spark can decide whether to broadcast it, and it supports column pruning.
    """
    return IterationCheckpoint().advance(rows)


class IterationCheckpoint:
    """Iteration state stored as a table in the shared directory. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the new state. They may derive from the previous state, which is then deleted."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, generate_run_dir(spark, "step")
        rows.write.parquet(self._path)
        remove_dir_on_exit(spark, self._path)
        if previous_path:
            remove_dir(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(self._path)


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it when the block exits."""
    path = generate_run_dir(spark, job)
    try:
        yield path
    finally:
        remove_dir(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist them when the block exits."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
