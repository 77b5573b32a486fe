"""Spark session setup and management of intermediate results in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    _LISTING_PARALLELISM_KEY: "64",
    # The next two settings let streaming micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_intermediate_tables: ContextVar[list[str]] = ContextVar("created_steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or return the active one."""
    builder = SparkSession.builder.appName("caseloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core within the block. Spark defaults to one task per file in a batch."""
    return temporary_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseloom-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On success, delete the intermediate tables created directly by ``materialize`` within the block."""
    table_folders: list[str] = []
    token = _intermediate_tables.set(table_folders)
    try:
        yield
    finally:
        _intermediate_tables.reset(token)
    for folder in table_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def removes_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on success, since they may contain personal data.

    The job must return a stored table.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with short_lived_steps(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed once and survives executor loss.

    Downstream steps benefit from column pruning, and Spark plans their joins using the table's actual size.
    """
    folder = new_work_folder(df.sparkSession, "step")
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    _intermediate_tables.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created.

    Shuffle files are deleted after each step, so peak shuffle disk usage is that of the largest step, not the total.
    """
    caller_context = copy_context()
    with short_lived_steps(spark), temporary_setting(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ):
        return caller_context.run(materialize, build_df())


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Cheaper than ``materialize`` when all columns are read back, as in iterative algorithms."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
