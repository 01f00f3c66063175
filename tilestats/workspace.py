"""Cluster utilities for shared storage that survives executor loss, and for parallelizing work across all cores."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tilestats.filesystem import Folder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 3

# Rows that one task can repeatedly sort or aggregate in a few hundred MB, assuming a few dozen numeric columns.
ROWS_PER_TASK = 250_000

Store = Callable[..., DataFrame]

_temp_store: ContextVar[Store | None] = ContextVar("short_lived_store", default=None)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tilestats-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return ``target`` if provided, otherwise a unique path in the shared directory that ends in ``name``."""
    if target:
        return str(target).rstrip("/")
    path = f"{shared_folder(spark)}/output-{uuid.uuid4().hex}/{name}"
    log.info("No target was given; writing to %s", path)
    return path


def _written(df: DataFrame, path: str, options: Mapping[str, str] | None) -> DataFrame:
    df.write.option("parquet.enable.dictionary", False).options(
        **(options or {})
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Only the caller that enabled it disables it on exit."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def fine_splits(spark: SparkSession) -> Iterator[None]:
    """Read files with several input splits per core in this context, unless the session already sets a minimum.

    Rows from the same slice or arrival period are colocated, and Spark packs a table's largest files into the same
    splits. With one split per core, either would skew most of the work onto a few cores.
    """
    was_unset = spark.conf.get(_SPLITS_SETTING, None) is None
    if was_unset:
        spark.conf.set(
            _SPLITS_SETTING, _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SPLITS_SETTING)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared directory for the lifetime of the application.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it is columnar, and Spark plans downstream
    joins using its actual size, so only small results are broadcast. Dictionary encoding is disabled to speed up writes
    and keep the on-disk size closer to the in-memory size.
    """
    if store := _temp_store.get():
        return store(df, options)
    shared_dir = Folder(df.sparkSession, shared_folder(df.sparkSession))
    return _written(
        df, f"{shared_dir.path}/{shared_dir.temporary_subfolder()}/rows", options
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Each table's shuffle files are cleaned up as soon as it is written, so a multi-step job only needs disk space for
    its largest step. Any result used outside the context must be materialized first.
    """
    shared_dir = Folder(spark, shared_folder(spark))
    with shared_dir.scratch_subfolder() as scratch_subdir:

        def materialize_temp(
            df: DataFrame, options: Mapping[str, str] | None = None
        ) -> DataFrame:
            with _shuffle_cleanup(spark):
                return _written(
                    df,
                    f"{shared_dir.path}/{scratch_subdir}/{uuid.uuid4().hex}",
                    options,
                )

        yield materialize_temp


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete this context's :func:`materialize` output on exit, for callers that write their own results."""
    with scratch(spark) as store:
        token = _temp_store.set(store)
        try:
            yield
        finally:
            _temp_store.reset(token)


def run_concurrently(
    spark: SparkSession, job: Callable, arguments: Iterable[tuple]
) -> list:
    """Run independent Spark jobs concurrently in the caller's job group. Wait for all of them, even if one fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *job_args)
            for job_args in arguments
        ]
    return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the core count, raised on a cluster to the shuffle partition count as executors may still be starting."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local_mode(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores.

    Spark sizes partitions by bytes, which gives too few tasks for rows that are about to be exploded or are expensive
    to process, such as a boundary layer that fits in one input split but expands into millions of edges.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def in_bounded_tasks(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition ``row_count`` rows by ``keys``, targeting at most about ``ROWS_PER_TASK`` rows per partition.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle partition count. Sorting
    the rows repeatedly or grouping them by all columns needs many times that size in memory.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(row_count / ROWS_PER_TASK)), *keys)
