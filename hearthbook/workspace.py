"""Helpers for materializing intermediate results that survive executor loss and running independent writes concurrently."""

import os
import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from hearthbook.errors import ConfigError, InputError
from hearthbook.sources.files import Location, ScratchDirectory

_JOB_SCRATCH_DIRS: ContextVar[list[ScratchDirectory]] = ContextVar("job_folders")


def create_scratch_dir(spark: SparkSession) -> ScratchDirectory:
    """Create a scratch directory under `spark.checkpoint.dir`, which is accessible to every executor."""
    return ScratchDirectory(Location(spark, _get_checkpoint_dir(spark)))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ConfigError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating their lineage.

    The files are kept until the enclosing `job_scratch` exits or, if there is none, until the application ends.
    """
    return _write_and_reload(
        rows, _create_job_scratch_dir(rows.sparkSession), partition_by
    )


def materialize_in_partitions(rows: DataFrame, max_partition_rows: int) -> DataFrame:
    """Materialize with at most `max_partition_rows` rows per partition, regardless of compression, without a shuffle.

    Spark packs files into partitions by size. The result belongs to a separate session whose file open cost equals
    the maximum partition size, so it is meant to be read on its own rather than joined.
    """
    scratch_dir = _create_job_scratch_dir(rows.sparkSession)
    read_session = rows.sparkSession.newSession()
    rows.write.mode("append").option("maxRecordsPerFile", max_partition_rows).parquet(
        scratch_dir.path
    )
    read_session.conf.set(
        "spark.sql.files.openCostInBytes",
        read_session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return read_session.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_outcome(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch files."""
    scratch_dir = _create_job_scratch_dir(spark)
    with job_scratch():
        return _write_and_reload(job(), scratch_dir)


def _create_job_scratch_dir(spark: SparkSession) -> ScratchDirectory:
    scratch_dir = create_scratch_dir(spark)
    _JOB_SCRATCH_DIRS.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def job_scratch() -> Iterator[None]:
    """On exit, delete the files that `materialize` wrote within the `with` block or decorated job."""
    scratch_dirs: list[ScratchDirectory] = []
    token = _JOB_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _JOB_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so that streams do not accumulate scratch files."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    try:
        yield _write_and_reload(rows, scratch_dir)
    finally:
        scratch_dir.discard()


def _write_and_reload(
    rows: DataFrame, scratch_dir: ScratchDirectory, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(scratch_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        # Populate the cache first, or concurrent actions would each compute the rows on whichever executors they use.
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def distribute_package(spark: SparkSession) -> None:
    """Add this package's parent directory to the Python workers' PYTHONPATH, in case the package is not installed."""
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `InputError` if it has more than `max_rows` rows."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise InputError(f"more than {max_rows} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, at most `at_once` at a time (default: all), and return their results.

    All actions finish before any exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
