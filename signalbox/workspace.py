"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from signalbox.sources.folders import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder, which ends with the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="signalbox-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/signalbox/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    A checkpoint inherits its plan's size estimate, which every join multiplies, whereas files give the optimizer
    accurate size statistics. That matters in loops, and for results that may be small enough to broadcast.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "step"))


class LoopState:
    """State of an iterative job, stored as in :func:`materialize_to_parquet`.

    Writing an iteration deletes the previous iteration's files.
    """

    def __init__(self, spark: SparkSession):
        self._folder = HadoopFolder(spark, new_scratch_path(spark, "loop"))
        self._passes = 0

    def replace(self, rows: DataFrame) -> DataFrame:
        materialized_df = _write_and_reload(rows, f"{self._folder.path}/{self._passes}")
        if self._passes:
            self._folder.remove(str(self._passes - 1))
        self._passes += 1
        return materialized_df


class MaterializedUnion:
    """Union of one or more DataFrames, written sequentially to Parquet and partitioned by their index, ``part``."""

    def __init__(
        self,
        spark: SparkSession,
        parts: Iterable[DataFrame],
        rows_per_file: int | None = None,
    ):
        self._folder = HadoopFolder(spark, new_scratch_path(spark, "parts"))
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        for part_index, part_df in enumerate(parts):
            part_df.write.options(**options).parquet(
                f"{self._folder.path}/part={part_index}", compression="zstd"
            )
        self._count = part_index + 1
        self.rows = spark.read.schema(part_df.schema).parquet(self._folder.path)

    def drain(self) -> Iterator[int]:
        """Yield each partition index, deleting that partition's files when the iterator advances."""
        for part_index in range(self._count):
            yield part_index
            self._folder.remove(f"part={part_index}")

    def remove(self) -> None:
        for part_index in range(self._count):
            self._folder.remove(f"part={part_index}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each action completes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
