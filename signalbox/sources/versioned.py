"""A versioned Parquet table that supports reads during writes.

Overwriting Parquet in place briefly empties the table, and a failure at that point loses the data. Instead,
each commit writes to a new subfolder and then writes a small JSON manifest that maps each partition to its
current subfolder. Only one writer is supported at a time; a write fails if another writer commits first.
"""

import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from signalbox.operators.groups import task_count
from signalbox.schemas import parse_column_types
from signalbox.sources.folders import HadoopFolder, create_empty_df

# The folder name that Spark uses for a null or empty partition value.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# One task's small files add up to at most Spark's default split size of 128 MB.
SMALL_FILE_BYTES, FILES_PER_TASK = 1 << 20, 128
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def get_partition_values(df: DataFrame, *columns: str) -> set[str]:
    """Return the distinct partitions in ``df``, each identified by its ``columns`` values joined with slashes."""
    distinct_rows = (
        df.select(*(F.col(column).cast("string") for column in columns))
        .distinct()
        .collect()
    )
    return {"/".join(value or "" for value in row) for row in distinct_rows}


def _parse_partition_value(name: str) -> str:
    value = unquote(name.split("=", 1)[1])
    return "" if value == _NO_VALUE else value


class VersionedTable:
    """A table with a declared schema that is overwritten in full or by partition.

    The last ``keep_versions`` versions written by this instance are retained, and its older ones are
    deleted. Files from earlier runs are never modified or deleted.

    Spark sizes write tasks by bytes, so a single task can end up writing thousands of tiny partitions. For
    such tables, set ``spread_by`` to range-partition the write on those columns across all cores. Reads have
    the opposite problem, one task per few files, so these tables' small files are listed and read in batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | Sequence[str] | None = None,
        spread_by: Sequence[str] = (),
        keep_versions: int = 10,
    ):
        self.columns = list(parse_column_types(schema))
        self.partition_by = (
            [partition_by]
            if isinstance(partition_by, str)
            else list(partition_by or ())
        )
        self._spark = spark
        self._schema = schema
        self._data = HadoopFolder(spark, path)
        self._notes = HadoopFolder(spark, f"{self._data.path}/_versions")
        self._spread_by = spread_by
        self._keep_versions = keep_versions
        self._own_folders: set[str] = set()
        self._own_versions: deque[tuple[str, set[str]]] = deque()

    def _current(self) -> dict:
        manifest_names = self._notes.names()
        return (
            self._notes.read_note(manifest_names[-1])
            if manifest_names
            else {"version": 0, "folders": {}, "properties": {}}
        )

    def exists(self) -> bool:
        return self._current()["version"] > 0

    def properties(self) -> dict:
        """Return the table properties committed with the data."""
        return self._current()["properties"]

    def stored_columns(self) -> list[str]:
        """Return the columns of the latest commit, or an empty list if the table was never written."""
        return self._current().get("columns", [])

    def partitions(self) -> set[str]:
        return set(self._current()["folders"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``. A table that was never written is empty."""
        folders = self._current()["folders"]
        selected_partitions = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        if not selected_partitions:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        paths = [
            f"{self._data.path}/{folders[partition]}"
            for partition in sorted(selected_partitions)
        ]
        df = (
            self._read_in_batches(reader, paths)
            if self._spread_by
            else reader.parquet(*paths)
        )
        if string_columns := [
            column
            for column in self.partition_by
            if parse_column_types(self._schema)[column] == "string"
        ]:
            df = df.fillna("", string_columns)
        return df.select(*self.columns)

    def _read_in_batches(
        self, reader: DataFrameReader, paths: Sequence[str]
    ) -> DataFrame:
        """Coalesce small files on read. Large files keep Spark's splits so no task gets an entire large partition."""
        conf = self._spark.conf
        num_tasks = task_count(self._spark, len(paths), FILES_PER_TASK)
        original_parallelism = conf.get(LISTING_TASKS_SETTING)
        conf.set(LISTING_TASKS_SETTING, min(num_tasks, int(original_parallelism)))
        try:
            df = reader.parquet(*paths)
        finally:
            conf.set(LISTING_TASKS_SETTING, original_parallelism)
        is_small_file = F.col("_metadata.file_size") <= SMALL_FILE_BYTES
        return (
            df.filter(is_small_file)
            .coalesce(num_tasks)
            .union(df.filter(~is_small_file))
        )

    def replace(self, df: DataFrame, clear: Iterable[str] = (), **properties) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``."""
        current = self._current()
        version = current["version"] + 1
        cleared_partitions = set(clear)
        folders = {
            partition: folder
            for partition, folder in current["folders"].items()
            if partition not in cleared_partitions
        }
        folders |= self._write(
            df.select(*self.columns), f"commit={version}-{uuid.uuid4().hex[:12]}"
        )
        if self._current()["version"] != current["version"]:
            raise OSError(f"another writer changed {self._data.path} during this write")
        manifest_name = f"{version:012d}.json"
        manifest = {"version": version, "columns": self.columns, "folders": folders}
        self._notes.write_note(
            manifest_name, manifest | {"properties": current["properties"] | properties}
        )
        self._own_versions.append((manifest_name, set(folders.values())))
        self._drop_own_old_versions()

    def _write(self, df: DataFrame, commit_folder: str) -> dict[str, str]:
        writer = (
            self._arranged(df).write.partitionBy(*self.partition_by)
            if self.partition_by
            else df.write
        )
        writer.parquet(f"{self._data.path}/{commit_folder}")
        leaf_folders = [commit_folder]
        for _ in self.partition_by:
            leaf_folders = [
                f"{parent}/{name}"
                for parent in leaf_folders
                for name in self._data.names(parent)
            ]
        self._own_folders |= {commit_folder, *leaf_folders}
        return {
            "/".join(map(_parse_partition_value, leaf.split("/")[1:])): leaf
            for leaf in leaf_folders
        }

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self._spread_by:
            return df.repartitionByRange(
                self._spark.sparkContext.defaultParallelism, *self._spread_by
            )
        return df.hint("rebalance", *self.partition_by)

    def _drop_own_old_versions(self) -> None:
        if len(self._own_versions) <= self._keep_versions:
            return
        manifest_name, _ = self._own_versions.popleft()
        self._notes.remove(manifest_name)
        referenced_folders = set().union(
            *(folders for _, folders in self._own_versions)
        )
        referenced_folders |= {folder.split("/")[0] for folder in referenced_folders}
        for folder in self._own_folders - referenced_folders:
            self._data.remove(folder)
        self._own_folders &= referenced_folders
