"""Executor-side reads and writes of whole objects in a bucket or directory.

Spark's writers choose their own file names and its readers skip hidden and empty files, so tasks use
Arrow's file systems, which support local and mounted directories, S3, GCS and HDFS.
"""

import logging
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from signalbox.workspace import checkpoint_df

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# "" and "." are invalid directory names, so prefix these key segments with "%", as well as any that already look escaped.
_RESERVED_SEGMENT_PATTERN = re.compile(r"(?<![^/])(%*\.?)(?![^/])")
_ESCAPED_SEGMENT_PATTERN = re.compile(r"(?<![^/])%(%*\.?)(?![^/])")


class Bucket:
    """A storage client for accessing a bucket or directory from a Spark task."""

    def __init__(self, location: str):
        self._fs, self._root = fs.FileSystem.from_uri(location)

    def _path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError("a '..' in the key would leave the bucket")
        return f"{self._root.rstrip('/')}/{_RESERVED_SEGMENT_PATTERN.sub(r'%\1', key)}"

    def keys(self) -> list[str]:
        entries = self._fs.get_file_info(fs.FileSelector(self._root, recursive=True))
        return [
            _ESCAPED_SEGMENT_PATTERN.sub(r"\1", posixpath.relpath(e.path, self._root))
            for e in entries
            if e.is_file
        ]

    def open(self, key: str) -> pa.NativeFile:
        return self._fs.open_input_stream(self._path(key), compression=None)

    def open_range(self, key: str, start: int, size: int) -> pa.NativeFile:
        return self._fs.open_input_file(self._path(key)).get_stream(start, size)

    def size(self, key: str) -> int | None:
        return self._fs.get_file_info(self._path(key)).size

    def get(self, key: str) -> bytes:
        with self.open(key) as stream:
            return stream.read()

    def put(self, key: str, content: bytes) -> None:
        if (
            self._fs.get_file_info(self._path(key)).size != len(content)
            or self.get(key) != content
        ):
            self.write(key, [content])

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        path = self._path(key)
        # Object store writes are atomic; local and HDFS writes need a temporary file and a rename.
        needs_rename = self._fs.type_name in ("local", "hdfs")
        write_path = (
            f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
            if needs_rename
            else path
        )
        if needs_rename:
            self._fs.create_dir(posixpath.dirname(path))
        with self._fs.open_output_stream(
            write_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(chunks)
        if needs_rename:
            self._fs.move(write_path, path)


def resolve_location(location: str) -> str:
    """Return ``location`` as a URI or absolute path, so it resolves identically on every executor."""
    return location if urlsplit(location).scheme else os.path.abspath(location)


def put_objects(objects_df: DataFrame, location: str) -> DataFrame:
    """Write each row's ``content`` to its ``object_key``; one failed write does not stop the others.

    Returns all columns except ``content``, plus ``error``, which is null on success. Existing objects are
    overwritten unless their content is identical, so task retries are idempotent.
    """
    location = resolve_location(location)
    passthrough_schema = objects_df.drop("content").schema

    def try_put(bucket: Bucket, key: str, content: bytes) -> str | None:
        try:
            bucket.put(key, content)
        except (OSError, ValueError) as error:
            return str(error)
        return None

    def put_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(location)
        for batch in batches:
            pairs = zip(batch["object_key"], batch["content"])
            errors = [
                try_put(bucket, key.as_py(), content.as_py()) for key, content in pairs
            ]
            yield batch.drop_columns("content").append_column(
                "error", pa.array(errors, pa.string())
            )

    results_df = checkpoint_df(
        objects_df.mapInArrow(
            put_batches, f"{passthrough_schema.toDDL()}, error string"
        )
    )
    if failure_count := results_df.filter("error IS NOT NULL").count():
        logging.getLogger(__name__).error(
            "%d objects could not be stored in %s", failure_count, location
        )
    return results_df


def list_objects(spark: SparkSession, location: str) -> DataFrame:
    """List every ``object_key`` under ``location``, repartitioned for parallel fetching."""
    keys_table = pa.table(
        {"object_key": pa.array(Bucket(resolve_location(location)).keys(), pa.string())}
    )
    return spark.createDataFrame(keys_table).repartition(
        spark.sparkContext.defaultParallelism
    )


def fetch_objects(keys_df: DataFrame, location: str) -> DataFrame:
    """Add the ``content`` stored under each row's ``object_key``. Each task loads one object at a time."""
    location = resolve_location(location)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(location)
        for batch in batches:
            for row_index, key in enumerate(batch["object_key"].to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([bucket.get(key)], pa.binary())
                )

    return keys_df.mapInArrow(
        fetch_batches, f"{keys_df.schema.toDDL()}, content binary"
    )
