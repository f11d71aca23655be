"""Read and write named CSV files in a bucket or directory. I/O is streamed, so no file has to fit in memory."""

import io
import itertools
import sys
import uuid
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.sources.objects import Bucket, resolve_location
from signalbox.workspace import checkpoint_df, new_scratch_path

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINE_END = b"\r\n"
_RECORDS_PER_BATCH = 10_000
_COPY_BYTES = 8 << 20
_BYTE_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))


def write_csv_files(records_df: DataFrame, location: str) -> DataFrame:
    """Write each ``record`` to the file ``object_key``, ``is_header`` row first. Existing files are overwritten.

    Tasks sort and encode part files in the shared scratch directory, then one task per file concatenates the bytes.
    Returns each ``object_key`` with the byte ``ranges`` of its parts, which are aligned to record boundaries.
    """
    location, num_partitions = (
        resolve_location(location),
        records_df.sparkSession.sparkContext.defaultParallelism,
    )
    scratch_path = resolve_location(
        new_scratch_path(records_df.sparkSession, "csv-parts")
    )

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch_bucket = Bucket(scratch_path)
        for (key, partition_id), rows in itertools.groupby(
            _iter_rows(batches, "object_key", "place", "record"), itemgetter(0, 1)
        ):
            part_name = uuid.uuid4().hex
            scratch_bucket.write(
                part_name, (record.encode() + _LINE_END for _, _, record in rows)
            )
            yield pa.record_batch(
                [[key], [partition_id], [part_name]], ["object_key", "place", "part"]
            )

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(location)
        scratch_bucket = Bucket(scratch_path)
        for key, rows in itertools.groupby(
            _iter_rows(batches, "object_key", "part"), itemgetter(0)
        ):
            part_names = [name for _, name in rows]
            bucket.write(
                key,
                (
                    block
                    for name in part_names
                    for block in _iter_blocks(scratch_bucket, name)
                ),
            )
            sizes = [scratch_bucket.size(name) for name in part_names]
            ranges = [
                {"start": end - size, "size": size}
                for end, size in zip(itertools.accumulate(sizes), sizes)
            ]
            yield pa.record_batch(
                [[key], pa.array([ranges], _BYTE_RANGES_TYPE)], ["object_key", "ranges"]
            )

    sort_cols = ["object_key", ~records_df.is_header, "record"]
    sorted_df = records_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    with_partition_id_df = sorted_df.withColumn("place", F.spark_partition_id())
    parts_df = checkpoint_df(
        with_partition_id_df.mapInArrow(
            write_parts, "object_key string, place long, part string"
        )
    )
    parts_by_file_df = parts_df.repartition(
        num_partitions, "object_key"
    ).sortWithinPartitions("object_key", "place")
    schema = "object_key string, ranges array<struct<start: long, size: long>>"
    return checkpoint_df(parts_by_file_df.mapInArrow(concatenate_parts, schema))


def read_csv_files(files_df: DataFrame, location: str) -> DataFrame:
    """Read each raw ``record`` from each ``object_key``, skipping the header and preserving quoted newlines.

    ``files_df`` is the output of :func:`write_csv_files`. A file's byte ranges are read in parallel.
    """
    location, num_partitions = (
        resolve_location(location),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(location)
        for key, start, size in _iter_rows(batches, "object_key", "start", "size"):
            with io.BufferedReader(bucket.open_range(key, start, size)) as lines:
                data_records = itertools.islice(
                    _iter_records(lines), 0 if start else 1, None
                )
                for records in itertools.batched(data_records, _RECORDS_PER_BATCH):
                    yield pa.record_batch(
                        [pa.repeat(key, len(records)), pa.array(records)],
                        ["object_key", "record"],
                    )

    ranges_df = files_df.select(
        "object_key", F.posexplode("ranges").alias("place", "range")
    )
    partition_id = F.pmod(
        F.hash("object_key").cast("long") + F.col("place"), F.lit(num_partitions)
    ).cast("int")
    repartitioned_df = ranges_df.repartitionById(num_partitions, partition_id).select(
        "object_key", "range.*"
    )
    return repartitioned_df.mapInArrow(read_ranges, "object_key string, record string")


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[column].to_pylist() for column in columns))


def _iter_blocks(bucket: Bucket, key: str) -> Iterator[bytes]:
    with bucket.open(key) as stream:
        while block := stream.read(_COPY_BYTES):
            yield block


def _iter_records(lines: Iterable[bytes]) -> Iterator[str]:
    buffered_lines, quote_count = [], 0
    for line in lines:
        buffered_lines.append(line)
        quote_count += line.count(b'"')
        if quote_count % 2 == 0:
            yield b"".join(buffered_lines).removesuffix(_LINE_END).decode()
            buffered_lines = []
