"""A two-level index from URLs to the captures in a web archive.

Captures are sorted by SURT key, which starts with the reversed host, so a site and its subdomains sort together.
Each key range is a shard: a file of gzip blocks of CDXJ lines, and a sparse index with the first key, offset
and length of every block. A lookup finds its shards and then its blocks by binary search, and reads only those.
"""

import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm import packs
from signalbox.llm.columns import let
from signalbox.llm.warc import CAPTURE_SCHEMA, target_uri
from signalbox.workspace import materialize_to_parquet

LINES_PER_BLOCK = 3000

_SHARD_COLUMNS = ("first_key", "last_key", "blocks", "directory")
_SHARD_SCHEMA = ", ".join(f"{name} string" for name in _SHARD_COLUMNS)
_URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*+://(?:[^/?#]*@)?"  # scheme and userinfo
    r"(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)"  # host without "www"
    r"(?::(?:80|443)\b|(:\d*))?"  # port, unless it is 80 or 443
    r"([^?#]*)\??([^#]*)"  # path and query
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def to_surt_key(url: Column) -> Column:
    """The key of a URL: ``https://www.Blog.example.com/A/?y=1&x=2#top`` gives ``com,example,blog)/a?x=2&y=1``.

    Anything that is not a URL with a host is its own key, in lower case.
    """

    def build_key(uri: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(uri, _URL_PATTERN, group) for group in range(1, 5)
        )
        reversed_host = F.array_join(
            F.reverse(F.array_remove(F.split(host, r"\."), "")), ","
        )
        sorted_query = F.array_join(
            F.array_sort(F.array_remove(F.split(query, "&"), "")), "&"
        )
        base_key = F.concat(reversed_host, port, F.lit(")/"), F.trim(path, F.lit("/")))
        return F.when(
            uri.rlike(_URL_PATTERN),
            F.concat_ws("?", base_key, F.when(sorted_query != "", sorted_query)),
        ).otherwise(uri)

    return let(F.lower(target_uri(url)), build_key)


def write_index(
    captures_df: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of ``captures_df`` to a new ``index_dir``, with one shard per shuffle partition.

    Rows are range-partitioned by both key and capture fields, so one host or URL can span many shards. Spark writes
    the shard manifest last, so it excludes files from failed tasks.
    """
    location = packs.resolve_folder(index_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = itertools.chain.from_iterable(
            batch["line"].to_pylist() for batch in batches
        )
        index_entries, key_bounds = [], []

        def compress_blocks(first_line: str) -> Iterator[bytes]:
            offset = 0
            for block in itertools.batched(
                itertools.chain([first_line], lines), lines_per_block
            ):
                gzip_member = packs.compress_gzip_member(
                    "\n".join([*block, ""]).encode()
                )
                index_entries.append(
                    f"{_extract_key(block[0])} {offset} {len(gzip_member)}\n".encode()
                )
                key_bounds[:] = _extract_key(first_line), _extract_key(block[-1])
                offset += len(gzip_member)
                yield gzip_member

        with packs.Packs(location) as pack_store:
            for first_line in itertools.islice(lines, 1):
                file_names = [
                    pack_store.write(".cdxj.gz", compress_blocks(first_line)),
                    pack_store.write(".idx", index_entries),
                ]
                yield pa.record_batch(
                    [[value] for value in key_bounds + file_names], _SHARD_COLUMNS
                )

    capture_json = F.to_json(
        F.struct(*(name for name in captures_df.columns if name != "timestamp"))
    )
    keyed_df = captures_df.select(
        to_surt_key(F.col("url")).alias("key"),
        F.concat_ws(" ", "timestamp", capture_json).alias("rest"),
    )
    # Materialize first because range partitioning reads its input twice, once to sample it.
    sorted_df = (
        materialize_to_parquet(keyed_df)
        .repartitionByRange("key", "rest")
        .sortWithinPartitions("key", "rest")
    )
    shards_df = sorted_df.select(
        F.concat_ws(" ", "key", "rest").alias("line")
    ).mapInArrow(write_shard, _SHARD_SCHEMA)
    shards_df.write.parquet(f"{index_dir}/shards")


def lookup_urls(urls_df: DataFrame, index_dir: str) -> DataFrame:
    """Return each capture whose SURT key matches an input ``url``, once. A null URL matches captures with no URL."""
    keys_df = urls_df.select(to_surt_key(F.col("url")).alias("low")).distinct()
    return _scan_key_ranges(keys_df.withColumn("high", F.col("low")), index_dir)


def lookup_domains(domains_df: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures for each ``domain`` and its subdomains, once per distinct matching domain."""
    host_key = F.substring_index(
        to_surt_key(F.concat(F.lit("http://"), "domain")), ")", 1
    )
    prefixes_df = domains_df.select(
        F.explode(
            F.array(*(F.concat(host_key, F.lit(delimiter)) for delimiter in "),:"))
        ).alias("low")
    )
    return _scan_key_ranges(
        prefixes_df.distinct().withColumn(
            "high", F.concat("low", F.lit(_MAX_UNICODE_CHAR))
        ),
        index_dir,
    )


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _scan_key_ranges(ranges_df: DataFrame, index_dir: str) -> DataFrame:
    """Return the captures with keys between ``low`` and ``high``, inclusive."""
    # Safe to collect: one row per partition of the indexing job, the same bounds its range partitioner held.
    shards = sorted(
        map(
            tuple,
            ranges_df.sparkSession.read.schema(_SHARD_SCHEMA)
            .parquet(f"{index_dir}/shards")
            .collect(),
        )
    )
    first_keys = [shard[0] for shard in shards]
    last_keys = [shard[1] for shard in shards]
    location = packs.resolve_folder(index_dir)

    def find_shards(lower_bounds: pa.Array, upper_bounds: pa.Array) -> pa.Array:
        bounds = zip(lower_bounds.to_pylist(), upper_bounds.to_pylist())
        shard_ids = [
            list(range(bisect_left(last_keys, low), bisect_right(first_keys, high)))
            for low, high in bounds
        ]
        return pa.array(shard_ids, pa.list_(pa.int32()))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with packs.Packs(location) as pack_store:
            read_sparse_index = lru_cache(1)(
                lambda file_name: pack_store.read(file_name).decode().split("\n")[:-1]
            )
            read_block = lru_cache(2)(
                lambda *block_location: pack_store.member(*block_location)
                .decode()
                .split("\n")[:-1]
            )

            def scan_shard(shard: int, low: str, high: str) -> Iterator[str]:
                _, _, blocks_file, index_file = shards[shard]
                index_entries = read_sparse_index(index_file)
                first_block = max(
                    bisect_left(index_entries, low, key=_extract_key) - 1, 0
                )
                for entry in index_entries[
                    first_block : bisect_right(index_entries, high, key=_extract_key)
                ]:
                    lines = read_block(blocks_file, *map(int, entry.split(" ")[1:]))
                    yield from lines[
                        bisect_left(lines, low, key=_extract_key) : bisect_right(
                            lines, high, key=_extract_key
                        )
                    ]

            matched_lines = (
                line
                for batch in batches
                for key_range in batch.to_pylist()
                for line in scan_shard(**key_range)
            )
            for lines in itertools.batched(matched_lines, LINES_PER_BLOCK):
                yield pa.record_batch([pa.array(lines)], ["line"])

    shard_ranges_df = ranges_df.withColumn(
        "shard",
        F.explode(
            F.arrow_udf(find_shards, "array<int>").asNondeterministic()("low", "high")
        ),
    )
    sorted_df = (
        materialize_to_parquet(shard_ranges_df)
        .repartitionByRange("shard", "low")
        .sortWithinPartitions("shard", "low")
    )
    split_lines_df = sorted_df.mapInArrow(scan_partition, "line string").select(
        F.split("line", " ", 3).alias("parts")
    )
    capture = F.from_json(F.col("parts")[2], CAPTURE_SCHEMA)
    return (
        split_lines_df.select(F.inline(F.array(capture)), "parts")
        .withColumn("timestamp", F.col("parts")[1])
        .drop("parts")
    )
