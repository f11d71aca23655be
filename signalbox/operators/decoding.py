"""Decode binary feed snapshots into Spark rows.

Spark's built-in ``from_protobuf`` needs an extra jar, so tasks parse Arrow batches with the ``protobuf``
runtime. Each payload is validated in full, but only the requested fields are extracted.
"""

import itertools
import sys
from collections.abc import Iterator, Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.schemas import (
    ENTITY_FIELDS,
    ENTITY_PATHS,
    FLOAT_FIELDS,
    build_entity_schema,
    nest_entity,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILED_SNAPSHOTS_SCHEMA = "snapshot_id bigint, feed_id string, fetched_at timestamp_ntz, http_status int, reason string"

# Parsed messages use far more memory than their serialised form, so batches are decoded in chunks of about this size.
_DECODE_CHUNK_BYTES = 1 << 20

# The vehicle-position subset of GTFS-Realtime, as {message: {field: (number, type)}}.
WIRE_LAYOUT = {
    "Feed": {"header": (1, "Header"), "entity": (2, "Entity")},
    "Header": {"version": (1, "bytes"), "timestamp": (3, "uint64")},
    "Entity": {"id": (1, "bytes"), "vehicle": (4, "Report")},
    "Report": {
        "trip": (1, "Trip"),
        "position": (2, "Position"),
        "timestamp": (5, "uint64"),
        "vehicle": (8, "Unit"),
    },
    "Trip": {
        "tripId": (1, "bytes"),
        "startTime": (2, "bytes"),
        "startDate": (3, "bytes"),
        "routeId": (5, "bytes"),
    },
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "bearing": (3, "float"),
    },
    "Unit": {"id": (1, "bytes")},
}


def _build_feed_parser():
    """Build a function that parses bytes into a feed message, returning None for missing or malformed input."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "decoding snapshots needs the protobuf package on every executor"
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        "bytes": field_proto.TYPE_BYTES,
        "uint64": field_proto.TYPE_UINT64,
        "float": field_proto.TYPE_FLOAT,
    }
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    for type_name, fields in WIRE_LAYOUT.items():
        message_proto = file_proto.message_type.add(name=type_name)
        for name, (number, field_type) in fields.items():
            type_kwargs = (
                {"type": scalar_types[field_type]}
                if field_type in scalar_types
                else {"type": field_proto.TYPE_MESSAGE, "type_name": field_type}
            )
            label = (
                field_proto.LABEL_REPEATED
                if name == "entity"
                else field_proto.LABEL_OPTIONAL
            )
            message_proto.field.add(
                name=name, number=number, label=label, **type_kwargs
            )
    feed_class = message_factory.GetMessages(
        [file_proto], descriptor_pool.DescriptorPool()
    )["Feed"]

    def parse(content: bytes | None):
        try:
            return None if content is None else feed_class.FromString(content)
        except message.DecodeError:
            return None

    return parse


def _extract_field_array(
    parents: list, type_name: str, name: str, projection: dict | None = None
) -> pa.Array:
    """Extract one field from each message into an Arrow array, with nulls where it is unset."""
    field_type, values = WIRE_LAYOUT[type_name][name][1], list(
        map(attrgetter(name), parents)
    )
    if field_type in WIRE_LAYOUT:
        return _build_struct_array(
            values,
            field_type,
            projection,
            pa.array([not parent.HasField(name) for parent in parents], pa.bool_()),
        )
    # Unset fields default to zero or empty, so only those values need the slower HasField check.
    values = [
        value if value or parent.HasField(name) else None
        for value, parent in zip(values, parents)
    ]
    if field_type == "float":
        # Casting via string gives the shortest decimal; widening directly would turn 144.95206 into 144.95205688...
        return pa.array(values, pa.float32()).cast(pa.string()).cast(pa.float64())
    if field_type == "uint64":
        return pa.array(values, pa.uint64()).cast(pa.string())
    return pa.array(
        [value and value.decode(errors="replace") for value in values], pa.string()
    )


def _build_struct_array(
    messages: list, type_name: str, projection: dict, null_mask: pa.Array | None = None
) -> pa.Array:
    field_arrays = [
        _extract_field_array(messages, type_name, name, subfields)
        for name, subfields in projection.items()
    ]
    return pa.StructArray.from_arrays(
        field_arrays, names=list(projection), mask=null_mask
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], projection: dict
) -> Iterator[pa.RecordBatch]:
    parse = _build_feed_parser()
    empty_feed = parse(b"")
    for batch in itertools.chain.from_iterable(map(_split_batch, batches)):
        parsed = [parse(content) for content in batch["content"].to_pylist()]
        entity_counts = pa.array(
            [None if feed is None else len(feed.entity) for feed in parsed], pa.int32()
        )
        feeds = [empty_feed if feed is None else feed for feed in parsed]
        header_times = _extract_field_array(
            [feed.header for feed in feeds], "Header", "timestamp"
        )
        decoded = batch.drop_columns("content").append_column(
            "entity_count", entity_counts
        )
        decoded = decoded.append_column("header_timestamp", header_times)
        if projection:
            entities = _build_struct_array(
                [entity for feed in feeds for entity in feed.entity],
                "Entity",
                projection,
            )
            offsets = list(
                itertools.accumulate(entity_counts.fill_null(0).to_pylist(), initial=0)
            )
            decoded = decoded.append_column(
                "entities", pa.ListArray.from_arrays(offsets, entities)
            )
        yield decoded


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = max(1, len(batch) * _DECODE_CHUNK_BYTES // max(batch.nbytes, 1))
    return (
        batch.slice(start, rows_per_chunk)
        for start in range(0, len(batch), rows_per_chunk)
    )


def decode_snapshots(
    snapshots: DataFrame, fields: Sequence[str] = ENTITY_FIELDS
) -> DataFrame:
    """Decode ``content``, replacing it with ``failure``, ``entity_count``, ``header_timestamp`` and ``entities``.

    ``failure`` is null for a valid snapshot: HTTP 200 with a decodable body. Otherwise it gives the
    reason, and ``entity_count`` is null. ``entities`` contains only ``fields`` and is omitted if none are
    requested. Its timestamps are strings, since an unsigned 64-bit value may overflow a bigint.
    """
    projection = nest_entity(fields, lambda _: None, dict)
    added_columns_ddl = "entity_count int, header_timestamp string"
    if fields:
        entity_schema = build_entity_schema(
            fields, lambda field: "double" if field in FLOAT_FIELDS else "string"
        )
        added_columns_ddl += f", entities array<{entity_schema}>"
    is_http_ok = F.col("http_status") == 200
    validated = snapshots.withColumns(
        {
            "content": F.when(is_http_ok, F.col("content")),
            "failure": F.when(is_http_ok.isNull(), "no_answer")
            .when(~is_http_ok, "http_error")
            .when(F.col("content").isNull(), "no_body"),
        }
    )
    decoded = validated.mapInArrow(
        lambda batches: _decode_batches(batches, projection),
        f"{validated.drop('content').schema.toDDL()}, {added_columns_ddl}",
    )
    return decoded.withColumns(
        {
            "failure": F.coalesce(
                "failure", F.when(F.col("entity_count").isNull(), "undecodable")
            ),
            "header_timestamp": F.col("header_timestamp").try_cast("bigint"),
        }
    )


def get_failed_snapshots(decoded: DataFrame) -> DataFrame:
    """Return the failed snapshots to quarantine, with the failure reason."""
    failed = decoded.filter(F.col("failure").isNotNull())
    return failed.select(
        "snapshot_id",
        "feed_id",
        "fetched_at",
        "http_status",
        F.col("failure").alias("reason"),
    )


def flatten_snapshot_entities(decoded: DataFrame) -> DataFrame:
    """Flatten valid snapshots into one typed row per entity."""
    entities = decoded.select(
        "*", F.posexplode("entities").alias("entity_pos", "entity")
    )
    fields = [
        F.col(f"entity.{path}").alias(field) for field, path in ENTITY_PATHS.items()
    ]
    flattened = entities.select(
        "snapshot_id", "entity_pos", "feed_id", "header_timestamp", *fields
    )
    return flattened.withColumn("timestamp", F.col("timestamp").try_cast("bigint"))
