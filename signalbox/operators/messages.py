"""Parse and serialize the JSON messages of the vehicle topic.

A message is either an *entity list* (a JSON array of objects, optionally wrapped as ``{"content": [...]}``)
or a *heartbeat*, which indicates that the feed responded but reported no trains.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.parsing import parse_as, parse_timestamp
from signalbox.functions.times import format_heartbeat_timestamp
from signalbox.operators.groups import reduce_in_partitions
from signalbox.schemas import (
    ENTITY_FIELDS,
    ENTITY_PATHS,
    FLOAT_FIELDS,
    REPORT_SCHEMA,
    parse_column_types,
    build_entity_schema,
    nest_entity,
)

# Status text of a heartbeat message.
NO_SERVICES = "No train services are live"
NUMBER_FIELDS = (*FLOAT_FIELDS, "timestamp")

_REPORT_TYPES = parse_column_types(REPORT_SCHEMA)
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OMIT_NULLS = {"ignoreNullFields": "true"}
# Matches strings that may represent an object, an array, or a number that the JSON parser reformatted or quoted.
_AMBIGUOUS_TEXT_PATTERN = r"^(?:[\[{\x22]|-?\d++\.\d++(?:E-?\d++)?\z)"
STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({STRING_BODY})"|(-?\d[\d.eE+-]*+)'


def _entity_struct(fields: Sequence[str], get_value: Callable[[str], Column]) -> Column:
    return nest_entity(
        fields,
        get_value,
        lambda members: F.struct(*(v.alias(key) for key, v in members.items())),
    )


def _get_nested_field(entity: Column, field: str) -> Column:
    return reduce(
        lambda struct, key: struct[key], ENTITY_PATHS[field].split("."), entity
    )


def _parse_document(payload: Column, entity_schema: str) -> Column:
    """Parse an array or object payload in a single pass.

    Given an array schema, ``from_json`` also accepts a single object, and it ignores trailing text. Wrapping
    the payload in an envelope with an end marker prevents both.
    """
    prefix = F.when(payload.rlike(r"^\s*+\["), '{"lists":[').otherwise('{"objects":[')
    schema = (
        f"lists array<array<{entity_schema}>>, "
        f"objects array<struct<content: array<{entity_schema}>, Updates: variant, Time: string>>, complete boolean"
    )
    return F.from_json(
        F.concat(prefix, payload, F.lit('],"complete":true}')), schema, _STANDARD_JSON
    )


def _stays_in_wrapper(payload: Column) -> Column:
    """Check that the payload does not close the envelope's array and inject its own key.

    The few suspect payloads are reparsed in an envelope that only a brace can close. No payload can close both.
    """
    wrapped = F.concat(F.lit('{"value":'), payload, F.lit(',"complete":true}'))
    return (
        ~payload.rlike(r'\]\s*+,\s*+"')
        | F.from_json(wrapped, "complete boolean", _STANDARD_JSON)["complete"]
    )


def with_quoted_numbers(json: Column) -> Column:
    """Quote every number in a valid JSON string so that parsers preserve its original formatting."""
    return F.regexp_replace(json, _STRING_OR_NUMBER, '"$1$2"')


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so that predicate pushdown cannot inline its expression into filters."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def _with_document(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``entities`` (null unless the payload is an entity list) and the top-level ``object``, if any."""
    entity_schema = build_entity_schema(fields, lambda _: "string")
    document = F.col("document")
    is_single_value = document["complete"] & (
        F.coalesce(F.array_size("document.lists"), F.array_size("document.objects"))
        == 1
    )
    entities = _entity_list(document)
    parsed = F.when(
        _stays_in_wrapper(F.col("payload")),
        _parse_document(F.col("payload"), entity_schema),
    )
    return _with_pushdown_barrier(messages, "document", parsed).withColumns(
        {
            "object": F.when(is_single_value, F.get(document["objects"], 0)),
            "entities": F.when(
                is_single_value & F.forall(entities, F.isnotnull), entities
            ),
        }
    )


def entity_lists(messages: DataFrame) -> DataFrame:
    """Return the messages whose payload is an entity list."""
    return (
        _with_document(messages, ["record_id"])
        .filter(F.col("entities").isNotNull())
        .select(*messages.columns)
    )


def _entity_list(document: Column) -> Column:
    return F.coalesce(
        F.get(document["lists"], 0), F.get(document["objects"], 0)["content"]
    )


def _exact_entities(fields: Sequence[str]) -> Column:
    """Return the entities with each field as the original text of its JSON scalar.

    Parsing fields as strings is fast, but also stringifies objects and arrays and reformats decimals.
    The rare messages that could be affected are reparsed with numbers quoted and types preserved.
    """

    def is_ambiguous(text: Column, field: str) -> Column:
        if field in FLOAT_FIELDS:
            return text.substr(1, 1).isin("{", "[", '"')
        # The parser also drops the sign of -0, which is significant in an ID.
        return text.rlike(_AMBIGUOUS_TEXT_PATTERN) | F.lit(
            field not in NUMBER_FIELDS
        ) & (text == "0")

    def has_ambiguous_field(entity: Column) -> Column:
        return reduce(
            or_,
            (is_ambiguous(_get_nested_field(entity, field), field) for field in fields),
        )

    def scalar_to_string(value: Column) -> Column:
        return F.when(
            F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.cast("string")
        )

    quoted_payload = with_quoted_numbers(F.col("payload"))
    variants = _entity_list(
        _parse_document(
            quoted_payload, build_entity_schema(fields, lambda _: "variant")
        )
    )
    reparsed = F.transform(
        variants,
        lambda entity: _entity_struct(
            fields, lambda f: scalar_to_string(_get_nested_field(entity, f))
        ),
    )
    return F.when(F.exists("entities", has_ambiguous_field), reparsed).otherwise(
        F.col("entities")
    )


def classify_messages(
    messages: DataFrame, keep: Sequence[str] = ("msg_offset",)
) -> DataFrame:
    """Return each message's ``kind`` (missing, entities, heartbeat or invalid) and the metadata for that kind."""
    is_entity_list = F.col("entities").isNotNull()
    is_heartbeat = ~is_entity_list & (F.schema_of_variant("object.Updates") == "STRING")
    kind = (
        F.when(F.col("payload").isNull(), "missing")
        .when(is_entity_list, "entities")
        .when(is_heartbeat, "heartbeat")
    )
    return _with_document(messages, ["record_id"]).select(
        *keep,
        kind.otherwise("invalid").alias("kind"),
        F.when(is_entity_list, F.col("object").isNotNull()).alias("wrapped"),
        F.array_size("entities").alias("entity_count"),
        F.when(is_heartbeat, parse_timestamp(F.col("object.Time"))).alias(
            "heartbeat_time"
        ),
    )


def explode_raw_entities(
    messages: DataFrame, fields: Sequence[str] = ENTITY_FIELDS
) -> DataFrame:
    """Return one row per entity, with ``fields`` as raw strings. Messages that are not entity lists are dropped."""
    entities = _with_document(
        messages.filter(F.col("payload").isNotNull()), fields
    ).select(
        "msg_offset",
        "proctime",
        F.posexplode(_exact_entities(fields)).alias("entity_pos", "entity"),
    )
    raw_columns = [
        _get_nested_field(F.col("entity"), field).alias(field) for field in fields
    ]
    return entities.select("msg_offset", "entity_pos", *raw_columns, "proctime")


def _cast_field(field: str) -> Column:
    return parse_as(F.col(field), _REPORT_TYPES[field])


def _is_unparseable(field: str) -> Column:
    return F.col(field).isNotNull() & _cast_field(field).isNull()


def parse_reports(
    messages: DataFrame, fields: Sequence[str] = ENTITY_FIELDS, strict: bool = False
) -> DataFrame:
    """Parse batch or streaming messages into one typed report per entity.

    An unparseable number becomes null without affecting other columns. With ``strict`` it fails the job,
    even if downstream steps would have dropped that row or column.
    """
    required_fields = [*dict.fromkeys([*fields, *NUMBER_FIELDS])] if strict else fields
    raw_entities = explode_raw_entities(messages, required_fields)
    if strict:
        errors = [
            F.when(
                _is_unparseable(field),
                F.format_string(
                    f"unreadable {field} '%s' at offset %d", field, "msg_offset"
                ),
            )
            for field in NUMBER_FIELDS
        ]
        first_error = F.coalesce(*errors)
        row = F.when(
            first_error.isNull(), F.array(F.struct(*raw_entities.columns))
        ).otherwise(F.raise_error(first_error))
        raw_entities = raw_entities.select(F.inline(row))
    return raw_entities.select(
        "msg_offset",
        "entity_pos",
        *(_cast_field(field).alias(field) for field in fields),
        "proctime",
    )


def find_unparseable_numbers(messages: DataFrame) -> DataFrame:
    """Return every value that would fail strict parsing, with its offset, entity position and field name."""
    failures = [
        F.when(
            _is_unparseable(field),
            F.struct(F.lit(field).alias("field_name"), F.col(field).alias("raw_value")),
        )
        for field in NUMBER_FIELDS
    ]
    values = explode_raw_entities(messages, NUMBER_FIELDS).select(
        "msg_offset", "entity_pos", F.inline(F.array(*failures))
    )
    return values.filter(F.col("field_name").isNotNull())


def build_snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Build a message for each decoded snapshot; ``kind`` and ``payload`` are null for failed snapshots.

    ``proctime`` is the snapshot's fetch time. The offset is assigned when the message is published.
    """
    is_empty = F.col("entity_count") == 0
    heartbeat_time = format_heartbeat_timestamp(F.col("fetched_at"))
    heartbeat = F.to_json(
        F.struct(F.lit(NO_SERVICES).alias("Updates"), heartbeat_time.alias("Time"))
    )
    return snapshots.withColumns(
        {
            "proctime": F.col("fetched_at"),
            "payload": F.when(is_empty, heartbeat).when(
                ~is_empty, F.to_json("entities", _OMIT_NULLS)
            ),
            "kind": F.when(is_empty, "heartbeat").when(~is_empty, "entities"),
            "heartbeat_time": F.when(is_empty, heartbeat_time),
        }
    ).drop("entities")


def rebuild_report_messages(reports: DataFrame) -> DataFrame:
    """Rebuild the source message for each offset from its reports. Each group is one message, so its size is bounded."""

    def to_entity(report: Column) -> Column:
        return _entity_struct(
            ENTITY_FIELDS,
            lambda f: report[f].cast("string") if f == "timestamp" else report[f],
        )

    def aggregate_by_offset(df: DataFrame) -> DataFrame:
        return df.groupBy("msg_offset").agg(
            F.sort_array(F.collect_set(F.struct("entity_pos", *ENTITY_FIELDS))).alias(
                "reports"
            ),
            F.min("proctime").alias("proctime"),
        )

    grouped = reduce_in_partitions(reports, ["msg_offset"], aggregate_by_offset)
    payload = F.to_json(F.transform("reports", to_entity), _OMIT_NULLS)
    return grouped.select(
        "msg_offset",
        F.array_size("reports").alias("entity_count"),
        "proctime",
        payload.alias("payload"),
    )
