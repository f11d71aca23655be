"""Tests for reading and writing topic messages. All payloads, including malformed ones, are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from signalbox.operators import messages, positions, topic_audit, views
from signalbox.schemas import MESSAGE_SCHEMA
from tests.support import (
    T0,
    assert_same_rows,
    at,
    flatten_entity,
    make_df,
    report_to_entity,
    to_sorted_tuples,
)


def make_messages_df(spark, *payloads: str | None):
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(offset, payload, at(T0)) for offset, payload in enumerate(payloads)],
    )


def make_position_payload(**numeric_fields) -> str:
    return json.dumps([report_to_entity({"train_id": "A"} | numeric_fields)])


def refuse(constant: str):
    raise ValueError(constant)


def parse_payload_entities(payload: str) -> list[dict] | None:
    try:
        document = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=refuse
        )
    except ValueError:
        return None
    entities = document.get("content") if isinstance(document, dict) else document
    return (
        entities
        if isinstance(entities, list)
        and all(isinstance(entity, dict) for entity in entities)
        else None
    )


def test_classifies_messages_by_kind(spark):
    expected_kinds = {
        None: "missing",
        " [ ] ": "entities",
        '{"content": [{}], "Updates": "both"}': "entities",
        '[{"vehicle": 5, "id": {}}]': "entities",
        '{"Updates": ""}': "heartbeat",
        '{"content": [7], "Updates": "text"}': "heartbeat",
        '{"content": [{}, 7, {}], "Updates": "text"}': "heartbeat",
        '{"Updates": 1}': "invalid",
        '{"updates": "text"}': "invalid",
        '{"id": "a lone entity"}': "invalid",
        '{"content": {"id": "a"}}': "invalid",
        "[{}, 7]": "invalid",
        "[{}, null]": "invalid",
        "[[]]": "invalid",
        "[{}] trailing": "invalid",
        "[{}],[{}]": "invalid",
        "[{}]]}": "invalid",
        "[{'id': 'a'}]": "invalid",
        '[{"id": NaN}]': "invalid",
        "[{}": "invalid",
        "": "invalid",
    }
    classified = to_sorted_tuples(
        messages.classify_messages(make_messages_df(spark, *expected_kinds)).select(
            "msg_offset", "kind"
        )
    )
    assert {
        list(expected_kinds)[offset]: kind for offset, kind in classified
    } == expected_kinds


def test_string_fields_keep_scalar_text_and_are_null_for_non_scalars(spark):
    expected_ids = {
        "1.50": "1.50",
        "1e3": "1e3",
        "7": "7",
        "true": "true",
        '"{a}"': "{a}",
        r'"é\""': 'é"',
        "{}": None,
        "[1]": None,
    }
    parsed_df = messages.parse_reports(
        make_messages_df(spark, *(f'[{{"id": {value}}}]' for value in expected_ids))
    )
    assert to_sorted_tuples(parsed_df.select("msg_offset", "record_id")) == list(
        enumerate(expected_ids.values())
    )


def test_parses_quoted_and_unquoted_numbers_consistently(spark):
    latitudes = {
        " -1.5e1 ": -15.0,
        ".5": 0.5,
        "nAn": float("nan"),
        "-INFINITY": float("-inf"),
        3: 3.0,
    }
    latitudes |= dict.fromkeys(["", "1,5", "1d", "0x1p3", "inf", "1\n"])
    parsed_df = messages.parse_reports(
        make_messages_df(
            spark, *(make_position_payload(latitude=value) for value in latitudes)
        )
    )
    assert_same_rows(
        parsed_df.select("msg_offset", "latitude"), enumerate(latitudes.values())
    )

    timestamps = {" 17 ": 17, -3: -3, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [2**63, 17.0, "1e3", True]
    )
    parsed_df = messages.parse_reports(
        make_messages_df(
            spark, *(make_position_payload(timestamp=value) for value in timestamps)
        )
    )
    assert_same_rows(
        parsed_df.select("msg_offset", "timestamp"), enumerate(timestamps.values())
    )


def test_unparseable_number_audit_reports_raw_values(spark):
    audit_df = messages.find_unparseable_numbers(
        make_messages_df(
            spark,
            make_position_payload(timestamp=1744061125.5, bearing=" N ", latitude=[1]),
        )
    )
    assert to_sorted_tuples(audit_df) == [
        (0, 0, "bearing", " N "),
        (0, 0, "timestamp", "1744061125.5"),
    ]


def test_strict_parsing_fails_even_on_a_row_that_would_be_dropped(spark):
    assert (
        messages.parse_reports(
            make_messages_df(spark, make_position_payload(bearing="9")), strict=True
        ).count()
        == 1
    )
    parsed_df = messages.parse_reports(
        make_messages_df(spark, make_position_payload(bearing="NNE")), strict=True
    )
    with pytest.raises(PySparkException, match="unreadable bearing 'NNE' at offset 0"):
        positions.filter_valid_reports(parsed_df).select("train_id").collect()


KEY_STRATEGY = st.sampled_from(
    ["id", "vehicle", "vehicle", "trip", "tripId", "content", "other"]
)
SCALAR_STRATEGY = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text('a{["\\é1. ', max_size=4)
)
VALUE_STRATEGY = st.recursive(
    SCALAR_STRATEGY,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEY_STRATEGY, children),
    max_leaves=6,
)
ENTITY_LIST_STRATEGY = st.lists(
    st.dictionaries(KEY_STRATEGY, VALUE_STRATEGY), max_size=3
)
DOCUMENT_STRATEGY = (
    ENTITY_LIST_STRATEGY
    | st.fixed_dictionaries({"content": ENTITY_LIST_STRATEGY})
    | VALUE_STRATEGY
).map(json.dumps)


@st.composite
def damaged(draw) -> str:
    text = draw(DOCUMENT_STRATEGY)
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", *'"]}[{,:\\\n0']))
        + text[index + draw(st.sampled_from([0, 1, 1000])) :]
    )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DOCUMENT_STRATEGY | damaged(), min_size=60, max_size=60))
def test_parsing_matches_standard_json_parser(spark, payloads):
    def scalar_to_string(value) -> str | None:
        return (
            json.dumps(value)
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )

    fields = ["record_id", "train_id", "trip_id"]
    expected = [
        (
            offset,
            position,
            *(scalar_to_string(flatten_entity(entity)[field]) for field in fields),
        )
        for offset, payload in enumerate(payloads)
        for position, entity in enumerate(parse_payload_entities(payload) or [])
    ]
    assert_same_rows(
        messages.parse_reports(make_messages_df(spark, *payloads), fields).drop(
            "proctime"
        ),
        expected,
    )


def test_field_profiling_uses_last_value_of_duplicate_key(spark):
    profile_df = topic_audit.profile_fields(
        make_messages_df(
            spark, '[{"id": 1, "id": "a", "x": {"y": {"z": [{"deeper": 1}]}, "e": {}}}]'
        )
    )
    assert to_sorted_tuples(profile_df) == [
        ("id", "string", 1, 0, 0, True),
        ("x.y.z", "array", 1, 0, 0, False),
    ]


def test_pipeline_stages_are_registered_as_sql_views(spark):
    views.register_views(
        make_messages_df(
            spark,
            None,
            make_position_payload(latitude=1.0000005, longitude=2),
            make_position_payload(),
        )
    )
    counts = [
        spark.sql(f"FROM {view}").count()
        for view in ("vehicle_position", "parsed_vehicles", "processed_positions")
    ]
    assert counts == [3, 2, 1]
    assert spark.sql("SELECT latitude FROM processed_positions").first()[0] == 1.000001


def test_payload_must_be_exactly_one_json_value(spark):
    injection_payloads = [
        '[{"id":"a"}]],"x":[',
        '[{"id":"a"}] ] , "complete":true}',
        '[{}]],"lists":[[{"id":"a"}]',
        '{"content":[{"id":"a"}]}],"x":[',
    ]
    valid_payloads = [
        '{"content":[{"id":"a"}],"x":[]}',
        '[{"id":"],\\"","x":[[]],"y":1}]',
    ]
    classified_df = messages.classify_messages(
        make_messages_df(spark, *injection_payloads, *valid_payloads)
    ).select("msg_offset", "kind")
    assert [kind for _, kind in to_sorted_tuples(classified_df)] == ["invalid"] * 4 + [
        "entities"
    ] * 2
    assert (
        messages.parse_reports(make_messages_df(spark, *injection_payloads)).count()
        == 0
    )


def test_numeric_literals_are_not_normalized_by_json_reader(spark):
    messages_df = make_messages_df(
        spark,
        '[{"id":-0}]',
        '[{"id":1e999}]',
        '[{"vehicle":{"position":{"latitude":1e999}}}]',
    )
    parsed_df = messages.parse_reports(messages_df).select(
        "msg_offset", "record_id", "latitude"
    )
    assert to_sorted_tuples(parsed_df) == [
        (0, "-0", None),
        (1, "1e999", None),
        (2, None, float("inf")),
    ]
    assert messages.find_unparseable_numbers(messages_df).count() == 0


def describe_entity(entity: dict) -> tuple:
    def get_field(path: str, expected_type: type):
        value = entity
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value if isinstance(value, expected_type) else None

    kind = next(
        (key for key in ("vehicle", "alert") if get_field(key, dict) is not None),
        "other",
    )
    carriages = get_field("vehicle.multiCarriageDetails", list)
    status = get_field("vehicle.currentStatus", str)
    label = get_field("vehicle.vehicle.label", str)
    effect = get_field("alert.effect", str)
    is_deleted = get_field("isDeleted", bool)
    return (
        kind,
        status,
        label,
        None if carriages is None else len(carriages),
        effect,
        is_deleted,
    )
