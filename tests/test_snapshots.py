"""Compare snapshot queries with row-by-row reference implementations."""

import datetime as dt
import itertools
import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from signalbox.operators.decoding import decode_snapshots, flatten_snapshot_entities
from signalbox.plans import feeds, live
from signalbox.schemas import SNAPSHOT_SCHEMA
from signalbox.sources.tables import read_table
from signalbox.streaming import publish
from tests import wire
from tests.support import (
    T0,
    assert_same_rows,
    at,
    flatten_entity,
    make_df,
    group_rows,
    records,
    seconds,
    read_table_rows,
    to_sorted_tuples,
)


def load_polls(folder: str) -> list[dict]:
    rows = sorted(
        read_table_rows(folder, "feed_snapshots"),
        key=lambda row: (row["fetched_at"], row["snapshot_id"]),
    )
    return [row | {"feed": wire.decode(row)} for row in rows]


def extract_poll_reports(poll: dict) -> list[dict]:
    reports = [
        flatten_entity(entity) for entity in (poll["feed"] or {}).get("entity", [])
    ]
    return [
        report | {"timestamp": None} if (report["timestamp"] or 0) >= 2**63 else report
        for report in reports
    ]


def state_of(poll: dict) -> str:
    return (
        "failed"
        if poll["feed"] is None
        else "live" if poll["feed"]["entity"] else "empty"
    )


def get_header_timestamp(poll: dict) -> int | None:
    return (poll["feed"] or {}).get("header", {}).get("timestamp")


def to_published_value(value):
    if isinstance(value, dict):
        return {key: to_published_value(item) for key, item in value.items()}
    needs_quoting = isinstance(value, int) or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return json.dumps(value) if needs_quoting else value


def round_half_up(value: float | None, places: int) -> float | None:
    if value is None or not math.isfinite(value):
        return value
    return float(Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def expected_slots(polls: list[dict]) -> list[tuple]:
    def get_slot_start(fetched_at: dt.datetime) -> dt.datetime | None:
        period = 5 if fetched_at.weekday() >= 5 else 2 if fetched_at.hour >= 5 else None
        return period and fetched_at.replace(
            minute=fetched_at.minute // period * period, second=0, microsecond=0
        )

    expected = []
    for (feed_id, slot_start), (first, *_) in group_rows(
        (p | {"slot": get_slot_start(p["fetched_at"])} for p in polls),
        "feed_id",
        "slot",
    ).items():
        retry_candidates = [
            p
            for p in polls
            if p["feed_id"] == feed_id
            and 300 <= (p["fetched_at"] - first["fetched_at"]).total_seconds() < 360
        ]
        attempts = [first] + (retry_candidates[:1] if first["feed"] is None else [])
        last = attempts[-1]
        outcome = {"live": "entities", "empty": "heartbeat", "failed": "failed"}[
            state_of(last)
        ]
        if slot_start:
            expected.append(
                (
                    feed_id,
                    slot_start,
                    len(attempts),
                    last["snapshot_id"],
                    outcome,
                    last["feed"] and len(extract_poll_reports(last)),
                )
            )
    return expected


def test_decoding_returns_all_entities_from_valid_snapshots(spark, folder):
    expected = [
        (
            poll["snapshot_id"],
            entity_index,
            poll["feed_id"],
            get_header_timestamp(poll),
            *report.values(),
        )
        for poll in load_polls(folder)
        for entity_index, report in enumerate(extract_poll_reports(poll))
    ]
    assert repr(to_sorted_tuples(feeds.feed_decode(spark, folder))) == repr(
        to_sorted_tuples(expected)
    )


def test_explicit_zeros_are_preserved_and_unset_fields_are_null(spark):
    entities = [
        {
            "id": "",
            "vehicle": {
                "position": {"latitude": 0.0, "longitude": 144.95206},
                "timestamp": 0,
            },
        },
        {},
    ]
    snapshots_df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(1, "1", at(T0), 200, wire.encode({"entity": entities}))],
    )
    entities_df = flatten_snapshot_entities(decode_snapshots(snapshots_df)).select(
        "record_id", "latitude", "longitude", "bearing", "timestamp"
    )
    assert to_sorted_tuples(entities_df) == to_sorted_tuples(
        [("", 0.0, 144.95206, None, 0), (None,) * 5]
    )


def test_rejected_snapshots_include_rejection_reason(spark, folder):
    def get_rejection_reason(poll: dict) -> str:
        if poll["http_status"] != 200:
            return "no_answer" if poll["http_status"] is None else "http_error"
        return "no_body" if poll["content"] is None else "undecodable"

    expected = [
        (poll["snapshot_id"], get_rejection_reason(poll))
        for poll in load_polls(folder)
        if poll["feed"] is None
    ]
    assert_same_rows(
        feeds.rejected_snapshots(spark, folder).select("snapshot_id", "reason"),
        expected,
    )


def test_each_valid_snapshot_is_published_as_json(spark, folder):
    valid_polls = {
        poll["snapshot_id"]: poll for poll in load_polls(folder) if poll["feed"]
    }
    messages = records(feeds.feed_publish_stream(spark, folder))
    assert sorted(message["snapshot_id"] for message in messages) == sorted(valid_polls)
    for message in messages:
        poll = valid_polls[message["snapshot_id"]]
        entities = [to_published_value(entity) for entity in poll["feed"]["entity"]]
        fetched_at = str(poll["fetched_at"])
        assert json.loads(message["payload"]) == (
            entities or {"Updates": "No train services are live", "Time": fetched_at}
        )
        metadata = message["kind"], message["entity_count"], message["heartbeat_time"]
        assert metadata == (
            ("entities", len(entities), None)
            if entities
            else ("heartbeat", 0, fetched_at)
        )


def test_snapshots_are_upserted_into_live_table(spark, folder):
    latest_by_train = {}
    for poll in load_polls(folder):
        written_at = poll["fetched_at"].replace(
            microsecond=poll["fetched_at"].microsecond // 1000 * 1000
        )
        for r in extract_poll_reports(poll):
            if None not in (r["train_id"], r["latitude"], r["longitude"]):
                position = (
                    round_half_up(r["latitude"], 6),
                    round_half_up(r["longitude"], 6),
                    round_half_up(r["bearing"], 2),
                )
                latest_by_train[r["train_id"]] = (
                    r["train_id"],
                    *position,
                    r["timestamp"],
                    r["trip_id"],
                    r["start_time"],
                    written_at,
                )
    assert_same_rows(live.feed_to_live_table(spark, folder), latest_by_train.values())


def test_hourly_health(spark, folder):
    polls_with_hour = (
        p | {"hour": p["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for p in load_polls(folder)
    )
    expected = []
    for key, polls in group_rows(polls_with_hour, "feed_id", "hour").items():
        statuses = [
            state_of(poll) if poll["http_status"] == 200 else "http" for poll in polls
        ]
        ages = [
            seconds(poll["fetched_at"]) - get_header_timestamp(poll)
            for poll in polls
            if get_header_timestamp(poll) is not None
        ]
        counts = map(statuses.count, ("http", "failed", "empty", "live"))
        expected.append(
            (
                *key,
                len(polls),
                *counts,
                sum(len(extract_poll_reports(poll)) for poll in polls),
                max(ages, default=None),
            )
        )
    assert_same_rows(feeds.feed_health_hourly(spark, folder), expected)


def test_outages(spark, folder):
    expected = []
    for (feed_id,), polls in group_rows(load_polls(folder), "feed_id").items():
        periods = [
            (state, list(period_polls))
            for state, period_polls in itertools.groupby(polls, state_of)
        ]
        for (state, period_polls), (next_state, next_polls) in zip(
            periods, [*periods[1:], (None, [{"fetched_at": None}])]
        ):
            first, last = period_polls[0], period_polls[-1]
            if state != "live":
                outage_stats = (
                    first["fetched_at"],
                    last["fetched_at"],
                    len(period_polls),
                    next_polls[0]["fetched_at"],
                )
                expected.append(
                    (feed_id, first["snapshot_id"], state, *outage_stats, next_state)
                )
    assert_same_rows(feeds.feed_outages(spark, folder), expected)


def test_fleet_changes(spark, folder):
    train_ids_by_feed, expected = {}, []
    for poll in filter(lambda poll: poll["feed"], load_polls(folder)):
        previous_ids = train_ids_by_feed.get(poll["feed_id"], set())
        current_ids = {report["train_id"] for report in extract_poll_reports(poll)} - {
            None
        }
        for train_id in previous_ids ^ current_ids:
            change = "entered" if train_id in current_ids else "left"
            expected.append(
                (
                    poll["snapshot_id"],
                    train_id,
                    poll["feed_id"],
                    poll["fetched_at"],
                    change,
                )
            )
        train_ids_by_feed[poll["feed_id"]] = current_ids
    assert_same_rows(feeds.snapshot_fleet_changes(spark, folder), expected)


def test_slots_use_first_attempt_or_its_retry(spark, folder):
    assert_same_rows(
        feeds.scheduled_feed_publish(spark, folder), expected_slots(load_polls(folder))
    )
