"""Tests for publisher-to-consumer message ordering and Kafka topic configuration."""

import os
import time

from signalbox import cli
from signalbox.operators import messages, positions
from signalbox.plans import live
from signalbox.streaming import publish
from tests import wire
from tests.support import T0, at, report_to_entity, to_sorted_tuples

SNAPSHOT_BODY = wire.encode(
    {"entity": [report_to_entity({"train_id": "A", "latitude": 1.0, "longitude": 2.0})]}
)


def test_cli_options_are_passed_to_kafka_client(spark, tmp_path, monkeypatch):
    captured_topics = []
    # Dummy credentials.
    monkeypatch.setenv("BROKER_LOGIN", "user=test")
    monkeypatch.setattr(
        cli.live,
        "track_live_positions",
        lambda topic, *_: captured_topics.append(topic),
    )
    command = (
        f"live-positions --topic kafka://a.example:9092,b.example:9092/vehicles --table {tmp_path}/live --group map "
        "--client security.protocol=SSL --client sasl.jaas.config=$BROKER_LOGIN --batch-bytes 1638400 --progress p"
    )
    cli.main(command.split())
    client_options = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.group.id": "map",
        "kafka.security.protocol": "SSL",
        "kafka.sasl.jaas.config": "user=test",
    }
    read_options = {
        "subscribe": "vehicles",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }
    assert (
        captured_topics[0].source_options("latest").items()
        >= (client_options | read_options).items()
    )
    assert captured_topics[0].source_options(at(T0))["startingTimestamp"] == f"{T0}000"
    assert captured_topics[0].sink_options() == client_options | {
        "topic": "vehicles",
        "kafka.acks": "all",
    }
