"""Minimal Protocol Buffers codec that keeps tests independent of the library's decoder."""

import struct

import numpy as np

_TRIP_SCHEMA = {
    1: ("tripId", str),
    2: ("startTime", str),
    3: ("startDate", str),
    5: ("routeId", str),
}
_POSITION_SCHEMA = {
    1: ("latitude", float),
    2: ("longitude", float),
    3: ("bearing", float),
}
_VEHICLE_SCHEMA = {
    1: ("trip", _TRIP_SCHEMA),
    2: ("position", _POSITION_SCHEMA),
    5: ("timestamp", int),
    8: ("vehicle", {1: ("id", str)}),
}
_FEED_SCHEMA = {
    1: ("header", {1: ("version", str), 3: ("timestamp", int)}),
    2: ("entity", {1: ("id", str), 4: ("vehicle", _VEHICLE_SCHEMA)}),
}
_VARINT, _FIXED64, _SIZED, _FIXED32 = 0, 1, 2, 5


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode(message: dict, schema: dict = _FEED_SCHEMA) -> bytes:
    data = b""
    for field_number, (name, field_type) in schema.items():
        field_value = message.get(name, [])
        for value in field_value if isinstance(field_value, list) else [field_value]:
            if field_type is int:
                data += _encode_varint(field_number << 3 | _VARINT) + _encode_varint(
                    int(value)
                )
            elif field_type is float:
                data += _encode_varint(field_number << 3 | _FIXED32) + struct.pack(
                    "<f", value
                )
            else:
                payload = (
                    value.encode() if field_type is str else encode(value, field_type)
                )
                data += (
                    _encode_varint(field_number << 3 | _SIZED)
                    + _encode_varint(len(payload))
                    + payload
                )
    return data


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, offset + index + 1
    raise ValueError("unfinished number")


def _decode(data: bytes, schema: dict) -> dict:
    message, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = tag >> 3, tag & 7
        if not field_number or wire_type not in (_VARINT, _FIXED64, _SIZED, _FIXED32):
            raise ValueError("bad tag")
        if wire_type == _VARINT:
            raw, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == _SIZED
                else (8 if wire_type == _FIXED64 else 4, offset)
            )
            raw = data[offset : offset + size]
            offset = offset + size
            if offset > len(data):
                raise ValueError("unfinished field")
        name, field_type = schema.get(field_number, (None, None))
        if name == "entity":
            message.setdefault(name, []).append(_decode(raw, field_type))
        elif isinstance(field_type, dict):
            message[name] = _decode(raw, field_type)
        elif field_type is float:
            message[name] = float(str(np.frombuffer(raw, "<f4")[0]))
        elif name:
            message[name] = raw.decode() if field_type is str else raw
    return message


def decode(snapshot: dict) -> dict | None:
    """Return the snapshot's decoded feed, or None if the request failed or the body is missing or malformed."""
    if snapshot["http_status"] != 200 or snapshot["content"] is None:
        return None
    try:
        return {"entity": []} | _decode(snapshot["content"], _FEED_SCHEMA)
    except ValueError:
        return None
