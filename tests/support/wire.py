"""Protobuf wire format codec for tiles, handwritten to stay independent of the library under test."""

import math
import struct
from collections.abc import Iterator
from typing import NamedTuple

VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5


class Segment(NamedTuple):
    length: float = 0.0
    segment_id: int = 0
    start_node: int = 0
    end_node: int = 0
    shape: tuple[int, ...] = ()


def encode_varint(number: int) -> bytes:
    number %= 2**64
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number >> 7)
    )


def field(number: int, wire_type: int, body: bytes) -> bytes:
    length_prefix = encode_varint(len(body)) if wire_type == DELIMITED else b""
    return encode_varint(number << 3 | wire_type) + length_prefix + body


def zigzag(number: int) -> bytes:
    return encode_varint(2 * number if number >= 0 else -2 * number - 1)


def encode_segment_fields(segment: Segment) -> list[bytes]:
    """Encode the segment's non-default fields in field number order."""
    fields = [
        field(1, FIXED_64, struct.pack("<d", segment.length)),
        *(
            field(number, VARINT, encode_varint(segment[number - 1]))
            for number in (2, 3, 4)
        ),
        field(5, DELIMITED, b"".join(map(zigzag, segment.shape))),
    ]
    return [encoded for encoded, value in zip(fields, segment) if value]


def encode(*segments: Segment) -> bytes:
    return b"".join(
        field(1, DELIMITED, b"".join(encode_segment_fields(segment)))
        for segment in segments
    )


def encode_tile_from_lengths(*lengths: float) -> bytes:
    return encode(*map(Segment, lengths))


def decode(payload: bytes | None) -> list[Segment] | None:
    """Decode a payload into segments, or return None if it is missing or corrupt."""
    if payload is None:
        return None
    try:
        segments = [
            _decode_segment(body)
            for tag, body in _fields(payload)
            if tag == (1, DELIMITED)
        ]
    except (IndexError, KeyError, ValueError):
        return None
    return (
        segments if all(math.isfinite(segment.length) for segment in segments) else None
    )


def _decode_segment(body: bytes) -> Segment:
    values, shape = [0.0, 0, 0, 0], []
    for (number, wire_type), value in _fields(body):
        if (number, wire_type) == (1, FIXED_64):
            values[0] = struct.unpack("<d", value)[0]
        elif number in (2, 3, 4) and wire_type == VARINT:
            values[number - 1] = value - 2**64 * (value >= 2**63)
        elif (number, wire_type) == (5, VARINT):
            shape.append(value)
        elif (number, wire_type) == (5, DELIMITED):
            pos = 0
            while pos < len(value):
                packed, pos = _read_varint(value, pos)
                shape.append(packed)
    return Segment(*values, tuple(-(n + 1) // 2 if n % 2 else n // 2 for n in shape))


def _fields(data: bytes) -> Iterator[tuple[tuple[int, int], int | bytes]]:
    pos = 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, pos = _read_varint(data, pos)
        else:
            size, pos = (
                _read_varint(data, pos)
                if wire_type == DELIMITED
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = data[pos : pos + size], pos + size
        if number == 0 or pos > len(data):
            raise ValueError("malformed message")
        yield (number, wire_type), value


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    number = 0
    for i in range(10):
        number |= (data[pos + i] % 128) << 7 * i
        if data[pos + i] < 128:
            return number, pos + i + 1
    raise ValueError("varint too long")
