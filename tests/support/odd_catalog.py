"""A small catalog of data quality edge cases. All data, including corrupt payloads, is synthetic."""

import math
import random
import zlib
from pathlib import Path

from tests.support import wire
from tests.support.tables import (
    PROTOBUF,
    ROADS,
    Tables,
    add_rows,
    timestamp_at,
    write_catalog,
)
from tests.support.wire import Segment

RAIL_LAYER = "voie ferrée/rail"
LAYERS = [
    (ROADS, "quadtree", PROTOBUF),
    (RAIL_LAYER, "quadtree", PROTOBUF),
    ("unused", "quadtree", PROTOBUF),
    ("007", "generic", "text/plain"),
]
# Version 2 was never committed, 5 was committed before 4, 7 is open and 9 is not declared.
VERSIONS = [
    (0, timestamp_at(0)),
    (1, timestamp_at(9)),
    (2, None),
    (3, timestamp_at(30)),
    (4, timestamp_at(50)),
    (5, timestamp_at(40)),
    (6, timestamp_at(60)),
]
VERSIONS += [(7, None)]
VALID_VERSIONS = (0, 3)

MALFORMED_IDS = [
    "",
    "3",
    "0" * 14 + "\n",
    "0" * 13 + " ",
    "0" * 15,
    "0" * 13 + "4",
    "😀é",
    "￮1",
]
EDGE_CASE_LENGTHS = [
    0.0,
    -1.0,
    0.5,
    1.0,
    8.0,
    math.nextafter(8, 0),
    2.0**-40,
    65536.0,
    -9e4,
    1.2e5,
]
RATES = [None, None, 1.0, 0.5, 0.5, 0.01, 0.0, -0.1, 1.5, math.nan, math.inf]


def write_edge_case_catalog(folder: Path, seed: int = 1) -> Tables:
    rng = random.Random(seed)
    tile_ids = sorted({_random_tile_id(rng) for _ in range(90)}) + MALFORMED_IDS
    payloads = {
        "water": b"",
        "shared": _random_payload(rng, 4),
        "unlisted": b"",
        "unlisted null": None,
    }
    payloads["note"] = "Notes: café\n".encode()

    def generate_payload_ref(allow_invalid: bool) -> str:
        random_value = rng.random()
        if random_value < 0.4:
            return "shared" if random_value < 0.3 else "water"
        ref = rng.choice(["{}", "{} é/../x", "{}" + "-long" * 70]).format(
            rng.getrandbits(40)
        )
        if allow_invalid and random_value > 0.96:
            return ref
        is_corrupt = allow_invalid and random_value > 0.85
        payloads[ref] = (
            _random_corrupt_payload(rng)
            if is_corrupt
            else _random_payload(rng, rng.choice([1, 2, 5, 30]))
        )
        if random_value < 0.45:
            payloads[ref] = payloads["shared"]
        return ref

    manifest, current_refs = [], {}
    for version in [0, 1, 2, 3, 4, 5, 6, 7, 9]:
        is_valid_version = version in VALID_VERSIONS
        for tile_id in tile_ids:
            needs_replacement = (
                is_valid_version
                and wire.decode(payloads.get(current_refs.get(tile_id))) is None
            )
            if needs_replacement or rng.random() < 0.25:
                current_refs[tile_id] = generate_payload_ref(not is_valid_version)
        entries = [
            (ROADS, tile_id, current_refs[tile_id])
            for tile_id in tile_ids
            if rng.random() < 0.9
        ]
        entries += [
            (RAIL_LAYER, tile_id, generate_payload_ref(True))
            for tile_id in rng.sample(tile_ids, 6)
        ]
        entries += [
            (layer, "a", "note") for layer in ["007", ROADS + " ", ROADS.title(), ""]
        ]
        entries += [
            (ROADS, "2" * 14, "water" if is_valid_version else "never uploaded")
        ]
        for layer, tile_id, ref in entries:
            row = (
                layer,
                version,
                tile_id,
                ref,
                *_random_manifest_metadata(rng, payloads.get(ref) or b""),
            )
            manifest += [row] * rng.choice([1, 1, 1, 2, 3])
    manifest += [next(row for row in manifest if row[:2] == (ROADS, 4))] * (
        len(manifest) // 2
    )
    rng.shuffle(manifest)

    layers = [ROADS, ROADS, ROADS, RAIL_LAYER, "007", "ROADS", None]
    versions = [0, 3, 3, 4, 41, None]
    tables = write_catalog(
        folder,
        tile_manifest=manifest,
        tile_updates=_random_updates(rng, tile_ids[::3] + ["new", "3" * 14]),
        catalog_layers=LAYERS,
        catalog_versions=VERSIONS,
        run_requests=[
            (run_id, *map(rng.choice, [layers, versions, RATES]))
            for run_id in range(60)
        ],
        map_areas=_random_areas(rng, tile_ids[:60:6]),
    )
    source_ids = [None, 1, 2, 3]
    timestamps = [
        None,
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(2),
        timestamp_at(2.0001),
        timestamp_at(30),
    ]
    payload_rows = [
        (*item, rng.choice(source_ids), rng.choice(timestamps))
        for item in payloads.items()
    ]
    for file_index in range(5):
        add_rows(folder, "tile_payloads", payload_rows[file_index::5])
    return tables


def centre_of(cell: str) -> tuple[float, float]:
    south, west, north, east = get_bounding_box(cell)
    return (south + north) / 2, (west + east) / 2


def get_bounding_box(cell: str) -> tuple[float, float, float, float]:
    south = -90.0
    west = -180.0
    north = 90.0
    east = 180.0
    for digit in cell:
        latitude = (south + north) / 2
        longitude = (west + east) / 2
        south, north = (latitude, north) if digit in "23" else (south, latitude)
        west, east = (longitude, east) if digit in "13" else (west, longitude)
    return south, west, north, east


def _random_tile_id(rng: random.Random) -> str:
    prefix = rng.choice(["", "0" * 11, "13131313131", "302213022", "3022130221100"])
    return prefix + "".join(rng.choices("0123", k=14 - len(prefix)))


def _random_segment(rng: random.Random) -> Segment:
    length = (
        rng.choice(EDGE_CASE_LENGTHS) if rng.random() < 0.15 else rng.uniform(5, 3000)
    )
    start = rng.randint(-20, 300)
    end = rng.choice(
        [start, start + 1, start + 1, start + 1, start + 1, 0, 7, 2**63 - 1]
    )
    shape = [rng.randint(-80, 80) * 10**6, rng.randint(-179, 179) * 10**6]
    shape += [rng.randint(-9000, 9000) for _ in range(8)]
    segment_id = 0 if rng.random() < 0.1 else rng.randint(-50, 900)
    n_values = rng.choice([0, 1, 3, 4, 5, 6, 10])
    return Segment(length, segment_id, start, end, tuple(shape[:n_values]))


def _random_payload(rng: random.Random, n_segments: int) -> bytes:
    """Generate a valid tile payload with randomly ordered fields, including unknown fields."""
    payload = wire.field(2, wire.VARINT, b"\x01")
    for _ in range(n_segments):
        fields = [
            *wire.encode_segment_fields(_random_segment(rng)),
            wire.field(9, wire.FIXED_32, b"abcd"),
        ]
        payload += wire.field(
            1, wire.DELIMITED, b"".join(rng.sample(fields, len(fields)))
        )
    return payload


def _random_corrupt_payload(rng: random.Random) -> bytes | None:
    valid_payload = _random_payload(rng, 3)
    non_finite_payloads = [
        wire.encode_tile_from_lengths(math.nan),
        wire.encode_tile_from_lengths(math.inf),
        wire.encode_tile_from_lengths(-math.inf, math.inf),
    ]
    return rng.choice(
        [
            None,
            valid_payload[:-1],
            b"<html>503</html>",
            valid_payload + rng.choice(non_finite_payloads),
        ]
    )


def _random_manifest_metadata(rng: random.Random, payload: bytes) -> tuple:
    size = rng.choice([len(payload)] * 12 + [None, None, -5, len(payload) + 1])
    crc = rng.choice([zlib.crc32(payload)] * 12 + [None, 1])
    return (
        size,
        crc,
        rng.choice(
            [
                None,
                timestamp_at(0),
                timestamp_at(1),
                timestamp_at(1.5),
                timestamp_at(40),
            ]
        ),
    )


def _random_updates(rng: random.Random, tile_ids: list[str]) -> list[tuple]:
    def generate_segment_record() -> dict | None:
        edge_cases = [
            {"length": value} for value in (None, math.nan, math.inf, -math.inf)
        ]
        edge_cases += [dict.fromkeys(Segment._fields), {"shape": [1, None, 3, 4]}]
        record = _random_segment(rng)._asdict() | rng.choice([{}] * 8 + edge_cases)
        return None if rng.random() < 0.1 else record

    rows = []
    for update_id in range(-5, 160):
        tile_id = tile_ids[0] if rng.random() < 0.33 else rng.choice(tile_ids)
        n_segments = rng.choice([None, 0, 1, 3, 3, 9])
        segments = (
            None
            if n_segments is None
            else [generate_segment_record() for _ in range(n_segments)]
        )
        edited_at = rng.choice(
            [
                None,
                timestamp_at(-500_000.5),
                timestamp_at(22),
                timestamp_at(23),
                timestamp_at(23),
                timestamp_at(23.9999),
                timestamp_at(24),
            ]
        )
        received_at = rng.choice(
            [
                timestamp_at(23),
                timestamp_at(24),
                timestamp_at(24.0001),
                timestamp_at(70),
            ]
        )
        source_id = rng.choice([None, 1, 2])
        row = (
            update_id,
            tile_id,
            rng.random() < 0.25,
            segments,
            source_id,
            edited_at,
            received_at,
        )
        rows += [row] * rng.choice([1, 1, 2, 5])
    return rng.sample(rows, len(rows))


def _random_areas(rng: random.Random, tile_ids: list[str]) -> list[tuple]:
    boxes = [
        (-90, -180, 90, 180),
        (-math.inf, -math.inf, math.inf, math.inf),
        (-90, 100, 90, -100),
        (-90, 400, 90, 20),
        (-90, 10, 90, -400),
        (-90, 5, 90, 5),
        (50, -180, -50, 180),
        (-90, -180, math.nan, 180),
        (-90, math.nan, 90, 180),
        (None, -180, 90, 180),
        (-90, 10, 90, None),
    ]
    for y, x in map(centre_of, tile_ids):
        next_y = math.nextafter(y, 90)
        next_x = math.nextafter(x, 180)
        boxes += [
            (y, x, next_y, next_x),
            (y - 1, x - 1, y, x),
            (next_y, next_x, y + 1, x + 1),
        ]
        boxes += [
            (y - margin, x - margin, y + margin, x + margin)
            for margin in (0.03, 0.3, 3, 30)
        ]
    return [
        (area_id, rng.choice([None, "Tugø", ""]), *box)
        for area_id, box in enumerate(boxes)
    ]
