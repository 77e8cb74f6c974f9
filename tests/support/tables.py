"""An in-memory catalog for writing test input and computing expected results by brute force."""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import wire
from tests.support.wire import Segment

ROADS = "topology-geometry"
PROTOBUF = "application/x-protobuf"

TEXT = pa.string()
LONG = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us", "UTC")
SEGMENT_TYPE = pa.struct(
    zip(Segment._fields, [REAL, LONG, LONG, LONG, pa.list_(pa.int32())])
)
COLUMNS = {
    "tile_manifest": dict(
        layer=TEXT,
        version=LONG,
        partition_id=TEXT,
        payload_ref=TEXT,
        data_size=LONG,
        crc=LONG,
        listed_at=TIME,
    ),
    "tile_payloads": dict(
        payload_ref=TEXT, payload=pa.binary(), source_id=LONG, stored_at=TIME
    ),
    "tile_updates": dict(
        update_id=LONG,
        partition_id=TEXT,
        deleted=pa.bool_(),
        segment=pa.list_(SEGMENT_TYPE),
        source_id=LONG,
        edited_at=TIME,
        received_at=TIME,
    ),
    "highway_segments": dict(
        segment_id=LONG,
        length=REAL,
        start_node=LONG,
        end_node=LONG,
        shape=pa.list_(pa.int32()),
    ),
    "catalog_layers": dict(layer=TEXT, partitioning=TEXT, content_type=TEXT),
    "catalog_versions": dict(version=LONG, committed_at=TIME),
    "run_requests": dict(run_id=LONG, layer=TEXT, version=LONG, sample_fraction=REAL),
    "map_areas": dict(
        area_id=LONG, area_name=TEXT, south=REAL, west=REAL, north=REAL, east=REAL
    ),
}


def timestamp_at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def add_rows(folder: str | Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as one Parquet file. Omitted trailing columns are null."""
    records = [dict(zip(COLUMNS[table], row)) for row in rows]
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, pa.schema(COLUMNS[table]))
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / "_draft")
    (path / "_draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_catalog(folder: Path, **rows: Iterable[tuple]) -> "Tables":
    """Write a catalog with the given rows per table. Unspecified tables are empty."""
    for table in COLUMNS:
        add_rows(folder, table, rows.get(table, []))
    return Tables(folder)


def write_road_catalog(
    folder: Path, tiles: dict[str, bytes | None], **rows: Iterable[tuple]
) -> "Tables":
    """Write a catalog with the given payloads as version 4 of the road layer."""
    return write_catalog(
        folder,
        tile_manifest=[
            (ROADS, 4, tile_id, tile_id, len(data or b""))
            for tile_id, data in tiles.items()
        ],
        tile_payloads=tiles.items(),
        catalog_layers=[(ROADS, "quadtree", PROTOBUF)],
        catalog_versions=[(4, timestamp_at(0))],
        **rows,
    )


def group_by_key(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def sum_lengths(segments: Iterable[Segment] | None) -> float | None:
    return (
        None if segments is None else math.fsum(segment.length for segment in segments)
    )


def summarize_segments(
    segments: list[Segment] | None,
) -> tuple[int | None, float | None]:
    return (None, None) if segments is None else (len(segments), sum_lengths(segments))


def is_well_formed(tile_id: str) -> bool:
    return len(tile_id) == 14 and set(tile_id) <= set("0123")


class Tables:
    """Reader that loads the tables in a catalog folder as Python objects."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)

    def arrow(self, table: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{table}.parquet")

    def rows(self, table: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.arrow(table).to_pylist()]

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                if re.search(rf"\b{path.stem}\b", statement):
                    connection.register(path.stem, self.arrow(path.stem))
            return pa.table(connection.sql(statement))

    @cached_property
    def manifest(self) -> set[tuple]:
        return set(self.rows("tile_manifest"))

    @cached_property
    def payloads(self) -> dict[str, bytes | None]:
        return {ref: payload for ref, payload, *_ in self.rows("tile_payloads")}

    @cached_property
    def decoded(self) -> dict[str, list[Segment] | None]:
        return {ref: wire.decode(payload) for ref, payload in self.payloads.items()}

    @cached_property
    def geometry_layers(self) -> list[str]:
        return [
            layer
            for layer, _, content_type in self.rows("catalog_layers")
            if content_type == PROTOBUF
        ]

    @cached_property
    def committed(self) -> list[int]:
        return sorted(
            version
            for version, committed_at in self.rows("catalog_versions")
            if committed_at
        )

    @cached_property
    def road_versions(self) -> list[int]:
        return sorted(
            {version for layer, version, *_ in self.manifest if layer == ROADS}
        )

    @cache
    def handles(
        self, version: int | None = 4, layer: str | None = ROADS
    ) -> dict[str, str]:
        return {row[2]: row[3] for row in self.manifest if row[:2] == (layer, version)}

    def sizes(self, version: int = 4) -> dict[str, int | None]:
        return {row[2]: row[4] for row in self.manifest if row[:2] == (ROADS, version)}

    def tiles(
        self, version: int | None = 4, layer: str | None = ROADS
    ) -> dict[str, list | None]:
        payload_refs = self.handles(version, layer)
        return {
            tile_id: self.decoded.get(payload_refs[tile_id])
            for tile_id in sorted(payload_refs)
        }

    def readable(
        self, version: int = 4, layer: str = ROADS
    ) -> dict[str, list[Segment]]:
        tiles = self.tiles(version, layer)
        return {
            tile_id: segments
            for tile_id, segments in tiles.items()
            if segments is not None
        }

    def located(self) -> dict[str, list[Segment]]:
        return {
            tile_id: tile
            for tile_id, tile in self.readable().items()
            if is_well_formed(tile_id)
        }

    def lengths(self, version: int | None = 4, layer: str | None = ROADS) -> dict:
        return {
            tile_id: sum_lengths(tile)
            for tile_id, tile in self.tiles(version, layer).items()
        }

    def edited_tiles(self) -> dict[str, list[Segment] | None]:
        """Return each tile's segments after its latest update, or None if that update is a delete."""
        updates = sorted(
            self.rows("tile_updates"), key=lambda row: (bool(row[5]), row[5], row[0])
        )
        return {
            tile_id: (
                None if deleted else list(map(_stored, filter(None, segments or [])))
            )
            for _, tile_id, deleted, segments, *_ in updates
        }


def _stored(edited: dict) -> Segment:
    length, *ids = (edited[name] or 0 for name in Segment._fields[:4])
    shape = tuple(value or 0 for value in edited["shape"] or [])
    return Segment(float(length) if math.isfinite(length) else 0.0, *ids, shape)
