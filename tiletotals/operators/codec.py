"""Encoding and decoding of protobuf payloads in Arrow batches on the executors.

Spark's built-in `from_protobuf` needs a jar that PySpark does not ship, so parsing uses the
`protobuf` package. A payload is unreadable if it is null, is malformed, or contains a NaN or
infinite length. Unreadable payloads produce nulls, never a partial list of segments.
"""

import itertools
import math
import random
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

try:
    from google.protobuf import (
        descriptor_pb2,
        descriptor_pool,
        message,
        message_factory,
    )
except ImportError as error:
    raise ImportError("reading tile payloads needs the 'protobuf' package") from error

SEGMENT_FIELDS = {
    "length": pa.float64(),
    "segment_id": pa.int64(),
    "start_node": pa.int64(),
    "end_node": pa.int64(),
    "shape": pa.list_(pa.int32()),
}
# Virtual field to request when only the number of values in `shape` is needed.
SHAPE_SIZE = "shape_size"
# Metrics computed from the raw bytes, whether or not the payload can be parsed.
PAYLOAD_METRICS = {"n_bytes": len, "actual_crc": zlib.crc32}

# Decoded values use many times the memory of the encoded bytes, so batches are decoded in slices.
DECODE_SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TileFormat:
    """A tile's message type: a serialised `FileDescriptorSet` and a fully qualified message name.

    Totals sum the numeric `length_field` over the repeated message `list_field`. Fields are
    resolved by name, so any field numbers and additional fields are allowed.
    """

    descriptor_set: bytes
    message_name: str
    list_field: str = "segment"
    length_field: str = "length"

    def message_class(self) -> type:
        """Build the message class. Raises `ValueError` if a name does not match the descriptor."""
        try:
            files = descriptor_pb2.FileDescriptorSet.FromString(
                self.descriptor_set
            ).file
            tile_class = _message_class(files, self.message_name)
            math.isfinite(
                getattr(getattr(tile_class(), self.list_field).add(), self.length_field)
            )
        except (message.DecodeError, KeyError, AttributeError, TypeError) as error:
            path = f"{self.message_name}.{self.list_field}[].{self.length_field}"
            raise ValueError(
                f"the descriptor set describes no number {path}"
            ) from error
        return tile_class


@dataclass(frozen=True)
class Conversion:
    """Converts one column to the `added` columns. Each task calls `start` once for a converter."""

    added: pa.Schema
    start: Callable[[], Callable[[pa.Array], list[pa.Array]]]

    def schema_after(self, kept: Iterable[StructField]) -> StructType:
        """Return the output schema: the `kept` fields followed by the `added` fields."""
        return StructType([*kept, *from_arrow_schema(self.added)])


PASSTHROUGH = Conversion(
    pa.schema({"payload": pa.binary()}), lambda: lambda payloads: [payloads]
)


def _build_road_tile_format() -> TileFormat:
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    file = descriptor_set.file.add(name="tile.proto", syntax="proto3")
    segment_fields = file.message_type.add(name="Segment").field
    segment_fields.add(name="length", number=1, type="TYPE_DOUBLE")
    segment_fields.add(name="segment_id", number=2, type="TYPE_INT64")
    segment_fields.add(name="start_node", number=3, type="TYPE_INT64")
    segment_fields.add(name="end_node", number=4, type="TYPE_INT64")
    segment_fields.add(
        name="shape", number=5, type="TYPE_SINT32", label="LABEL_REPEATED"
    )
    tile_fields = file.message_type.add(name="Tile").field
    tile_fields.add(
        name="segment", number=1, type_name="Segment", label="LABEL_REPEATED"
    )
    return TileFormat(descriptor_set.SerializeToString(), "Tile")


ROAD_TILE_FORMAT = _build_road_tile_format()


def make_measure_conversion(
    tile_format: TileFormat = ROAD_TILE_FORMAT, facts: Sequence[str] = ()
) -> Conversion:
    """Build a conversion from payloads to the selected metrics, `n_segments` and `length_m`.

    `facts` lists keys of `PAYLOAD_METRICS`. Only the numeric results are returned to the JVM.
    """
    tile_format.message_class()
    int_fields = dict.fromkeys([*facts, "n_segments"], pa.int64())
    output_schema = pa.schema(int_fields | {"length_m": pa.float64()})

    def make_converter() -> Callable[[pa.Array], list[pa.Array]]:
        tile_class = tile_format.message_class()
        get_length = attrgetter(tile_format.length_field)

        def measure(payloads: pa.Array) -> list[pa.Array]:
            counts = [None] * len(payloads)
            totals = [None] * len(payloads)
            for row, tile in _well_formed(tile_class, payloads):
                lengths = list(
                    map(get_length, getattr(tile, tile_format.list_field)[:])
                )
                total = sum(lengths, 0.0)
                if math.isfinite(total) or all(map(math.isfinite, lengths)):
                    counts[row], totals[row] = len(lengths), total
            metrics = [_map_payloads(PAYLOAD_METRICS[name], payloads) for name in facts]
            return list(map(pa.array, [*metrics, counts, totals], output_schema.types))

        return measure

    return Conversion(output_schema, make_converter)


def make_decode_conversion(
    fields: Sequence[str], tile_format: TileFormat = ROAD_TILE_FORMAT
) -> Conversion:
    """Build a conversion from payloads to `segment`, an array of structs with the given fields."""
    types = SEGMENT_FIELDS | {SHAPE_SIZE: pa.int32()}
    element_type = pa.struct({name: types[name] for name in fields})

    def make_converter() -> Callable[[pa.Array], list[pa.Array]]:
        reader = _ColumnReader(tile_format, element_type)
        return lambda payloads: [reader.read(payloads)]

    return Conversion(pa.schema({"segment": pa.list_(element_type)}), make_converter)


def measure_payloads(
    df: DataFrame, tile_format: TileFormat = ROAD_TILE_FORMAT
) -> DataFrame:
    """Replace `payload` with `n_segments` and `length_m`."""
    return convert_column(df, make_measure_conversion(tile_format))


def decode_segments(
    df: DataFrame,
    fields: Sequence[str] = tuple(SEGMENT_FIELDS),
    tile_format: TileFormat = ROAD_TILE_FORMAT,
) -> DataFrame:
    """Replace `payload` with `segment`, an array of structs with only the given fields."""
    return convert_column(df, make_decode_conversion(fields, tile_format))


def encode_segments(
    df: DataFrame, tile_format: TileFormat = ROAD_TILE_FORMAT
) -> DataFrame:
    """Replace `segment` with the encoded `payload`. Field names must match the protobuf message.

    Null arrays and fields are omitted.
    """

    def make_converter() -> Callable[[pa.Array], list[pa.Array]]:
        tile_class = tile_format.message_class()

        def encode(segment_lists: pa.Array) -> list[pa.Array]:
            tiles = (
                tile_class(**{tile_format.list_field: row.as_py()})
                for row in segment_lists
            )
            return [pa.array([tile.SerializeToString() for tile in tiles], pa.binary())]

        return encode

    return convert_column(df, Conversion(PASSTHROUGH.added, make_converter), "segment")


def convert_column(
    df: DataFrame, conversion: Conversion, column: str = "payload"
) -> DataFrame:
    """Replace `column` with the output columns of `conversion`."""
    schema = conversion.schema_after(df.drop(column).schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = conversion.start()
        for batch in batches:
            for chunk in _slices(batch, column):
                other_cols = chunk.drop_columns(column).columns
                yield pa.record_batch(other_cols + convert(chunk[column]), schema.names)

    return df.mapInArrow(convert_batches, schema)


def _map_payloads(
    metric_fn: Callable[[bytes], int], payloads: pa.Array
) -> list[int | None]:
    return [
        None if payload is None else metric_fn(payload)
        for payload in payloads.to_pylist()
    ]


def _message_class(
    files: Iterable[descriptor_pb2.FileDescriptorProto], name: str
) -> type:
    pool = descriptor_pool.DescriptorPool()
    for file in files:
        pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(name))


def _well_formed(
    tile_class: type, payloads: pa.Array
) -> Iterator[tuple[int, message.Message]]:
    """Yield each payload's row index and parsed message, skipping null and malformed payloads."""
    for row, payload in enumerate(payloads.to_numpy(zero_copy_only=False)):
        if payload is not None:
            try:
                yield row, tile_class.FromString(payload)
            except message.DecodeError:
                continue


def _slices(batch: pa.RecordBatch, column: str) -> list[pa.RecordBatch]:
    if pa.types.is_nested(batch[column].type):
        return [batch]
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    slice_ids = np.cumsum(sizes, dtype=np.int64) // DECODE_SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
    return [batch[start:end] for start, end in itertools.pairwise(bounds)]


class _ColumnReader:
    """Decodes whole columns at once, which is several times faster than reading field by field.

    Concatenated segments parse as a single message whose fields are all repeated. A sentinel
    segment after each real one marks the record boundaries and reveals missing values.
    """

    def __init__(self, tile_format: TileFormat, element_type: pa.StructType):
        self.tile_class = tile_format.message_class()
        self.element = element_type
        list_field = self.tile_class.DESCRIPTOR.fields_by_name[tile_format.list_field]
        source_fields = dict(list_field.message_type.fields_by_name)
        source_fields["length"] = source_fields[tile_format.length_field]
        self.names = {"length"}
        self.names |= {
            "shape" if name == SHAPE_SIZE else name for name in element_type.names
        }
        file = descriptor_pb2.FileDescriptorProto(name="columns.proto", syntax="proto3")
        body_fields = file.message_type.add(name="Bodies").field
        number = list_field.number
        body_fields.add(
            name="segment", number=number, type="TYPE_BYTES", label="LABEL_REPEATED"
        )
        col_fields = file.message_type.add(name="Columns").field
        for name in self.names:
            field = source_fields[name]
            col_fields.add(
                name=name, number=field.number, type=field.type, label="LABEL_REPEATED"
            )
        self.bodies_class = _message_class([file], "Bodies")
        self.columns_class = _message_class([file], "Columns")

    def read(self, payloads: pa.Array) -> pa.ListArray:
        """Decode each payload to a list of segments, or null if it is unreadable."""
        unreadable = np.ones(len(payloads), bool)
        counts = np.zeros(len(payloads), np.int32)
        cleaned = []
        for row, tile in _well_formed(self.tile_class, payloads):
            unreadable[row], counts[row] = False, len(tile.segment)
            tile.DiscardUnknownFields()
            cleaned.append(tile.SerializePartialToString())
        columns = self._columns(
            self.bodies_class.FromString(b"".join(cleaned)).segment[:]
        )
        if "shape" in columns:
            columns[SHAPE_SIZE] = columns["shape"].value_lengths()
        parent_rows = np.repeat(np.arange(len(payloads)), counts)
        unreadable[parent_rows[~np.isfinite(columns["length"])]] = True
        segments = pa.StructArray.from_arrays(
            [columns[name] for name in self.element.names], fields=list(self.element)
        )
        return pa.ListArray.from_arrays(
            _offsets(counts), segments, mask=pa.array(unreadable)
        )

    def _columns(self, bodies: list[bytes]) -> dict[str, pa.Array]:
        """Return one array per field, retrying with a new sentinel if it collides with the data."""
        for attempt in itertools.count():
            sentinel = sentinel_value(attempt)
            delimiter = self.columns_class(
                **dict.fromkeys(self.names, [sentinel])
            ).SerializeToString()
            parsed = self.columns_class.FromString(delimiter.join([*bodies, b""]))
            arrays = {name: np.asarray(getattr(parsed, name)) for name in self.names}
            if all(
                np.count_nonzero(values == sentinel) == len(bodies)
                for values in arrays.values()
            ):
                return {
                    name: _split_on_sentinel(
                        arrays[name], sentinel, SEGMENT_FIELDS[name]
                    )
                    for name in arrays
                }


def sentinel_value(attempt: int) -> int:
    """Return an unlikely value that all numeric field types, even float32, represent exactly."""
    return random.Random(attempt).randrange(2**30, 2**31, 2**7)


def _split_on_sentinel(
    values: np.ndarray, sentinel: int, kind: pa.DataType
) -> pa.Array:
    """Split values into lists at each sentinel. Scalar types take the last value, or 0 if empty."""
    ends = np.flatnonzero(values == sentinel)
    sizes = np.diff(ends, prepend=-1) - 1
    if pa.types.is_list(kind):
        items = pa.array(values[values != sentinel]).cast(kind.value_type)
        return pa.ListArray.from_arrays(_offsets(sizes), items)
    return pa.array(np.where(sizes > 0, values[ends - 1], 0)).cast(kind)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
