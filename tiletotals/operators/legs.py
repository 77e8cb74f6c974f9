"""Split shapes into straight legs with absolute coordinates.

Shapes are delta-encoded, and Spark's array functions need quadratic time to compute cumulative
sums. NumPy computes them in a single pass over each Arrow batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tiletotals.functions.geodesy import UNITS_PER_DEGREE

LEG_COLUMNS = (
    "is_first boolean, latitude bigint, longitude bigint, north bigint, east bigint"
)
HALF_CIRCLE_UNITS = 180 * UNITS_PER_DEGREE


def explode_legs(roads: DataFrame) -> DataFrame:
    """Explode `shape` into legs, each with a start point, `north`/`east` deltas and `is_first`.

    Legs are normalised to point north, or east if the latitude is constant, so they do not depend
    on the road's digitisation direction. Longitude deltas wrap to the shorter arc. A road with
    fewer than two points, or with an out-of-range coordinate, yields one row with null coordinates.
    """
    leg_schema = StructType.fromDDL(LEG_COLUMNS)
    leg_names = leg_schema.names

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            road_idx, columns = _compute_legs(batch["shape"])
            attrs = batch.drop_columns("shape").take(road_idx)
            yield pa.record_batch(
                attrs.columns + columns, names=attrs.schema.names + leg_names
            )

    return roads.mapInArrow(
        explode_batches,
        StructType(roads.drop("shape").schema.fields + leg_schema.fields),
    )


def _compute_legs(shapes: pa.ListArray) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the row index of each leg's road and the arrays for `LEG_COLUMNS`."""
    road_idx, point_idx, points = _flatten_points(shapes)
    is_valid = np.bincount(road_idx, minlength=len(shapes)) >= 2
    is_valid[
        road_idx[
            (np.abs(points) > [HALF_CIRCLE_UNITS // 2, HALF_CIRCLE_UNITS]).any(axis=1)
        ]
    ] = False

    end_idx = np.flatnonzero((point_idx > 0) & is_valid[road_idx])
    delta = points[end_idx] - points[end_idx - 1]
    delta[:, 1] = (delta[:, 1] + HALF_CIRCLE_UNITS) % (
        2 * HALF_CIRCLE_UNITS
    ) - HALF_CIRCLE_UNITS
    is_reversed = (delta[:, 0] < 0) | ((delta[:, 0] == 0) & (delta[:, 1] < 0))
    delta[is_reversed] *= -1
    legs = np.hstack([points[end_idx - 1 + is_reversed], delta])

    invalid_idx = np.flatnonzero(~is_valid)
    nulls = pa.nulls(len(invalid_idx), pa.int64())
    is_first = pa.array(
        np.concatenate([point_idx[end_idx] == 1, np.ones(len(invalid_idx), bool)])
    )
    columns = [pa.concat_arrays([pa.array(values), nulls]) for values in legs.T]
    return np.concatenate([road_idx[end_idx], invalid_idx]), [is_first, *columns]


def _flatten_points(shapes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's road index, index within that road, and absolute coordinates."""
    offsets = shapes.offsets.to_numpy()
    n_points = np.diff(offsets) // 2
    road_idx = np.repeat(np.arange(len(shapes)), n_points)
    start_idx = (np.cumsum(n_points) - n_points)[road_idx]
    point_idx = np.arange(len(road_idx)) - start_idx
    deltas = shapes.values.to_numpy()[
        (offsets[road_idx] + 2 * point_idx)[:, None] + [0, 1]
    ]
    prefix_sums = np.cumsum(deltas, axis=0, dtype=np.int64)
    return road_idx, point_idx, prefix_sums - prefix_sums[start_idx] + deltas[start_idx]
