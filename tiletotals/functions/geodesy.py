"""Geometry expressions for road shapes, using a spherical Earth model.

A shape is a flat, delta-encoded array of (latitude, longitude) pairs in microdegrees. The first
pair is absolute and each later pair is an offset from the previous point. An unpaired trailing
value is ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
UNITS_PER_DEGREE = 1_000_000
RADIANS_PER_UNIT = math.radians(1 / UNITS_PER_DEGREE)
METRES_PER_UNIT = EARTH_RADIUS_M * RADIANS_PER_UNIT


def has_line(shape_size: Column) -> Column:
    """Return whether a shape array of this size contains at least two points."""
    return shape_size >= 4


def shape_endpoints(
    shape: Column,
) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """Return the (latitude, longitude) of a shape's first and last points, in degrees."""
    indices = F.sequence(F.lit(0), F.greatest(F.size(shape) - 2, F.lit(0)), F.lit(2))

    def get_start_coord(axis: int) -> Column:
        return F.get(shape, axis) / UNITS_PER_DEGREE

    def get_end_coord(axis: int) -> Column:
        total = F.aggregate(
            indices, F.lit(0.0), lambda acc, i: acc + F.get(shape, i + axis)
        )
        return total / UNITS_PER_DEGREE

    return (get_start_coord(0), get_start_coord(1)), (
        get_end_coord(0),
        get_end_coord(1),
    )


def great_circle_m(latitude: Column, delta_lat: Column, delta_lon: Column) -> Column:
    """Return the haversine distance in metres, given a start latitude and deltas in microdegrees."""
    half_unit_rad = RADIANS_PER_UNIT / 2
    cos_product = F.cos(latitude * RADIANS_PER_UNIT) * F.cos(
        (latitude + delta_lat) * RADIANS_PER_UNIT
    )
    haversine = F.pow(F.sin(delta_lat * half_unit_rad), 2) + cos_product * F.pow(
        F.sin(delta_lon * half_unit_rad), 2
    )
    central_angle = 2 * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
    return F.when(latitude.isNotNull(), EARTH_RADIUS_M * central_angle)


def shape_length_m(shape: Column) -> Column:
    """Return the great-circle length in metres of a shape with at least two points."""

    def add_leg(acc: Column, index: Column) -> Column:
        latitude = acc["latitude"]
        delta_lat = shape[index]
        length_m = acc["metres"] + great_circle_m(latitude, delta_lat, shape[index + 1])
        return F.struct(
            (latitude + delta_lat).alias("latitude"), length_m.alias("metres")
        )

    initial = F.struct(
        shape[0].cast("bigint").alias("latitude"), F.lit(0.0).alias("metres")
    )
    delta_indices = F.sequence(F.lit(2), F.size(shape) - 2, F.lit(2))
    return F.aggregate(delta_indices, initial, add_leg)["metres"]
