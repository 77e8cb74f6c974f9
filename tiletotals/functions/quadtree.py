"""Column expressions for quadtree tile ids.

Each digit halves the latitude and longitude ranges and selects a quadrant: 0 south-west,
1 south-east, 2 north-west, 3 north-east. The first k digits identify the ancestor cell at level k.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiletotals.functions.geodesy import EARTH_RADIUS_M

TILE_LEVEL = 14
REGION_LEVEL = 2


def is_well_formed(tile_id: str = "partition_id") -> Column:
    """Check that the entire id consists of exactly `TILE_LEVEL` digits from 0 to 3."""
    return F.col(tile_id).rlike(rf"\A[0-3]{{{TILE_LEVEL}}}\z")


def cell_at(level: int | Column, tile_id: str = "partition_id") -> Column:
    """Return the id of the cell at `level` that contains the given tile or finer cell."""
    return F.substring(tile_id, 1, level)


def tile_number(tile_id: str = "partition_id") -> Column:
    """Encode a tile id as an integer for cheaper hashing and sorting, or null if it is malformed.

    The id is parsed in base 4 with a leading 1, so numbers never collide across levels. Tiles with
    close numbers are usually close on the map.
    """
    return F.when(
        is_well_formed(tile_id), F.conv(tile_id, 4, 10).cast("int") + 4**TILE_LEVEL
    )


def cell_number(number_col: str, level: int | str) -> Column:
    """Convert a tile number to its ancestor's number at `level`, a literal or a column name."""
    return F.expr(f"{number_col} >> 2 * ({TILE_LEVEL} - {level})")


def cell_name(number_col: str) -> Column:
    """Decode a cell or tile number to its string id."""
    return F.substring(F.conv(F.col(number_col).cast("string"), 10, 4), 2, TILE_LEVEL)


def grid_row_index(cell: str) -> Column:
    """Return the cell's zero-based row index at its level, counting from the south."""
    return _decode_axis_index(cell, "0011")


def grid_column_index(cell: str) -> Column:
    """Return the cell's zero-based column index at its level, counting from the west."""
    return _decode_axis_index(cell, "0101")


def centre_latitude(cell: str) -> Column:
    """Return the latitude of a cell's centre in degrees, exact in floating point."""
    return (grid_row_index(cell) + 0.5) * 180 / _cells_per_axis(cell) - 90


def centre_longitude(cell: str) -> Column:
    """Return the longitude of a cell's centre in degrees, exact in floating point."""
    return (grid_column_index(cell) + 0.5) * 360 / _cells_per_axis(cell) - 180


def first_tile_index_from(edge: Column, extent: int) -> Column:
    """Return the index of the first tile row or column centred at or past `edge` degrees.

    Use an `extent` of 180 for rows and 360 for columns. The final step compares the edge with an
    exact centre, so an edge that falls on a centre is handled correctly.
    """
    tile_size = extent / 2**TILE_LEVEL
    origin = -extent / 2
    clamped_edge = F.least(F.greatest(edge, F.lit(origin)), F.lit(-origin))
    index = F.floor((clamped_edge - origin) / tile_size).cast("int")
    return index + ((index + 0.5) * tile_size + origin < clamped_edge).cast("int")


def area_km2(cell: str) -> Column:
    """Return the area of a cell's latitude/longitude bounding box in square kilometres."""
    height = F.pi() / _cells_per_axis(cell)
    band = 2 * F.cos(F.radians(centre_latitude(cell))) * F.sin(height / 2)
    return (EARTH_RADIUS_M / 1000) ** 2 * 2 * height * band


def _cells_per_axis(cell: str) -> Column:
    return F.pow(F.lit(2.0), F.length(cell))


def _decode_axis_index(cell: str, digit_to_bit: str) -> Column:
    bits = F.concat(F.lit("0"), F.translate(cell, "0123", digit_to_bit))
    return F.conv(bits, 2, 10).cast("int")
