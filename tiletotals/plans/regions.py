"""Road length by region. These jobs skip unreadable tiles and tiles with malformed ids."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiletotals.functions import quadtree
from tiletotals.functions.quadtree import TILE_LEVEL, cell_name, cell_number
from tiletotals.operators.joins import lookup_join
from tiletotals.operators.payloads import measure_tiles, readable
from tiletotals.settings import ROAD_LAYER, VERSION
from tiletotals.sources.catalog import Catalog, read_table
from tiletotals.sources.schemas import AREAS
from tiletotals.workspace import checkpoint

# This quadtree level has 4^7 cells, each containing up to 4^7 tiles.
MIDDLE_LEVEL = TILE_LEVEL // 2

# The spatial index uses grids whose cells are 2^shift tiles wide. Each area is indexed on the
# finest grid where it spans fewer than `CELLS_ACROSS_AREA` cells.
GRID_SHIFTS = (0, 3, 6, 9, 12)
CELLS_ACROSS_AREA = 16


def length_pyramid(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Roll up road length and density to every zoom level coarser than the tile level."""
    return (
        _read_located_tiles(spark, catalog, layer, version)
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TILE_LEVEL - 1))))
        .groupBy("level", cell_number("tile", "level").alias("cell"))
        .agg(*_tile_totals())
        .withColumn("cell", cell_name("cell"))
        .withColumn("metres_per_km2", F.col("length_m") / quadtree.area_km2("cell"))
    )


def length_by_area(
    spark: SparkSession, catalog: str, layer: str = ROAD_LAYER, version: int = VERSION
) -> DataFrame:
    """Sum road length per bounding box in `map_areas`, over the tiles whose centre it contains.

    South and west bounds are inclusive, north and east bounds exclusive. A box with west > east
    crosses the antimeridian. Each tile is joined only to the boxes that intersect its grid cell.
    """
    areas = read_table(spark, catalog, AREAS)
    tiles = _read_located_tiles(spark, catalog, layer, version).select(
        "n_segments",
        "length_m",
        quadtree.grid_row_index("partition_id").alias("row"),
        quadtree.grid_column_index("partition_id").alias("column"),
    )
    tile_cells = tiles.withColumn(
        "shift", F.explode(F.lit(list(GRID_SHIFTS)))
    ).selectExpr("*", "row >> shift AS cell_row", "column >> shift AS cell_column")
    join_keys = ["shift", "cell_row", "cell_column"]
    area_totals = (
        lookup_join(
            tile_cells, _explode_area_cells(areas), join_keys, ["row", "column"]
        )
        .filter(
            "row BETWEEN first_row AND last_row AND column BETWEEN first_column AND last_column"
        )
        .groupBy("area_id")
        .agg(*_tile_totals())
    )
    return (
        areas.select("area_id", "area_name")
        .join(area_totals, "area_id", "left")
        .fillna(0)
    )


def balanced_length_cells(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    limit_m: float = 100_000.0,
) -> DataFrame:
    """Subdivide the quadtree until each cell has at most `limit_m` of road or is a single tile.

    Each tile is assigned to its coarsest ancestor cell within the limit. Levels finer and coarser
    than `MIDDLE_LEVEL` are searched separately, so no window or broadcast exceeds 4^7 rows.
    """
    tiles = _read_located_tiles(spark, catalog, layer, version).select(
        "tile", "length_m"
    )
    fine_cells = _assign_coarsest_cell(tiles, range(MIDDLE_LEVEL, TILE_LEVEL), limit_m)
    # From here on, each middle-level cell is keyed by the number of its first tile.
    first_tile = cell_number("tile", MIDDLE_LEVEL) * 4 ** (TILE_LEVEL - MIDDLE_LEVEL)
    fine_totals = checkpoint(
        fine_cells.groupBy(
            first_tile.alias("tile"), F.coalesce("cell", "tile").alias("fine_cell")
        ).agg(F.count("*").alias("n_tiles"), F.sum("length_m").alias("length_m"))
    )
    middle_totals = fine_totals.groupBy("tile").agg(F.sum("length_m").alias("length_m"))
    coarse_cells = _assign_coarsest_cell(
        middle_totals, range(MIDDLE_LEVEL), limit_m
    ).select("tile", "cell")
    return (
        fine_totals.join(F.broadcast(coarse_cells), "tile")
        .groupBy(F.coalesce("cell", "fine_cell").alias("cell"))
        .agg(F.sum("n_tiles").alias("n_tiles"), F.sum("length_m").alias("length_m"))
        .withColumn("cell", cell_name("cell"))
    )


def _read_located_tiles(
    spark: SparkSession, catalog: str, layer: str, version: int
) -> DataFrame:
    """Measure the readable tiles with well-formed ids and add the tile number as `tile`."""
    source = Catalog(spark, catalog)
    tiles = source.tiles(layer, version).filter(quadtree.is_well_formed())
    measured = readable(measure_tiles(tiles, source.payloads()))
    return measured.withColumn("tile", quadtree.tile_number())


def _tile_totals() -> list[Column]:
    return [
        F.count("*").alias("n_tiles"),
        F.sum("n_segments").alias("n_segments"),
        F.sum("length_m").alias("length_m"),
    ]


def _assign_coarsest_cell(df: DataFrame, levels: range, limit_m: float) -> DataFrame:
    """Add `cell`: each row's coarsest cell among `levels` that is within the limit, or null.

    The window partition keys are nested, so the windows share one shuffle. Every level is checked,
    since negative lengths can make a cell's total smaller than its child's.
    """
    level_cols = [f"level_{level}" for level in levels]
    candidates = []
    for depth, level_col in enumerate(level_cols, start=1):
        cell_length = F.sum("length_m").over(Window.partitionBy(*level_cols[:depth]))
        candidates.append(F.when(cell_length <= limit_m, F.col(level_col)))
    cells = df.withColumns(
        dict(zip(level_cols, (cell_number("tile", level) for level in levels)))
    )
    return cells.select(*df.columns, F.coalesce(*candidates).alias("cell"))


def _explode_area_cells(areas: DataFrame) -> DataFrame:
    """Convert areas to tile row and column ranges, with one row per intersecting grid cell."""
    lon_ranges = F.expr(
        "IF(west > east, array(array(west, 180D), array(-180D, east)), array(array(west, east)))"
    )
    boxes = (
        areas.dropna(subset=["south", "west", "north", "east"])
        .withColumn("span", F.explode(lon_ranges))
        .select(
            "area_id",
            quadtree.first_tile_index_from(F.col("south"), 180).alias("first_row"),
            (quadtree.first_tile_index_from(F.col("north"), 180) - 1).alias("last_row"),
            quadtree.first_tile_index_from(F.col("span")[0], 360).alias("first_column"),
            (quadtree.first_tile_index_from(F.col("span")[1], 360) - 1).alias(
                "last_column"
            ),
        )
        .filter("first_row <= last_row AND first_column <= last_column")
    )
    extent = F.expr("greatest(last_row - first_row, last_column - first_column)")
    shift = F.coalesce(
        *[F.when(extent < CELLS_ACROSS_AREA << bits, bits) for bits in GRID_SHIFTS]
    )
    return (
        boxes.withColumn("shift", shift)
        .selectExpr(
            "*", "explode(sequence(first_row >> shift, last_row >> shift)) AS cell_row"
        )
        .selectExpr(
            "*",
            "explode(sequence(first_column >> shift, last_column >> shift)) AS cell_column",
        )
    )
