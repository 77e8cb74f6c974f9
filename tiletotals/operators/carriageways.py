"""Detection of parallel carriageways.

Legs are split into short pieces in earth-centred coordinates, which avoids special cases at the
antimeridian and poles. Pieces in the same small grid cube with a similar heading are aggregated
into a bundle, which bounds the row count per location regardless of road density. Nearby bundles
are then projected onto each other. Where m roads run in parallel, each counts for 1/m of the
overlap. Roads that only cross or meet are unaffected, and a road is never matched with itself.

Pieces and bundles are many times larger than their legs, so the legs are shuffled by region and a
single task splits, aggregates and compares them. Only skewed regions that are too large for one
task are aggregated across multiple tasks, with their bundles then repartitioned by cell.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiletotals.functions.geodesy import EARTH_RADIUS_M, RADIANS_PER_UNIT
from tiletotals.functions.totals import sum_or_zero
from tiletotals.operators.batches import rebatch_by_group

PIECE_M = 48
BUNDLE_M = 8
BUNDLE_DEGREES = 5
# Each task processes whole cubic cells of this size, plus a halo of bundles just outside them.
CELL_M = 2048
REGION_M = 4 * CELL_M
# Long legs are split into sections of this many pieces before being assigned to regions.
PIECES_PER_SECTION = 16
# Strict upper bound on the distance from a piece to its bundle's midpoint along any axis.
BUNDLE_SPREAD_M = 6 * BUNDLE_M
MAX_GAP_M = 200
# Shorter overlaps are coordinate rounding errors where two roads meet end to end.
MIN_OVERLAP_M = 0.25

PIECES_PER_TASK = 250_000
MAX_BUNDLES_IN_MEMORY = 10_000
MAX_PAIRS_IN_MEMORY = 500_000

AXES = "xyz"


def compute_parallel_overlap(
    legs_df: DataFrame, max_gap_m: float, max_angle_degrees: float
) -> DataFrame:
    """Return one row with `parallel_m`, the length to subtract so parallel roads count once.

    `legs_df` holds distinct arcs, with `latitude`, `longitude`, `north` and `east` in shape units,
    a positive length in `metres`, and a numeric `road` id. It is scanned more than once.
    """
    if not (0 <= max_angle_degrees <= 30 and 0 <= max_gap_m <= MAX_GAP_M):
        raise ValueError(
            f"carriageways can be 0 to 30 degrees and 0 to {MAX_GAP_M} metres apart"
        )
    radius_m = PIECE_M + 2 * BUNDLE_M + max_gap_m

    def compute_surplus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "cell", MAX_BUNDLES_IN_MEMORY):
            bundles = _Bundles(batch, max_gap_m, max_angle_degrees)
            surpluses = [
                bundles.surplus(*pairs) for pairs in bundles.neighbours(radius_m)
            ]
            yield pa.record_batch({"surplus_m": [math.fsum(surpluses)]})

    sections_df = _split_into_sections(legs_df, radius_m + BUNDLE_SPREAD_M)
    n_partitions, skewed_regions = _plan_partitions(sections_df)
    is_skewed = F.col("region").isin(skewed_regions)
    unskewed_df = sections_df.filter(~is_skewed).repartition(n_partitions, "region")
    # Cells must not span partitions. Spark skips this second shuffle as the partitioning matches.
    cells_df = _replicate_to_cells(
        _aggregate_bundles(_pieces(unskewed_df)).repartition(n_partitions, "region"),
        radius_m,
    )
    if skewed_regions:
        skewed_df = _aggregate_bundles(_pieces(sections_df.filter(is_skewed)))
        cells_df = cells_df.unionByName(
            _replicate_to_cells(skewed_df, radius_m).repartition("cell")
        )
    surplus_df = cells_df.sortWithinPartitions("cell").mapInArrow(
        compute_surplus, "surplus_m double"
    )
    return surplus_df.agg(sum_or_zero("surplus_m").alias("parallel_m"))


def _split_into_sections(legs_df: DataFrame, margin: float) -> DataFrame:
    """Return a row per section (pieces `first` to `last` of `n`) and `region` within `margin`."""
    # Antipodal points have no unique shortest path.
    arcs_df = _add_arc_geometry(
        legs_df.filter(F.col("metres") < math.pi * EARTH_RADIUS_M - 1)
    )
    sections_df = (
        arcs_df.selectExpr("*", f"ceil(metres / {PIECE_M}) AS n")
        .selectExpr("*", f"explode(sequence(1, n, {PIECES_PER_SECTION})) AS first")
        .selectExpr("*", f"least(first + {PIECES_PER_SECTION - 1}, n) AS last")
        .selectExpr(
            "*",
            *_piece_midpoint_sql("first", "first_"),
            *_piece_midpoint_sql("last", "last_"),
        )
    )
    for a in AXES:
        low = f"floor((least(first_{a}, last_{a}) - {margin}D) / {REGION_M})"
        high = f"floor((greatest(first_{a}, last_{a}) + {margin}D) / {REGION_M})"
        sections_df = sections_df.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS region_{a}"
        )
    region_sql = f"{_cube_id_sql('region_x', 'region_y', 'region_z')} AS region"
    leg_cols = ["road", "latitude", "longitude", "north", "east", "metres"]
    return sections_df.selectExpr(region_sql, *leg_cols, "n", "first", "last")


def _plan_partitions(sections_df: DataFrame) -> tuple[int, list[int]]:
    """Return the partition count needed to aggregate pieces in memory, and the skewed regions.

    A skewed region has too many pieces for one task. They never outnumber the partitions.
    """
    sizes_df = sections_df.groupBy("region").agg(
        F.expr("sum(last - first + 1) AS n_pieces")
    )
    skewed_region = F.when(F.col("n_pieces") > PIECES_PER_TASK, F.col("region"))
    n_pieces, skewed_regions = sizes_df.agg(
        sum_or_zero("n_pieces"), F.collect_list(skewed_region)
    ).first()
    n_cores = sections_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_pieces / PIECES_PER_TASK), n_cores), skewed_regions


def _add_arc_geometry(legs_df: DataFrame) -> DataFrame:
    """Add each leg's `arc` in radians, and the unit vectors `from_*` and `to_*` of its ends."""

    def unit_vector_sql(latitude: str, longitude: str, name: str) -> list[str]:
        lat, lon = (
            f"({angle}) * {RADIANS_PER_UNIT}D" for angle in (latitude, longitude)
        )
        terms = [f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"]
        return [f"{term} AS {name}{a}" for term, a in zip(terms, AXES)]

    return legs_df.selectExpr(
        "*",
        f"metres / {EARTH_RADIUS_M}D AS arc",
        *unit_vector_sql("latitude", "longitude", "from_"),
        *unit_vector_sql("latitude + north", "longitude + east", "to_"),
    )


def _piece_midpoint_sql(k: str, name: str = "") -> list[str]:
    """Return SQL for the midpoint coordinates of piece `k` (1-based) of an arc's `n` pieces."""
    angle = f"({k} - 0.5D) / n * arc"
    scale = f"({EARTH_RADIUS_M}D / sin(arc))"
    return [
        f"(sin(arc - {angle}) * from_{a} + sin({angle}) * to_{a}) * {scale} AS {name}{a}"
        for a in AXES
    ]


def _pieces(sections_df: DataFrame) -> DataFrame:
    """Explode sections into equal pieces with midpoint `x`, `y`, `z`, tangent `t*`, `bearing`."""
    pieces_df = _add_arc_geometry(sections_df).selectExpr(
        "*", "explode(sequence(first, last)) AS k"
    )
    return pieces_df.selectExpr(
        "region",
        "road",
        f"arc / n * {EARTH_RADIUS_M}D AS metres",
        "(k - 0.5D) / n * arc AS gone",
        "arc - gone AS ahead",
        *_piece_midpoint_sql("k"),
        *[
            f"(cos(gone) * to_{a} - cos(ahead) * from_{a}) / sin(arc) AS t{a}"
            for a in AXES
        ],
        f"pmod(degrees(atan2(x * ty - y * tx, tz * {EARTH_RADIUS_M}D)), 360) AS bearing",
    )


def _aggregate_bundles(pieces_df: DataFrame) -> DataFrame:
    """Compute each bundle's midpoint, direction, `extent`, `metres` and `road` (null if mixed)."""
    along_sql = " + ".join(f"pmod({a}, {BUNDLE_M}) * t{a}" for a in AXES)
    oriented_df = pieces_df.selectExpr(
        "*", "IF(bearing < 180, 1, -1) AS way", f"way * ({along_sql}) AS along"
    )
    cube_keys = [F.floor(F.col(a) / BUNDLE_M) for a in AXES]
    heading_bucket = F.floor(F.col("bearing") % 180 / BUNDLE_DEGREES)
    bundles_df = oriented_df.groupBy("region", *cube_keys, heading_bucket).agg(
        *[F.avg(a).alias(f"mean_{a}") for a in [*AXES, "along"]],
        *[F.expr(f"avg(way * t{a}) AS t{a}") for a in AXES],
        F.expr("max(along + metres / 2) AS front"),
        F.expr("min(along - metres / 2) AS back"),
        F.expr("IF(min(road) = max(road), min(road), NULL) AS road"),
        F.sum("metres").alias("metres"),
    )
    midpoint_exprs = [
        f"mean_{a} + ((front + back) / 2 - mean_along) * t{a} AS {a}" for a in AXES
    ]
    return bundles_df.selectExpr(
        "region",
        *midpoint_exprs,
        "tx",
        "ty",
        "tz",
        "front - back AS extent",
        "metres",
        "road",
    )


def _replicate_to_cells(bundles_df: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each bundle to every `cell` of its region within `radius_m`.

    `at_home` flags the cell containing the bundle's midpoint. Bundles at the outer edge of a
    region's margin may be incomplete, but they are out of range of all its cells.
    """
    for a in AXES:
        bounds = [f"floor(({a} {sign} {radius_m}D) / {CELL_M})" for sign in "-+"]
        bundles_df = bundles_df.selectExpr(
            "*", f"explode(sequence({', '.join(bounds)})) AS cell_{a}"
        )
    cell_cols = [f"cell_{a}" for a in AXES]
    region_sql = _cube_id_sql(
        *[f"floor({col} / {REGION_M // CELL_M})" for col in cell_cols]
    )
    in_cell_sql = " AND ".join(f"cell_{a} = floor({a} / {CELL_M})" for a in AXES)
    return (
        bundles_df.filter(f"region = {region_sql}")
        .selectExpr(
            "*", f"{_cube_id_sql(*cell_cols)} AS cell", f"{in_cell_sql} AS at_home"
        )
        .drop("region", *cell_cols)
    )


def _cube_id_sql(x: str, y: str, z: str) -> str:
    return f"({x} << 40) + ({y} << 20) + {z}"


class _Bundles:
    """Bundles from a batch of complete cells. Halo copies (not `at_home`) are only neighbours."""

    def __init__(
        self, block: pa.RecordBatch, max_gap_m: float, max_angle_degrees: float
    ):
        self.max_gap_m = max_gap_m
        self.min_cosine = math.cos(math.radians(max_angle_degrees))
        self.cell = np.unique(block["cell"], return_inverse=True)[1]
        self.at_home = np.flatnonzero(block["at_home"])
        self.middle = np.column_stack([block[a] for a in AXES])
        direction = np.column_stack([block[f"t{a}"] for a in AXES])
        self.direction = direction / np.linalg.norm(direction, axis=1, keepdims=True)
        self.half = block["extent"].to_numpy() / 2
        # Average number of parallel roads in the bundle.
        self.depth = block["metres"].to_numpy() / (2 * self.half)
        self.road = block["road"].fill_null(0).to_numpy()
        self.is_single = block["road"].is_valid().to_numpy(zero_copy_only=False)

    def neighbours(self, radius_m: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each `at_home` bundle with itself and all others in its 3x3x3 grid neighbourhood."""
        side = int(CELL_M / radius_m) + 8
        strides = side ** np.arange(3)
        bucket = (
            self.cell * side**3
            + (self.middle // radius_m).astype(np.int64) @ strides % side**3
        )
        order = np.argsort(bucket)
        deltas = np.array(list(itertools.product([-1, 0, 1], repeat=3))) @ strides
        query_buckets = bucket[self.at_home, None]
        adjacent = (
            query_buckets - query_buckets % side**3 + (query_buckets + deltas) % side**3
        )
        starts = np.searchsorted(bucket[order], adjacent)
        counts = np.searchsorted(bucket[order], adjacent, "right") - starts
        chunk_ids = counts.sum(axis=1).cumsum() // MAX_PAIRS_IN_MEMORY
        for chunk in np.split(
            np.arange(len(query_buckets)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            sizes = counts[chunk].ravel()
            offsets = np.repeat(starts[chunk].ravel() - sizes.cumsum() + sizes, sizes)
            candidates = order[offsets + np.arange(len(offsets))]
            yield np.repeat(self.at_home[chunk], counts[chunk].sum(axis=1)), candidates

    def surplus(self, a: np.ndarray, b: np.ndarray) -> float:
        """Return the length to subtract from bundles `a`, using a sweep line over the overlaps."""
        a, b, start, stop = self._overlaps(a, b)
        same_road = (
            self.is_single[a] & self.is_single[b] & (self.road[a] == self.road[b])
        )
        own_depth = np.where(
            same_road, self.depth[b], np.minimum(self.depth[b], a == b)
        )
        # Round to integer thousandths so the running sums return to exactly zero after each bundle.
        depths = np.rint(
            1000 * np.column_stack([self.depth[b] - own_depth, self.depth[b]])
        )
        bundle = np.tile(a, 2)
        position = np.concatenate([start, stop])
        order = np.lexsort([position, bundle])
        other_depth, total_depth = (
            np.vstack([depths, -depths])[order].cumsum(axis=0)[:-1].T
        )
        metres = np.diff(position[order]) * self.depth[bundle[order][:-1]]
        return float(metres @ (other_depth / np.maximum(total_depth, 1)))

    def _overlaps(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pairs that run in parallel, with their overlap intervals along `a`."""
        cosine = np.vecdot(self.direction[a], self.direction[b])
        is_aligned = (np.abs(cosine) >= self.min_cosine) | (a == b)
        a = a[is_aligned]
        b = b[is_aligned]
        cosine = cosine[is_aligned]
        delta = self.middle[b] - self.middle[a]
        offset = np.vecdot(delta, self.direction[a])
        projected_half = self.half[b] * np.abs(cosine)
        start = np.maximum(offset - projected_half, -self.half[a])
        stop = np.minimum(offset + projected_half, self.half[a])
        centre = (start + stop) / 2
        delta += ((centre - offset) / cosine)[:, None] * self.direction[b]
        gap = np.linalg.norm(delta - centre[:, None] * self.direction[a], axis=1)
        is_match = ((stop - start > MIN_OVERLAP_M) & (gap <= self.max_gap_m)) | (a == b)
        return a[is_match], b[is_match], start[is_match], stop[is_match]
