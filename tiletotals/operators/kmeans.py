"""Two-dimensional k-means with multiple initialisations to avoid poor local minima.

The initialisations run on a fixed-size grid summary of the points. Spark then runs Lloyd's
algorithm on all points, starting from the best result, and usually converges within two passes.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tiletotals.settings import SEED

Point = tuple[float, float]

GRID_CELLS_ACROSS = 64
N_INITIALISATIONS = 16
# Stop when updating the centres would reduce the sum of squared distances by at most this fraction.
CONVERGENCE_TOLERANCE = 1e-3


def nearest_centre(centres: list[Point]) -> Column:
    """Return the index of the centre nearest to (`x`, `y`), breaking ties by lowest index."""
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centres(points: DataFrame, k: int, seed: int = SEED) -> list[Point]:
    """Fit `k` non-empty clusters to checkpointed points and return their centres.

    If there are fewer than `k` distinct points, each one becomes a centre.
    """
    centres = _best_initial_centres(points, k, np.random.default_rng(seed))
    while centres:
        clusters = _assign_clusters(points, centres)
        means = [tuple(c.low) if c.low == c.high else (c.x, c.y) for c in clusters]
        splittable = [index for index, c in enumerate(clusters) if c.low != c.high]
        if len(clusters) < k and splittable:
            worst = max(splittable, key=lambda index: clusters[index].cost)
            means[worst : worst + 1] = [
                tuple(clusters[worst].low),
                tuple(clusters[worst].high),
            ]
        else:
            active_centres = [centres[c.centre] for c in clusters]
            squared_shifts = np.square(np.subtract(means, active_centres)).sum(axis=1)
            cost_reduction = np.dot(squared_shifts, [c.n for c in clusters])
            if cost_reduction <= CONVERGENCE_TOLERANCE * sum(c.cost for c in clusters):
                return active_centres
        centres = means
    return []


def _squared_distances(centres: list[Point]) -> Column:
    terms = [f"pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2)" for x, y in centres]
    return F.expr(f"array({', '.join(terms)})")


def _assign_clusters(points: DataFrame, centres: list[Point]) -> list[Row]:
    """Assign points to their nearest centre and collect statistics for each non-empty cluster."""
    point = F.struct("x", "y")
    clusters = points.groupBy(nearest_centre(centres).alias("centre")).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.sum(F.array_min(_squared_distances(centres))).alias("cost"),
        F.min(point).alias("low"),
        F.max(point).alias("high"),
    )
    return sorted(clusters.collect())


def _best_initial_centres(
    points: DataFrame, k: int, rng: np.random.Generator
) -> list[Point]:
    extent = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()[0]
    if extent is None:
        return []
    cell_size = extent / GRID_CELLS_ACROSS or 1.0
    cells = points.groupBy(
        F.rint(F.col("x") / cell_size), F.rint(F.col("y") / cell_size)
    )
    summary = np.array(
        sorted(cells.agg(F.avg("x"), F.avg("y"), F.count("*")).collect())
    )
    cell_means = summary[:, 2:4]
    weights = summary[:, 4]
    runs = [
        _weighted_kmeans(cell_means, weights, k, rng) for _ in range(N_INITIALISATIONS)
    ]
    return [tuple(centre) for centre in min(runs)[1]]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ once on the grid summary and return the cost and centres."""

    def squared_distances() -> np.ndarray:
        return np.square(points[:, None] - centres).sum(axis=2)

    centres, sampling_weights = np.empty((0, 2)), weights
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances().min(axis=1)
    previous_cost = math.inf
    while (cost := float(weights @ squared_distances().min(axis=1))) < previous_cost:
        labels = squared_distances().argmin(axis=1)
        previous_cost = cost
        for index in np.unique(labels):
            in_cluster = labels == index
            centres[index] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return cost, centres.tolist()
