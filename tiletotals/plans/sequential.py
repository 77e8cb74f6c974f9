"""Sequential sampling: increase the sample size until the estimate reaches a target precision.

Each tile's draws are the arrivals of a Poisson process with the sampling rate as its time axis.
Raising the rate preserves earlier draws, and a single hash determines the rate at which a tile is
first sampled.
"""

import math
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiletotals.functions.draws import poisson_quantile, uniform
from tiletotals.functions.totals import Z_95, sum_or_zero
from tiletotals.operators.payloads import measure_selected
from tiletotals.operators.sampling import check_rate
from tiletotals.operators.totals import aggregate_tiles
from tiletotals.settings import ROAD_LAYER, SAMPLE_RATE, SEED, VERSION
from tiletotals.sources.catalog import Catalog
from tiletotals.sources.literal import literal_table
from tiletotals.workspace import checkpoint

PROGRESS_SCHEMA = (
    "round_no int, n_draws bigint, n_bad bigint, estimate_m double, std_error_m double"
)


@dataclass(frozen=True)
class _Sums:
    """Running sums over all draws so far."""

    n_draws: int = 0
    n_bad: int = 0
    metres: float = 0.0
    squares: float = 0.0

    def __add__(self, other: "_Sums") -> "_Sums":
        return _Sums(*map(sum, zip(astuple(self), astuple(other))))

    def is_precise(self, margin: float) -> bool:
        return Z_95 * math.sqrt(self.squares) <= margin * self.metres

    def fewest_draws_for(self, margin: float) -> int:
        """Return a lower bound on the sample size needed to reach `margin`.

        The bound holds because each draw increases metres^2 / squares by at most 1.
        """
        if not 0 < self.squares < math.inf:
            return 0
        effective_sample_size = (self.metres / math.sqrt(self.squares)) ** 2
        return self.n_draws + math.floor((Z_95 / margin) ** 2 - effective_sample_size)


def estimate_until_precise(
    spark: SparkSession,
    catalog: str,
    layer: str = ROAD_LAYER,
    version: int = VERSION,
    first_rate: float = SAMPLE_RATE,
    margin: float = 0.05,
    min_draws: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Double the sampling rate until the relative 95% margin of error is within `margin`.

    Falls back to the exact total if no sample is precise enough. Returns one row per step taken.
    Unreadable tiles contribute 0, and `n_bad` counts their draws. Each tile is fetched at most
    once, and steps that cannot meet the stopping rule are batched into one pass over the payloads.
    """
    if margin <= 0:
        raise ValueError(f"the margin must be positive, not {margin}")
    n_steps = math.ceil(-math.log2(check_rate(first_rate)))
    rates = [0.0, *(first_rate * 2**doublings for doublings in range(n_steps))]
    source = Catalog(spark, catalog)
    first_draw = -F.log1p(-uniform(seed, "partition_id"))
    tiles = source.tiles(layer, version).withColumn("first_draw", first_draw)

    draws_by_step = dict(
        _draws_per_step(tiles, rates, 1, seed).groupBy("step").sum("draws").collect()
    )
    sample_sizes = list(
        accumulate(draws_by_step.get(step, 0) for step in range(len(rates)))
    )
    batches: list[DataFrame] = []

    def extend_sample(low_rate: float, high_rate: float) -> DataFrame:
        new_tiles = tiles.filter(
            (F.col("first_draw") >= low_rate) & (F.col("first_draw") < high_rate)
        )
        batches.append(checkpoint(measure_selected(new_tiles, source.payloads())))
        return reduce(DataFrame.unionByName, batches)

    progress, sums, prev_step = [], _Sums(), 0
    while prev_step < len(rates) - 1:
        required_draws = max(min_draws, sums.fewest_draws_for(margin))
        remaining = range(prev_step + 1, len(rates))
        end_step = next(
            (step for step in remaining if sample_sizes[step] >= required_draws),
            remaining[-1],
        )
        draws = _draws_per_step(
            extend_sample(rates[prev_step], rates[end_step]),
            rates[: end_step + 1],
            prev_step + 1,
            seed,
        )
        step_sums = _sums_by_step(draws)
        for step in range(prev_step + 1, end_step + 1):
            sums += step_sums.get(step, _Sums())
            estimate = sums.metres / rates[step]
            std_error = math.sqrt(sums.squares) / rates[step]
            progress.append((step, sums.n_draws, sums.n_bad, estimate, std_error))
            if sums.n_draws >= min_draws and sums.is_precise(margin):
                return literal_table(spark, progress, PROGRESS_SCHEMA)
        prev_step = end_step

    exact = aggregate_tiles(extend_sample(rates[-1], math.inf)).first()
    progress.append((len(rates), exact.n_tiles, exact.n_bad, exact.readable_m, 0.0))
    return literal_table(spark, progress, PROGRESS_SCHEMA)


def _draws_per_step(
    tiles: DataFrame, rates: list[float], first_step: int, seed: int
) -> DataFrame:
    """Return the incremental `draws` per sampled tile for each `step`, starting at `first_step`."""
    steps = F.lit(list(range(first_step, len(rates)))).cast("array<int>")
    low_rate = F.lit(rates)[F.col("step") - 1]
    high_rate = F.lit(rates)[F.col("step")]
    first_draw = F.col("first_draw")
    extra_draws = poisson_quantile("chance", "mean")
    return (
        tiles.filter(first_draw < rates[-1])
        .withColumn("step", F.explode(steps))
        .filter(first_draw < high_rate)
        .withColumns(
            {
                "chance": uniform(seed, "partition_id", "step"),
                "mean": high_rate - F.greatest(first_draw, low_rate),
            }
        )
        .withColumn("draws", (first_draw >= low_rate).cast("int") + extra_draws)
    )


def _sums_by_step(draws: DataFrame) -> dict[int, _Sums]:
    count, length = F.col("draws"), F.col("length_m")
    terms = [
        count,
        F.when(length.isNull(), count),
        count * length,
        count * length * length,
    ]
    sums = draws.groupBy("step").agg(*map(sum_or_zero, terms))
    return {step: _Sums(*values) for step, *values in sums.collect()}
