"""Minimum covariance determinant (MCD) estimation per stratum, using DataFrame operations.

Concentration steps (Rousseeuw and Van Driessen, 1999) start from the medians and repeatedly refit
on the half of each stratum closest to the previous fit, until every determinant has converged.
Each step scans all rows, but pre-aggregates moments into narrow distance bins before the shuffle.
This reduces a stratum of any size to a few hundred rows, from which the closest half is summed.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiletotals.operators.joins import lookup_join
from tiletotals.workspace import checkpoint

SUPPORT_FRACTION = 0.5
# The final reweighting step refits on all rows within this quantile, greatly improving precision.
REWEIGHTING_QUANTILE = 0.975
# A stratum has converged when its log determinant decreases by less than this.
MIN_GAIN = 0.02
DISTANCE_BINS_PER_UNIT = 64
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that covers `probability` of a Gaussian's mass."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustGaussian:
    """Fits and applies one robust Gaussian model per `stratum` over the columns `x0`, `x1`, etc.

    `std_floors` are standard deviations whose squares are added to the variances. When most rows
    have the same value, they keep the covariance invertible and stop small differences from
    producing large distances.
    """

    def __init__(self, std_floors: Sequence[float]):
        self.floors = std_floors
        self.axes = range(len(std_floors))
        self.columns = [f"x{i}" for i in self.axes]
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.moments = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self.axes}
        self.moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}

    def fit(self, df: DataFrame) -> DataFrame:
        """Fit each stratum's mean `m*`, Cholesky factor `l*` and `log_det`. Persist `df` first."""
        active = self._medians(df)
        converged = active.limit(0)
        for step in itertools.count():
            previous = active.select("stratum", F.col("log_det").alias("before"))
            fitted = checkpoint(self._concentrate(df, active).join(previous, "stratum"))
            # Skip the first convergence check: the initial model is not a fit to half of the rows.
            is_improving = (F.col("before") - F.col("log_det") > MIN_GAIN) | F.lit(
                step == 0
            )
            converged = converged.unionByName(
                fitted.filter(~is_improving).drop("before")
            )
            active = fitted.filter(is_improving).drop("before")
            if active.count() == 0:
                break
        threshold = chi_squared_quantile(REWEIGHTING_QUANTILE, len(self.axes))
        inliers = self.distances(df, converged).filter(F.col("distance2") <= threshold)
        return checkpoint(
            self._model(
                inliers.groupBy("stratum").agg(*self._sums()), REWEIGHTING_QUANTILE
            )
        )

    def distances(
        self, df: DataFrame, models: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Add `distance2`, the squared Mahalanobis distance from the model of the row's stratum."""
        joined = lookup_join(df, models, ["stratum"], df.columns, how)
        whitening_exprs = []
        for i in self.axes:
            solved_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            whitening_exprs.append(f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}")
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self.axes)
        whitened = joined.selectExpr(*df.columns, *whitening_exprs)
        return whitened.selectExpr(*df.columns, f"{sum_of_squares} AS distance2")

    def _medians(self, df: DataFrame) -> DataFrame:
        """Build an initial diagonal model from the quartiles.

        Values are quantized so that the exact percentile has few distinct values to count.
        """
        quartile_exprs, model_exprs = [], []
        for i, std_floor in enumerate(self.floors):
            quantized = f"round(x{i} / {std_floor / 10}D) * {std_floor / 10}D"
            quartile_exprs.append(
                F.expr(f"percentile({quantized}, array(0.25, 0.5, 0.75)) AS q{i}")
            )
            robust_std = f"(q{i}[2] - q{i}[0]) / {NORMAL_IQR}D"
            model_exprs += [
                f"q{i}[1] AS m{i}",
                f"hypot({robust_std}, {std_floor}D) AS l{i}_{i}",
            ]
            model_exprs += [f"0D AS l{i}_{j}" for j in range(i)]
        quartiles = df.groupBy("stratum").agg(*quartile_exprs)
        return checkpoint(
            self._model_columns(quartiles.selectExpr("stratum", *model_exprs))
        )

    def _concentrate(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Refit on the closest rows. Rows in the boundary bin share the remaining weight."""
        distance_bin = F.floor(F.log1p("distance2") * DISTANCE_BINS_PER_UNIT).alias(
            "ring"
        )
        bins = (
            self.distances(df, models)
            .groupBy("stratum", distance_bin)
            .agg(*self._sums())
        )
        stratum_window = Window.partitionBy("stratum")
        n_support = SUPPORT_FRACTION * (
            F.sum("n").over(stratum_window) + len(self.axes) + 1
        )
        n_closer = F.sum("n").over(stratum_window.orderBy("ring")) - F.col("n")
        weighted = bins.withColumn(
            "weight", F.least((n_support - n_closer) / F.col("n"), F.lit(1.0))
        )
        sum_exprs = [F.expr(f"sum(weight * {name}) AS {name}") for name in self.moments]
        return self._model(
            weighted.filter("weight > 0").groupBy("stratum").agg(*sum_exprs),
            SUPPORT_FRACTION,
        )

    def _sums(self) -> list[Column]:
        return [F.expr(f"sum({term}) AS {name}") for name, term in self.moments.items()]

    def _model(self, moment_sums: DataFrame, fraction: float) -> DataFrame:
        """Compute the mean and Cholesky factor from the moments of the central `fraction` of rows.

        A consistency correction scales up the covariance to account for the trimmed rows.
        """
        dof = len(self.axes)
        correction = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, dof), dof + 2
        )
        model_exprs = [f"s{i} / n AS m{i}" for i in self.axes]
        for i, j in self.pairs:
            residual = f"{correction}D * (s{i}_{j} / n - m{i} * m{j})"
            residual += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            entry = (
                f"sqrt({self.floors[i] ** 2}D + {residual})"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            model_exprs.append(f"{entry} AS l{i}_{j}")
        return self._model_columns(moment_sums.selectExpr("stratum", *model_exprs))

    def _model_columns(self, models: DataFrame) -> DataFrame:
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        param_columns = [f"m{i}" for i in self.axes] + [
            f"l{i}_{j}" for i, j in self.pairs
        ]
        return models.selectExpr("stratum", *param_columns, f"{log_det} AS log_det")
