"""Column expressions for aggregating, scaling and formatting totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def sum_or_zero(value: str | Column) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def strict_sum(value: str | Column) -> Column:
    """Sum a group's values, or return null if any is null: skipping a bad tile biases the total."""
    return F.when(F.count(value) == F.count("*"), F.sum(value))


def scale_estimate(sample_sum: Column, rate: float | Column) -> Column:
    """Scale a sample sum to an estimate for the whole layer.

    Divides by the nominal sampling rate, not by the fraction of tiles actually sampled.
    """
    return sample_sum / rate


def run_status(n_draws: Column, n_bad: Column, success_status: str = "ok") -> Column:
    """Return 'empty' for no draws, 'bad_tile' if any was unreadable, else `success_status`."""
    return (
        F.when(n_draws == 0, "empty")
        .when(n_bad > 0, "bad_tile")
        .otherwise(success_status)
    )


def format_total(metres: Column) -> Column:
    """Format as whole metres, rounding half up: 1400.5 becomes '1401m'. Preserves nulls."""
    return F.when(metres.isNotNull(), F.format_string("%.0fm", F.round(metres)))


def format_kilometres(metres: Column) -> Column:
    """Format as kilometres with three decimals, rounding half up: 1400.5 becomes '1.401'.

    Preserves nulls. Rounds before dividing, since floating-point error could shift an exact half.
    """
    return F.when(metres.isNotNull(), F.format_string("%.3f", F.round(metres) / 1000))
