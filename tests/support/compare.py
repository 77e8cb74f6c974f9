"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert tuple(actual_row) == tuple(map(close_to, expected_row))


def close_to(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )


def round_metres(metres: float) -> int:
    return int(Decimal(repr(metres)).quantize(1, ROUND_HALF_UP))


def format_expected_km(metres: float) -> str:
    return f"{Decimal(round_metres(metres)) / 1000:.3f}"


def assert_plausible_count(count: int, mean: float) -> None:
    assert abs(count - mean) <= 4 * math.sqrt(mean) + 2


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]
