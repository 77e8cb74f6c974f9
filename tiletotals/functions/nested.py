"""Helpers for lengths stored in an array of structs. None of them explodes the array."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values, null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def project_nested(array_col: str, field: str) -> Column:
    """Extract a numeric field from each array element, preserving order.

    Null and non-finite values become 0, and a null array becomes an empty array. The field is
    selected outside the lambda so that Parquet scans can prune the other nested fields.
    """
    values = F.transform(F.col(array_col).getField(field), finite_or_zero)
    return F.coalesce(values, F.array().cast("array<double>"))


def sum_nested(array_col: str, field: str) -> Column:
    """Sum the finite values of a field, returning 0 if there are none."""
    values = F.col(array_col).getField(field)
    total = F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + finite_or_zero(value)
    )
    return F.coalesce(total, F.lit(0.0))


def count_elements(array_col: str) -> Column:
    """Count the non-null elements, returning 0 for a null array."""
    return _size_or_zero(F.array_compact(array_col))


def count_finite(array_col: str, field: str) -> Column:
    """Count the elements whose field is a finite number."""
    return _size_or_zero(F.filter(F.col(array_col).getField(field), is_finite))


def _size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")
