"""Helpers for quoting column names and handling nulls."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*column_names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in column_names))


def add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like ``sum``. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the inclusive bounds, preserving nulls."""
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null elements. Unlike ``median``, this works with ordered windows."""

    def compute_median(sorted_values: Column) -> Column:
        mid_index = (F.size(sorted_values) / 2).cast("int")
        return (
            F.get(sorted_values, mid_index)
            + F.try_element_at(sorted_values, -1 - mid_index)
        ) / 2

    return F.transform(F.array(F.sort_array(F.array_compact(values))), compute_median)[
        0
    ]
