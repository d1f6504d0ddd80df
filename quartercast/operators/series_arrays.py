"""Apply NumPy functions to each series, for recurrences that window functions cannot express.

Spark deduplicates, partitions and sorts the rows first, so each input array is bounded by the number of
calendar days. Multiple series are sent to Python in each Arrow batch.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from quartercast.schemas import DOUBLE, SERIES_KEYS

ArrayFunction = Callable[..., np.ndarray]


def collect_series(df: DataFrame, date_column: str) -> DataFrame:
    """Collect each series' non-key columns into ``rows``, an array of structs sorted by date."""
    value_columns = [
        name for name in df.columns if name not in (*SERIES_KEYS, date_column)
    ]
    sorted_rows = F.sort_array(F.collect_list(F.struct(date_column, *value_columns)))
    return df.groupBy(*SERIES_KEYS).agg(sorted_rows.alias("rows"))


def apply_array_udf(
    func: ArrayFunction, element_type: DataType, *arrays: Column | str, **settings
) -> Column:
    """Apply ``func`` to each row's ``arrays`` in a pandas UDF and return the resulting array column."""
    # Pickle by value so the function runs on executors that don't have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])

    def apply(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [func(*row, **settings) for row in zip(*columns)], dtype=object
        )

    return F.pandas_udf(apply, ArrayType(element_type))(*arrays)


def with_series_column(
    df: DataFrame,
    date_column: str,
    output_column: str,
    func: ArrayFunction,
    *input_columns: str,
    **settings,
) -> DataFrame:
    """Add a double column computed by applying ``func`` to each full series' ``input_columns`` in date order."""
    result_array = apply_array_udf(
        func, DOUBLE, *(f"rows.{column}" for column in input_columns), **settings
    )
    return (
        collect_series(df, date_column)
        .select(
            *SERIES_KEYS,
            F.inline(F.arrays_zip("rows", result_array)).alias("row", output_column),
        )
        .select(*SERIES_KEYS, "row.*", output_column)
    )
