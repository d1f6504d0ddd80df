"""Formulas for forecasting quarter totals from quarter-to-date values and evaluating the forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of the run-rate forecast in the blend; the seasonal forecast gets the remainder.
DEFAULT_WEIGHT = 0.7

# Published errors are rounded half up to this many decimals.
ERROR_DECIMALS = 4

# Two totals reconcile if they differ by at most this fraction of the reported total.
MATCH_TOLERANCE = 0.01


def validate_weight(weight: float) -> None:
    """Reject a blend weight outside [0, 1], which would extrapolate beyond the two forecasts."""
    if not 0 <= weight <= 1:
        raise ValueError(f"the blend weight must lie between 0 and 1, got {weight}")


def run_rate_forecast(
    qtd_value: Column | str, elapsed_days: Column | str, quarter_days: Column
) -> Column:
    """Forecast the quarter total by extrapolating the quarter-to-date daily average."""
    return F.try_divide(qtd_value, elapsed_days) * quarter_days


def compute_seasonal_forecast(qtd_value: Column, seasonal_share: Column) -> Column:
    """Divide the quarter-to-date value by its typical share of the total. Return null unless the share is positive."""
    return qtd_value / F.when(seasonal_share > 0, seasonal_share)


def blend_forecasts(
    run_rate: Column, seasonal: Column, weight: float | Column = DEFAULT_WEIGHT
) -> Column:
    """Return the weighted mean of both forecasts, falling back to the run rate if the seasonal forecast is null."""
    if not isinstance(weight, Column):
        validate_weight(weight)
    return F.coalesce(run_rate * weight + seasonal * (1 - weight), run_rate)


def relative_error(forecast: Column, actual: Column) -> Column:
    """Return the signed error as a fraction of ``actual``, or null if ``actual`` is zero."""
    return F.try_divide(forecast - actual, actual)


def match_status(derived: Column, reported: Column, tolerance: float) -> Column:
    """Return 'match' if ``derived`` is within the relative ``tolerance`` of ``reported``, otherwise 'mismatch'."""
    return F.when(
        F.abs(derived - reported) <= F.abs(reported) * tolerance, "match"
    ).otherwise("mismatch")
