"""A global model across all series that predicts a quarter's total at mid-quarter, with uncertainty estimates.

It consists of three regressions. *centre* predicts log(total / run rate), *spread* the typical absolute error of
that prediction, and *risk* the probability that the run rate is off by more than 10%. Each is ridge-regularised
toward the initial coefficients below, a prior whose influence shrinks as the training set grows. Spark sums the normal
equations over all examples, so the fit doesn't depend on how rows are partitioned, and scoring is a plain column
expression.
"""

import json
import math
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.columns import clamp
from quartercast.functions.forecasts import relative_error
from quartercast.sources.filesystem import read_text, write_text

MISS_THRESHOLD = 0.1
INTERVAL_LEVELS = (0.1, 0.9)

_ROBUST_PASSES = 3
_NEWTON_STEPS = 6
_ERROR_FLOOR = 0.003

# Regularisation strength toward the initial coefficients, and the pseudo-count given to the initial band.
_RIDGE_PENALTY = 1.0
_BAND_EXAMPLES = 10

# Each regression maps SQL expressions over the feature columns to coefficients.
Coefficients = dict[str, float]
_INTERCEPT = "1"

_INITIAL_CENTRE_COEFFICIENTS = {
    "by_level": 0.25,
    "by_fortnight": 0.25,
    "by_level_yearly": 0.25,
    "by_fortnight_yearly": 0.25,
    "no_history * trend": 0.0,
    "first_year * int(quarter(quarter_start) = 4)": 0.0,
}
_INITIAL_SPREAD_COEFFICIENTS = {
    "ln(coalesce(past_error, 0.05) + 0.005)": 1.0,
    "ln(abs(by_level - by_fortnight) + 0.005)": 0.0,
    "ln(abs(by_level - by_level_yearly) + 0.005)": 0.0,
    "noise": 0.0,
    "no_history": 0.0,
    "first_year": 0.0,
    "first_year * int(quarter(quarter_start) = 4)": 0.0,
}
_INITIAL_RISK_COEFFICIENTS = {"asinh(margin)": 2.0, "ln(spread)": 0.0}
_INITIAL_BAND = (-2.5, 2.5)


@dataclass(frozen=True)
class QuarterModel:
    """The fitted coefficients. ``band`` holds the prediction interval bounds, in units of spread from the centre.

    If ``training_rows`` is 0, the coefficients are the initial ones. It is None for a model saved without that field.
    """

    centre: Coefficients
    spread: Coefficients
    risk: Coefficients
    band: tuple[float, float]
    training_rows: int | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, overwriting any existing one."""
        write_text(spark, path, json.dumps(asdict(self), indent=2), replace=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuarterModel":
        """Load the model saved at ``path``."""
        text = read_text(spark, path)
        if text is None:
            raise FileNotFoundError(f"no trained model at {path}")
        params = json.loads(text)
        return cls(**params | {"band": tuple(params["band"])})

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_total``, ``lower_bound``, ``upper_bound`` and ``miss_probability`` to each snapshot."""

        def predict_total(n_spreads: float) -> Column:
            return F.col("simple_forecast") * F.exp(
                F.col("centre") + n_spreads * F.col("spread")
            )

        bounds = [predict_total(n_spreads) for n_spreads in self.band]
        return _with_estimates(features_df, self.centre, self.spread).withColumns(
            {
                "predicted_total": predict_total(0),
                "lower_bound": F.least(*bounds),
                "upper_bound": F.greatest(*bounds),
                "miss_probability": _logistic_probability(self.risk),
            }
        )


def train(features_df: DataFrame, cutoff_date: date) -> QuarterModel:
    """Fit the model on the scored snapshots of the quarters that ended before ``cutoff_date``."""
    training_df = features_df.filter(
        F.col("is_scored") & (F.add_months("quarter_start", 3) <= F.lit(cutoff_date))
    )

    def smoothed_abs_error(coefficients: Coefficients) -> Column:
        return F.abs(F.col("outcome") - _linear_predictor(coefficients)) + _ERROR_FLOOR

    # Inverse-error reweighting (IRLS) turns least squares into least absolute deviations, which is robust to shocks.
    centre = _INITIAL_CENTRE_COEFFICIENTS
    for _ in range(_ROBUST_PASSES):
        centre = _fit_ridge_regression(
            training_df,
            _INITIAL_CENTRE_COEFFICIENTS,
            F.col("outcome"),
            1 / smoothed_abs_error(centre),
        )
    spread = _fit_ridge_regression(
        training_df,
        _INITIAL_SPREAD_COEFFICIENTS,
        F.log(smoothed_abs_error(centre)),
        F.lit(1.0),
    )

    estimates_df = _with_estimates(training_df, centre, spread)
    risk = _INITIAL_RISK_COEFFICIENTS
    for _ in range(_NEWTON_STEPS):
        # The variance floor limits the step size on confidently misclassified examples; it doesn't move the optimum.
        variance = F.greatest(
            _logistic_probability(risk) * (1 - _logistic_probability(risk)), F.lit(0.01)
        )
        risk = _fit_ridge_regression(
            estimates_df,
            _INITIAL_RISK_COEFFICIENTS,
            _linear_predictor(risk)
            + (_is_miss() - _logistic_probability(risk)) / variance,
            variance,
        )

    # Rounding and clamping keep the residuals' cardinality low, so exact percentiles need little memory.
    scaled_residual = F.round(
        clamp((F.col("outcome") - F.col("centre")) / F.col("spread"), -20.0, 20.0), 2
    )
    row_count, empirical_band = estimates_df.agg(
        F.count("*"), F.percentile(scaled_residual, list(INTERVAL_LEVELS))
    ).first()
    band = np.average(
        [empirical_band or _INITIAL_BAND, _INITIAL_BAND],
        axis=0,
        weights=[row_count, _BAND_EXAMPLES],
    )
    return QuarterModel(centre, spread, risk, tuple(band.tolist()), row_count)


def evaluate_scores(scores_df: DataFrame, cutoff_date: date) -> dict[str, float | None]:
    """Compute model and run-rate baseline metrics for scored quarters starting on or after ``cutoff_date``."""
    is_holdout = F.col("quarter_start") >= F.lit(cutoff_date)
    total = F.col("total")
    simple_forecast = F.col("simple_forecast")

    def holdout_median(values: Column) -> Column:
        return F.percentile_approx(F.when(is_holdout, values), 0.5)

    def holdout_mean(values: Column) -> Column:
        return F.avg(F.when(is_holdout, values))

    train_ratio_quantiles = F.percentile_approx(
        F.when(~is_holdout, total / simple_forecast), list(INTERVAL_LEVELS)
    )
    train_miss_rate = F.avg(F.when(~is_holdout, _is_miss()))
    holdout_miss_rate = holdout_mean(_is_miss())
    metrics_df = scores_df.filter("is_scored").agg(
        F.count_if(is_holdout).alias("scored_rows"),
        holdout_median(F.abs(relative_error(F.col("predicted_total"), total))).alias(
            "median_error"
        ),
        holdout_median(F.abs(relative_error(simple_forecast, total))).alias(
            "run_rate_median_error"
        ),
        holdout_mean(
            total.between(F.col("lower_bound"), F.col("upper_bound")).cast("double")
        ).alias("coverage"),
        holdout_median(
            (F.col("upper_bound") - F.col("lower_bound")) / simple_forecast
        ).alias("median_width"),
        (train_ratio_quantiles[1] - train_ratio_quantiles[0]).alias("pooled_width"),
        holdout_mean((F.col("miss_probability") - _is_miss()) ** 2).alias(
            "brier_score"
        ),
        (
            train_miss_rate**2
            - 2 * train_miss_rate * holdout_miss_rate
            + holdout_miss_rate
        ).alias("base_rate_brier_score"),
    )
    return metrics_df.first().asDict()


def _is_miss() -> Column:
    return (
        F.abs(relative_error(F.col("simple_forecast"), F.col("total"))) > MISS_THRESHOLD
    ).cast("double")


def _linear_predictor(coefficients: Coefficients) -> Column:
    return sum(F.expr(term) * coefficient for term, coefficient in coefficients.items())


def _logistic_probability(coefficients: Coefficients) -> Column:
    return 1 / (1 + F.exp(-_linear_predictor(coefficients)))


def _with_estimates(
    features_df: DataFrame, centre: Coefficients, spread: Coefficients
) -> DataFrame:
    """Add ``centre``, ``spread`` and ``margin``: the expected run-rate error beyond the miss threshold, in spreads."""
    overforecast_margin = -math.log(1 + MISS_THRESHOLD) - F.col("centre")
    underforecast_margin = F.col("centre") + math.log(1 - MISS_THRESHOLD)
    estimates = {
        "centre": _linear_predictor(centre),
        "spread": F.exp(F.least(_linear_predictor(spread), F.lit(0.0))),
    }
    return features_df.withColumns(estimates).withColumn(
        "margin",
        F.greatest(overforecast_margin, underforecast_margin) / F.col("spread"),
    )


def _fit_ridge_regression(
    training_df: DataFrame, prior: Coefficients, label: Column, weight: Column
) -> Coefficients:
    """Fit weighted least squares on the terms of ``prior`` and an intercept, regularised toward ``prior``."""
    prior = prior | {_INTERCEPT: 0.0}
    n_terms = len(prior)
    columns = [*map(F.expr, prior), label]
    design_df = training_df.select(
        weight.alias("w"), *(column.alias(f"x{i}") for i, column in enumerate(columns))
    )
    sum_exprs = (
        f"double(coalesce(sum(w * x{i} * x{j}), 0))"
        for i in range(n_terms)
        for j in range(n_terms + 1)
    )
    normal_equations = np.reshape(
        tuple(design_df.selectExpr(*sum_exprs).first()), (n_terms, n_terms + 1)
    )
    prior_term = _RIDGE_PENALTY * np.array(list(prior.values()))
    return dict(
        zip(
            prior,
            np.linalg.solve(
                normal_equations[:, :-1] + _RIDGE_PENALTY * np.eye(n_terms),
                normal_equations[:, -1] + prior_term,
            ).tolist(),
        )
    )
