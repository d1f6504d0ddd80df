"""Jobs that train models on the feeds, persist them, and apply them."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.models import blend_weights, quarter_model, remaining_days, shapes
from quartercast.models.features import build_snapshot_features
from quartercast.operators.shaped_expansion import (
    learn_weekday_weights,
    spread_by_weekday,
)
from quartercast.schemas import SERIES_QUARTER_KEYS
from quartercast.sources.filesystem import write_text
from quartercast.sources.scratch import materialize, save_table

log = logging.getLogger(__name__)

MODEL_FILE = "quarter_model.json"
QUALITY_FILE = "quality.json"

_PREDICTION_COLUMNS = (
    *SERIES_QUARTER_KEYS,
    "as_of_date",
    "simple_forecast",
    "predicted_total",
    "lower_bound",
    "upper_bound",
    "miss_probability",
)


def _write_quality_metrics(spark: SparkSession, location: str, metrics: dict) -> None:
    log.info("held-out quality: %s", metrics)
    write_text(
        spark, f"{location}/{QUALITY_FILE}", json.dumps(metrics, indent=2), replace=True
    )


def train_quarter_model(
    feed: DataFrame, location: str, holdout_from: date
) -> DataFrame:
    """Train on the quarters before ``holdout_from``, save the model and its metrics, and score the holdout quarters."""
    spark = feed.sparkSession
    features = materialize(build_snapshot_features(feed))
    model = quarter_model.train(features, holdout_from)
    model.save(spark, f"{location}/{MODEL_FILE}")
    scores = model.score(features)
    _write_quality_metrics(
        spark, location, quarter_model.evaluate_scores(scores, holdout_from)
    )
    return scores.filter(F.col("quarter_start") >= F.lit(holdout_from)).select(
        *_PREDICTION_COLUMNS
    )


def score_with_stored_model(feed: DataFrame, location: str) -> DataFrame:
    """Score every snapshot of ``feed`` with the model saved by ``train_quarter_model``, without retraining."""
    model = quarter_model.QuarterModel.load(
        feed.sparkSession, f"{location}/{MODEL_FILE}"
    )
    return model.score(build_snapshot_features(feed)).select(*_PREDICTION_COLUMNS)


def learn_series_weights(feed: DataFrame, location: str) -> DataFrame:
    """Fit a blend weight per series and save the result as ``blend_weights`` for later forecast runs."""
    return save_table(
        blend_weights.fit_series_weights(feed), f"{location}/blend_weights"
    )


def expand_with_weekday_weights(
    period_feed: DataFrame, day_feed: DataFrame, location: str
) -> DataFrame:
    """Fit and save ``weekday_weights`` per index name, then use them to expand periods into daily rows."""
    weights = save_table(learn_weekday_weights(day_feed), f"{location}/weekday_weights")
    return spread_by_weekday(period_feed, weights)


def cluster_series(
    feed: DataFrame, location: str, num_clusters: int = shapes.CLUSTERS
) -> DataFrame:
    """Cluster series by their intra-quarter shape and save the centroids as ``cluster_shapes``."""
    assignments = shapes.assign_clusters(
        materialize(shapes.compute_series_shapes(feed)), num_clusters
    )
    return shapes.with_centroid_distance(
        assignments,
        save_table(
            shapes.compute_cluster_means(assignments), f"{location}/cluster_shapes"
        ),
    )


def forecast_remaining_days(feed: DataFrame, location: str, as_of: date) -> DataFrame:
    """Save daily predictions as ``remaining_days`` and evaluate them against any actuals already in the feed."""
    predictions = save_table(
        remaining_days.predict_remaining_days(feed, as_of), f"{location}/remaining_days"
    )
    _write_quality_metrics(
        feed.sparkSession,
        location,
        remaining_days.median_score(predictions, feed, as_of),
    )
    return predictions
