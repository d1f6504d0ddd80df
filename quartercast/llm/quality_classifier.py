"""Quality scoring with a conditional random field (CRF) whose per-line predictions are weighted by line length.

Features come only from the text: the counts for each line and for the previous and next lines. A text's score is
the expected fraction of its characters that are in good lines. A null or blank text has no good lines and scores 0.
Rows are scored independently, regardless of id, so scoring requires no shuffle.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    to_list_array,
    split_segments,
    from_list_array,
    segment_sums,
)
from quartercast.llm.crf import ChainCRF, fit_crf
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.line_counts import count_lines
from quartercast.llm.tasks import make_text_udf
from quartercast.sources.filesystem import read_text, write_text

_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_TEXTS_PER_CHAIN = 3
_LINES_PER_CHAIN = 200


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 10_000,
    max_lines: int = 150_000,
) -> ChainCRF:
    """Train the CRF on the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    Training uses up to ``max_documents`` whole documents with at most ``max_lines`` lines in total, sampled by id
    hash. Lines inherit their document's label. Several documents are concatenated into each chain so that the CRF
    also sees transitions between labels; long documents are split across chains.

    Null ids and labels are skipped. Multiple labels for an id are resolved by majority vote, and ties are skipped.
    With no training examples, the model gives every line a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).dropna()
    resolved_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
        .filter(F.col("share") != 0.5)
    )
    matched_labels = resolved_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    hashed_labels = matched_labels.select(
        "doc_id",
        (F.col("share") > 0.5).alias("good"),
        F.xxhash64("doc_id").alias("draw"),
    )
    sampled_docs = select_id_and_text(docs).join(
        F.broadcast(hashed_labels.orderBy("draw").limit(max_documents)), "doc_id"
    )
    sampled_docs = sampled_docs.groupBy("draw", "good").agg(F.max("text").alias("text"))

    features_udf = make_text_udf(
        docs.sparkSession, _extract_flat_features, "array<float>"
    )
    with_features = sampled_docs.select(
        "draw", "good", features_udf("text").alias("features")
    )
    n_lines = F.size("features") / len(_RATIO_FEATURES)
    with_running_total = with_features.filter(n_lines <= max_lines).withColumn(
        "so_far", F.sum(n_lines).over(Window.orderBy("draw"))
    )
    sample = (
        with_running_total.filter(F.col("so_far") <= max_lines)
        .toArrow()
        .sort_by("draw")
    )

    values, value_offsets = from_list_array(sample["features"].combine_chunks())
    offsets = value_offsets // len(_RATIO_FEATURES)
    features = _add_neighbour_features(
        values.reshape(-1, len(_RATIO_FEATURES)), offsets
    )
    line_labels = np.repeat(sample["good"].to_numpy(), np.diff(offsets))
    chain_offsets = split_segments(
        np.append(offsets[:-1:_TEXTS_PER_CHAIN], offsets[-1]), _LINES_PER_CHAIN
    )
    return fit_crf(features, line_labels, chain_offsets)


def save_classifier(spark: SparkSession, model: ChainCRF, path: str) -> None:
    """Write the CRF to a new JSON file at ``path``."""
    write_text(
        spark,
        path,
        json.dumps({name: values.tolist() for name, values in vars(model).items()}),
    )


def load_classifier(spark: SparkSession, path: str) -> ChainCRF:
    """Load a CRF written to ``path`` by ``save_classifier``."""
    text = read_text(spark, path)
    if text is None:
        raise FileNotFoundError(f"no quality classifier at {path}")
    return ChainCRF(
        **{name: np.array(values) for name, values in json.loads(text).items()}
    )


def score_quality(docs: DataFrame, model: ChainCRF) -> DataFrame:
    """Return doc_id, score (0 to 1) and line_scores (the marginal probability of each non-blank line) per row."""

    def score_batch(texts: pa.Array) -> pa.Array:
        counts, offsets = count_lines(texts)
        line_scores = model.marginals(
            _add_neighbour_features(_compute_line_features(counts), offsets), offsets
        )
        lengths = counts["word_chars"]
        scores = segment_sums(line_scores * lengths, offsets, float) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        return pa.StructArray.from_arrays(
            [np.minimum(scores, 1), to_list_array(line_scores, offsets)],
            ["score", "line_scores"],
        )

    score_udf = make_text_udf(
        docs.sparkSession, score_batch, "score double, line_scores array<double>"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", score_udf("text").alias("scored"))
        .select("doc_id", "scored.*")
    )


def _compute_line_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute the ratio features, taking square roots to better separate small ratios from zero."""
    return np.sqrt(
        np.column_stack(
            [
                counts[num] / np.maximum(counts[denom], 1)
                for num, denom in _RATIO_FEATURES
            ]
        )
    )


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    counts, offsets = count_lines(texts)
    return to_list_array(
        _compute_line_features(counts).astype(np.float32).ravel(),
        offsets * len(_RATIO_FEATURES),
    )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term and the previous and next lines' features, reusing the current line at text boundaries."""
    line_indices = np.arange(len(features))
    counts = np.diff(offsets)
    prev_indices = np.maximum(line_indices - 1, np.repeat(offsets[:-1], counts))
    next_indices = np.minimum(line_indices + 1, np.repeat(offsets[1:] - 1, counts))
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
