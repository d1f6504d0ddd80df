"""Tests for the weak supervision rules and the line classifier: exact counts and accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast.llm import queries, queries_sql
from quartercast.llm.documents import read_corpus_table
from quartercast.llm.quality_classifier import (
    load_classifier,
    save_classifier,
    score_quality,
    train_quality_classifier,
)
from quartercast.llm.quality_rules import (
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(seed: int, length: int = 20) -> str:
    return " ".join(generate_words(seed, length)) + "."


def junk_line(seed: int, length: int = 20) -> str:
    """Return a line of synthetic, deliberately corrupted text."""
    return "### | ".join(generate_words(seed, length))


def compute_accuracy_by_label(spark, predictions, tables_dir: str) -> dict[int, float]:
    labelled = predictions.toDF("doc_id", "verdict").join(
        read_corpus_table(spark, tables_dir, "labels"), "doc_id"
    )
    is_correct = (F.col("verdict").cast("int") == F.col("quality")).cast("int")
    return dict(labelled.groupBy("quality").agg(F.avg(is_correct)).collect())


def test_basic_counts_match_sql(spark, any_corpus):
    assert_columns_match_sql(
        queries.quality_verdicts(spark, any_corpus),
        queries_sql.BASIC_QUALITY_COUNTS,
        any_corpus,
    )


def test_rule_votes_alone_predict_labels(spark, large_tables):
    verdicts = queries.quality_verdicts(spark, large_tables)
    assert verdicts.filter("kept AND base_failed").isEmpty()
    accuracy = compute_accuracy_by_label(
        spark,
        verdicts.select("doc_id", F.col("quality_probability") >= 0.5),
        large_tables,
    )
    assert accuracy[1] > 0.995 and accuracy[0] > 0.97


def test_em_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(0)
    is_good = rng.random(50_000) < 0.7
    accuracy_on_good = [0.95, 0.9, 0.6, 0.99]
    accuracy_on_bad = [0.8, 0.7, 0.6, 0.4]
    is_correct = rng.random((len(is_good), 4)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_uninformative_rule_does_not_drop_good_documents(spark):
    good_rows = [(seed, good_line(seed, 30 + seed % 2)) for seed in range(150)] + [
        (None, good_line(1))
    ] * 2
    bad_rows = [(200 + seed, junk_line(seed)) for seed in range(40)] + [
        (300, None),
        (301, "too short"),
        (302, "la " * 50),
    ]
    docs = with_clashing_columns(make_documents_df(spark, good_rows + bad_rows))
    rules = [*RULES, Rule("parity", "n_words % 2", 0, 1)]
    assert_same_rows(
        drop_low_quality(docs, rules),
        with_clashing_columns(make_documents_df(spark, good_rows)),
    )


def test_no_rows_are_dropped_from_clean_or_empty_corpus(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, [(seed, good_line(seed)) for seed in range(300)])
        ).count()
        == 300
    )
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_labels(spark, large_tables):
    held_out = queries.quality_scores(spark, large_tables).filter("held_out")
    accuracy = compute_accuracy_by_label(
        spark, held_out.select("doc_id", "predicted"), large_tables
    )
    assert accuracy[1] > 0.99 and accuracy[0] > 0.97


def test_document_score_is_length_weighted_mean_of_line_scores(spark, tmp_path):
    line_factories = [(good_line, junk_line)[doc_id % 2] for doc_id in range(120)]
    rows = [
        (doc_id, "\n".join(make_line(doc_id * 9 + line) for line in range(4)))
        for doc_id, make_line in enumerate(line_factories)
    ]
    edge_case_labels = [(0, 1), (0, 0), (1, 1), (2, None), (None, 1), (999, 0)]
    labels = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    trained_model = train_quality_classifier(
        make_documents_df(spark, rows + rows[:3]),
        labels,
        max_documents=100,
        max_lines=300,
    )
    save_classifier(spark, trained_model, str(tmp_path / "model.json"))
    model = load_classifier(spark, str(tmp_path / "model.json"))

    lines = [good_line(1, 60), good_line(2, 60), junk_line(3, 10), junk_line(4, 10)]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(None, "\n\n".join(lines)), *enumerate(EDGE_CASE_TEXTS)]
        )
    )
    mixed_row, *edge_case_rows = score_quality(docs, model).orderBy("doc_id").collect()
    assert np.round(mixed_row.line_scores).tolist() == [1, 1, 0, 0]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=lengths)
    )
    assert [row.score for row in edge_case_rows[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )


def test_classifier_without_training_data_returns_neutral_score(spark):
    model = train_quality_classifier(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_quality(make_documents_df(spark, [(1, "some text")]), model).first().score
        == 0.5
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
