"""Tests for language model scoring: exact counts, valid probabilities, and improvement on held-out text."""

import math

from pyspark.sql import functions as F

from quartercast.llm import queries, queries_sql
from quartercast.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    generate_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def test_unigram_scores_match_sql(spark, any_corpus):
    assert_columns_match_sql(
        queries.language_model_scores(spark, any_corpus),
        queries_sql.UNIGRAM_SCORES,
        any_corpus,
    )


def test_model_beats_unigram_baseline_on_held_out_text(spark, large_tables):
    held_out = queries.language_model_scores(spark, large_tables).filter("held_out")
    log_prob_gain, token_count = held_out.agg(
        F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")
    ).first()
    assert 10 ** (log_prob_gain / token_count) > 2


def test_scores_are_independent_of_broadcast_limit(spark):
    rows = [(seed % 20, " ".join(generate_words(seed, 300))) for seed in range(30)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    partial_broadcast_df, full_broadcast_df = (
        score_texts(
            docs,
            train_language_model(
                docs, ModelSettings(passes=2, max_symbols=5, max_broadcast_words=limit)
            ),
        )
        for limit in (20, 100_000)
    )
    assert partial_broadcast_df.count() == len(rows)
    assert_same_rows(
        *(
            scored.withColumn("score", F.round("score", 2))
            for scored in (partial_broadcast_df, full_broadcast_df)
        )
    )


def test_oversized_words_are_counted_but_not_broadcast(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"short {'x' * 100_000}") for doc_id in range(30)]
    )
    model = train_language_model(docs, ModelSettings(passes=1))
    assert model.lexicon.tokens.to_pylist() == ["", "short"]
    scored = score_texts(docs, model).select("n_tokens", "n_known", "base_score")
    assert_same_rows(scored, [(3, 3, 3 * math.log10(31 / 94))] * 30)


def test_word_order_affects_score_and_probabilities_sum_below_one(spark):
    train_docs = make_documents_df(
        spark, [(doc_id, "tick tock " * 20) for doc_id in range(30)]
    )
    model = train_language_model(
        train_docs, ModelSettings(states=4, passes=12, persistence=0)
    )
    texts = [
        "",
        "tick",
        "tock",
        "new",
        "tick tock",
        "tock tick",
        "tick tick",
        "tock tock",
    ]
    scores = dict(
        score_texts(make_documents_df(spark, enumerate(texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[texts.index("tick tock")] > scores[texts.index("tock tick")] + 1
    assert sum(10**score for score in scores.values()) < 1


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [(seed, " ".join(generate_words(seed, 300))) for seed in range(10)]
        + [(10, "é 漢字")],
    )
    model = train_language_model(
        docs, ModelSettings(passes=1, max_symbols=5, max_broadcast_words=20)
    )
    model.save(str(tmp_path))
    assert_same_rows(
        score_texts(docs, LanguageModel.load(spark, str(tmp_path))),
        score_texts(docs, model),
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []), ModelSettings(passes=1))
    scored = score_texts(make_documents_df(spark, [(1, "two words")]), model).first()
    assert scored[:4] == (1, 3, 0, 0.0) and math.isfinite(scored.score)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
