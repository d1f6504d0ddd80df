"""Tests for substring deduplication against brute-force sliding-window and SQL references."""

import random

import pytest

from quartercast.llm import queries, queries_sql
from quartercast.llm.substring_dedup import RepeatSettings, find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def find_removed_positions(texts: list[str], window_size: int) -> list[set[int]]:
    seen, removed = set(), []
    for tokens in map(words, texts):
        removed.append(set())
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                removed[-1].update(range(start, start + window_size))
            seen.add(ngram)
    return removed


def test_repeated_passages_match_sql(spark, any_corpus):
    assert_columns_match_sql(
        queries.repeated_passages(spark, any_corpus),
        queries_sql.REPEATED_PASSAGES,
        any_corpus,
    )


@pytest.mark.parametrize(
    "settings",
    [
        RepeatSettings(),
        RepeatSettings(20, 2000, 3),
        RepeatSettings(7, 2000, 40),
        RepeatSettings(1, 500, 20),
    ],
    ids=str,
)
def test_spans_cover_exactly_the_repeated_windows(spark, settings):
    rng = random.Random(5)
    passage = generate_words(0, 45)
    word_lists = [
        generate_words(seed, seed % 30)
        + passage[seed % 9 :]
        + generate_words(-seed, seed % 4)
        for seed in range(1, 40)
    ]
    word_lists += [
        replace_random_words(generate_words(50, 200), seed, 4) for seed in range(10)
    ]
    word_lists += [rng.choices("ab", [9, 1], k=150) for _ in range(10)]
    word_lists += [["solo"] * 21, ["x", "y", "z"] * 8, ["just"] * 20]
    texts = [" ".join(word_list) for word_list in word_lists] + EDGE_CASE_TEXTS
    result = (
        find_repeats(make_documents_df(spark, enumerate(texts)), settings)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed_positions in zip(
        result, texts, find_removed_positions(texts, settings.window), strict=True
    ):
        assert [position for span in row.spans for position in range(*span)] == sorted(
            removed_positions
        )
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        assert row.n_removed == len(removed_positions)
        assert words(row.text) == [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]


def test_removal_preserves_whitespace_extra_columns_and_edge_case_rows(spark):
    unchanged_rows = [(1, "a b c"), (None, "a b c"), (4, None), (5, " "), (6, "A b c")]
    rows_with_repeats = [(1, "a b c"), (2, "x\n\n a\tb c  y\n"), (3, " a b\nc ")]
    result = remove_repeats(
        with_clashing_columns(
            make_documents_df(spark, unchanged_rows + rows_with_repeats)
        ),
        RepeatSettings(window=3),
    )
    expected = with_clashing_columns(
        make_documents_df(spark, [*unchanged_rows, (2, "x\n\n y\n")])
    )
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_empty_corpus_has_no_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
