"""Tests that benchmark decontamination detects injected benchmark items without false positives."""

import math
import re
import string
from collections import Counter

import pyarrow.parquet as pq

from quartercast.llm import queries
from quartercast.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    read_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [
    generate_words(1000 + length, length)
    for length in (5, 6, 9, 13, 20, 33, 47, 64, 90, 150, 400)
]


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def find_matches_brute_force(
    texts: dict[int, str], items: dict[int, str]
) -> set[tuple[int, int]]:
    """Return matching (doc_id, item_id) pairs by comparing every benchmark item with every full document."""

    def get_shingles(text: str) -> set[tuple]:
        tokens = re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+".encode(),
            text.encode().lower(),
        )
        return set(zip(*(tokens[offset:] for offset in range(5))))

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items.items()}
    item_frequencies = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def sum_idf(shingles: set[tuple]) -> float:
        return sum(
            math.log1p(len(items) / item_frequencies[shingle]) for shingle in shingles
        )

    return {
        (doc_id, item_id)
        for doc_id, doc_shingles in zip(texts, map(get_shingles, texts.values()))
        for item_id, item_shingles in shingles_by_item.items()
        if doc_shingles & item_shingles
        and sum_idf(doc_shingles & item_shingles) >= 0.8 * sum_idf(item_shingles) - 1e-9
    }


def test_matches_brute_force_on_sample_corpus(spark, sample_tables):
    items = dict(
        zip(*pq.read_table(f"{sample_tables}/benchmark.parquet").to_pydict().values())
    )
    expected = find_matches_brute_force(read_texts(sample_tables), items)
    assert expected
    assert_same_rows(
        queries.benchmark_quotations(spark, sample_tables).select("doc_id", "item_id"),
        expected,
    )


def test_finds_exact_matches_at_every_offset_with_radius_zero(spark):
    rows, expected = [], []
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        for offset in [*range(12), 32_760]:
            prefix = " ".join(generate_words(offset, offset)) + " ("
            item_text = ",\n".join(item).upper()
            expected.append(
                (len(rows), item_id, 1.0, len(prefix), len(prefix + item_text))
            )
            rows.append(
                (
                    len(rows),
                    f"{prefix}{item_text}) {' '.join(generate_words(77, offset % 5))}",
                )
            )
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, BENCHMARK_ITEMS)))
    matches_df = find_contamination(
        make_documents_df(spark, rows),
        benchmark_df,
        MatchSettings(radius=0, index_bytes=2000),
    )
    assert_same_rows(matches_df, expected)


def test_finds_fuzzy_matches_with_high_recall(spark):
    items = {
        item_id: generate_words(2000 + item_id, 25 + item_id) for item_id in range(60)
    }
    variants = [
        replace_random_words(item, seed, 1 + seed % 2)
        for item in items.values()
        for seed in range(4)
    ]
    variants += [
        item[: len(item) * tenths // 10] for item in items.values() for tenths in (5, 9)
    ]
    variants += [[*item[:12], "inserted", *item[12:]] for item in items.values()]
    texts = {
        n: " ".join(generate_words(n, n % 40) + variant + generate_words(-n, 9))
        for n, variant in enumerate(variants)
    }
    items = {item_id: " ".join(item) for item_id, item in items.items()}
    actual = find_contamination(
        make_documents_df(spark, texts.items()), make_benchmark_df(spark, items.items())
    )
    actual, expected = {
        (row.doc_id, row.item_id) for row in actual.collect()
    }, find_matches_brute_force(texts, items)
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 250


def test_idf_weights_are_global_across_index_shards(spark):
    """A preamble shared by all items has a low IDF weight, so it is neither sufficient nor necessary for a match."""
    preamble = generate_words(3000, 30)
    questions = [generate_words(3001 + i, 40) for i in range(24)]
    items = {
        item_id: " ".join(preamble + question)
        for item_id, question in enumerate(questions)
    }
    texts = {
        doc_id: " ".join(preamble[14:] + question)
        for doc_id, question in enumerate(questions)
    }
    texts[99] = " ".join(preamble + generate_words(99, 40))
    docs_df = make_documents_df(spark, texts.items())
    expected = find_matches_brute_force(texts, items)
    assert expected == {(item_id, item_id) for item_id in items}
    unsharded_df, sharded_df = (
        find_contamination(
            docs_df,
            make_benchmark_df(spark, items.items()),
            MatchSettings(index_bytes=size),
        )
        for size in (100_000, 1500)
    )
    assert_same_rows(unsharded_df.select("doc_id", "item_id"), expected)
    assert_same_rows(sharded_df, unsharded_df)


def test_finds_very_long_item_alongside_short_items(spark):
    long_item = generate_words(4000, 120_000)
    benchmark_df = make_benchmark_df(
        spark, enumerate(map(" ".join, [long_item, BENCHMARK_ITEMS[4]]))
    )
    texts = [
        generate_words(1, 777) + long_item + BENCHMARK_ITEMS[4],
        replace_random_words(long_item, 2, edits=500),
        long_item[:90_000],
        generate_words(4001, 120_000),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    expected = [(0, 0, True), (0, 1, True), (1, 0, False)]
    assert_same_rows(
        matches_df.select("doc_id", "item_id", matches_df.similarity == 1), expected
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = " ".join(BENCHMARK_ITEMS[4])
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (50, "harmless")]
    contaminated_rows = [(50, item), (50, item), (None, item)]
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "one two three"), (None, item)],
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        with_clashing_columns(make_documents_df(spark, clean_rows)),
    )
    pairs_df = find_contamination(docs_df, benchmark_df).select("doc_id", "item_id")
    assert_same_rows(pairs_df, [(50, 1), (50, None), (None, 1), (None, None)])


def test_empty_tables(spark):
    rows = [(1, " ".join(BENCHMARK_ITEMS[4]))]
    assert_same_rows(
        drop_contaminated(make_documents_df(spark, rows), make_benchmark_df(spark, [])),
        rows,
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
