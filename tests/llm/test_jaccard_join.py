"""Tests for the Jaccard similarity join, checked against brute-force and SQL implementations."""

import itertools
import random

import pytest

from quartercast.llm import jaccard_join as join_module
from quartercast.llm import queries, queries_sql
from quartercast.llm.components import connected_components
from quartercast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from quartercast.llm.workspace import workspace
from tests.llm.corpus import (
    assert_columns_match_sql,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows

SMALL_TILE_SETTINGS = JoinSettings(width=3, percent=75, tile_documents=7)


def find_similar_pairs_brute_force(
    texts: list[str], settings: JoinSettings
) -> set[tuple[int, int]]:
    shingle_sets = [
        set(zip(*(words(text)[offset:] for offset in range(settings.width))))
        for text in texts
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if 100 * len(left & right) >= settings.percent * len(left | right)
    }


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


@pytest.fixture(scope="module")
def clustered_texts():
    """Build near-threshold clusters, a sliding-window chain, many exact duplicates and texts that share a passage."""
    texts = [
        replace_random_words(generate_words(group, 60), seed, 1 + seed % 4)
        for group in range(3)
        for seed in range(40)
    ]
    texts += [generate_words(7, 400)[start : start + 50] for start in range(0, 200, 5)]
    texts += [generate_words(8, 30)] * 250
    texts += [
        generate_words(9, 40) + generate_words(seed, 3 + seed % 8)
        for seed in range(100, 140)
    ]
    random.Random(0).shuffle(texts)
    return [" ".join(text) for text in texts]


def test_groups_match_reference_sql(spark, any_corpus):
    assert_columns_match_sql(
        queries.close_copy_groups(spark, any_corpus),
        queries_sql.CLOSE_COPY_GROUPS,
        any_corpus,
    )


def test_groups_spanning_many_tiles_match_brute_force(spark, clustered_texts):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(clustered_texts)), SMALL_TILE_SETTINGS
    )
    expected = label_connected_components(
        range(len(clustered_texts)),
        find_similar_pairs_brute_force(clustered_texts, SMALL_TILE_SETTINGS),
    )
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected.items())


def test_join_returns_all_edges_between_equivalence_classes(spark, clustered_texts):
    members_df, edges_df = jaccard_join(
        make_documents_df(spark, enumerate(clustered_texts)), SMALL_TILE_SETTINGS
    )
    class_ids = dict(members_df.select("doc_id", "class_id").collect())
    assert class_ids == {
        doc_id: clustered_texts.index(text)
        for doc_id, text in enumerate(clustered_texts)
    }
    class_pairs = {
        tuple(sorted((class_ids[i], class_ids[j])))
        for i, j in find_similar_pairs_brute_force(clustered_texts, SMALL_TILE_SETTINGS)
    }
    assert_same_rows(edges_df, [(src, dst) for src, dst in class_pairs if src != dst])


def test_templated_pages_just_below_threshold_are_never_compared(spark, monkeypatch):
    pages = [
        [
            *generate_words(1, 180),
            *(f"own{page_id}x{position}" for position in range(30)),
        ]
        for page_id in range(300)
    ]
    search_row_counts = []
    original_search = join_module._search

    def spy_search(cells_df, *args):
        search_row_counts.append(cells_df.count())
        return original_search(cells_df, *args)

    monkeypatch.setattr(join_module, "_search", spy_search)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(map(" ".join, pages)))
    )
    assert groups_df.filter(
        "doc_id = component_id"
    ).count() == 300 and search_row_counts == [0, 0]


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    base_words = [f"w{i}" for i in range(14)]
    text, similar_text, dissimilar_text = (
        " ".join(base_words[:length]) for length in (14, 12, 10)
    )
    retained_rows = [
        (1, text),
        (4, dissimilar_text),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, "longer version"),
    ]
    dropped_rows = [(1, text), (2, text.upper()), (3, similar_text), (7, "short")]
    result_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, retained_rows + dropped_rows))
    )
    expected_df = with_clashing_columns(make_documents_df(spark, retained_rows))
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df, expected_df)


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_path_and_high_degree_star(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [*itertools.pairwise(path), *((900, leaf) for leaf in range(200, 700))]
    with workspace(spark, "test") as scratch:
        components_df = connected_components(
            scratch, spark.createDataFrame([*edges, (1000, 1000)], "a long, b long")
        )
        assert_same_rows(
            components_df,
            label_connected_components([*path, *range(200, 700), 900], edges).items(),
        )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="percent"):
        JoinSettings(percent=0)
