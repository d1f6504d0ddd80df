"""Corpus fixtures, including a corpus of edge-case texts."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    table,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    long_doc = generate_words(1, 3000)
    near_duplicates = [
        " ".join(replace_random_words(long_doc, seed, edits=10 * seed))
        for seed in range(5)
    ]
    rows = enumerate(EDGE_CASE_TEXTS + near_duplicates + EDGE_CASE_TEXTS, start=-3)
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=table(rows))


@pytest.fixture(params=["sample_tables", "odd_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
