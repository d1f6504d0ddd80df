"""The routines that run inside tasks, each against a brute-force version."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.arrays import counts_to_offsets
from quartercast.llm.bpe import merge_symbols
from quartercast.llm.crf import ChainCRF, fit_crf
from quartercast.llm.divide_skip import InvertedIndex, merge_skip
from quartercast.llm.fm_index import FMIndex, WaveletTree
from quartercast.llm.hmm import HiddenMarkovModel
from quartercast.llm.simhash import HammingIndex, WindowHasher
from quartercast.llm.words import Words
from tests.llm.corpus import words

fast_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def flatten_sequences(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    return values, counts_to_offsets(
        np.array([len(sequence) for sequence in sequences], np.int64)
    )


@fast_settings
@given(st.lists(st.none() | st.text("aAé\x00 \n\x0b", max_size=40)))
def test_words_are_found_and_hash_alike_exactly_if_equal(texts):
    found = Words(pa.array([" skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert found.strings().to_pylist() == expected
    assert found.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, found.hashes)))
        == len(set(expected))
        == len(set(found.hashes))
    )


@fast_settings
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 15)), st.integers(1, 4))),
    st.integers(1, 12),
)
def test_merge_skip_finds_all_members_with_enough_weight(weighted, threshold):
    totals = sum(
        (Counter(dict.fromkeys(members, weight)) for members, weight in weighted),
        Counter(),
    )
    found = merge_skip(
        [sorted(members) for members, _ in weighted],
        [weight for _, weight in weighted],
        threshold,
    )
    assert found == {
        member: total for member, total in totals.items() if total >= threshold
    }


@pytest.mark.parametrize("percent", [1, 50, 80, 85, 100])
def test_divide_skip_finds_exactly_the_similar_sets(percent):
    chance = random.Random(percent)
    sets = [
        set(chance.sample(range(40), chance.choice([1, 20, 34, 37, 39, 40])))
        for _ in range(60)
    ] + [{99}]
    index = InvertedIndex(*flatten_sequences(sets))
    for query, one in enumerate(sets):
        others = np.arange(len(sets)) != query
        similar = [
            100 * len(one & other) >= percent * len(one | other) for other in sets
        ]
        assert (
            index.search(query, percent, others).tolist()
            == np.flatnonzero(others & similar).tolist()
        )


def test_wavelet_tree_ranks_and_stays_near_the_entropy():
    sequence = np.unique(np.random.default_rng(0).zipf(1.5, 5000), return_inverse=True)[
        1
    ]
    tree = WaveletTree(sequence)
    symbols = sequence[:400]
    positions = np.linspace(0, len(sequence), 400).astype(np.int64)
    expected = [
        np.count_nonzero(sequence[:end] == symbol)
        for symbol, end in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None])[0].tolist() == expected
    shares = np.bincount(sequence) / len(sequence)
    assert sum(map(len, tree.levels)) < len(sequence) * (1 - shares @ np.log2(shares))


@fast_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=4),
    st.lists(st.lists(st.integers(0, 4), max_size=15), max_size=3),
    st.integers(1, 9),
    st.integers(1, 2),
)
def test_matching_statistics_are_the_longest_matches(
    indexed, foreign, depth, min_count
):
    indexed = [*indexed, [0, 1, 2]]
    counts = Counter(
        tuple(one[i:j])
        for one in indexed
        for i, j in itertools.combinations(range(len(one) + 1), 2)
    )
    starts = [
        tuple(one[start : start + depth])
        for one in indexed + foreign
        for start in range(len(one))
    ]
    matches = [
        rest[: sum(counts[rest[: n + 1]] >= min_count for n in range(len(rest)))]
        for rest in starts
    ]
    lengths, rows = FMIndex(*flatten_sequences(indexed), depth).matching_statistics(
        *flatten_sequences(indexed + foreign), min_count
    )
    assert lengths.tolist() == list(map(len, matches))
    assert (
        len(set(zip(matches, rows)))
        == len(set(matches))
        == len(set(zip(lengths, rows)))
    )


@pytest.mark.parametrize("size", [1, 7, 63, 300])
def test_window_fingerprints_are_weighted_majorities(size):
    chance = np.random.default_rng(size)
    hashes = chance.integers(0, 2**64, 2000, np.uint64)
    weights = chance.integers(1, 5, 2000).astype(np.uint8)
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    starts = np.arange(0, 2000 - size, 37)
    expected = [
        np.packbits(weights[at : at + size] @ signs[at : at + size] > 0).view(
            np.uint64
        )[0]
        for at in starts
    ]
    assert (
        WindowHasher(hashes, weights, size).fingerprints(starts, size).tolist()
        == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 12])
def test_hamming_index_finds_everything_within_the_radius(radius):
    chance = np.random.default_rng(radius)
    stored = chance.integers(0, 2**64, 300, np.uint64)
    flips = [
        sum(1 << int(bit) for bit in chance.choice(64, n % 15, replace=False))
        for n in range(3000)
    ]
    queries = np.tile(stored, 10) ^ np.array(flips, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ stored) <= radius)
    assert HammingIndex(stored, radius).search(queries).tolist() == expected.tolist()


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=40))
def test_the_merge_queue_agrees_with_merging_one_pair_at_a_time(symbols):
    pairs = [(0, 0), (1, 2), (3, 3), (3, 0), (0, 1), (4, 4), (2, 7), (5, 4)]
    merges = {pair: (rank, rank + 3) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while options := [
        (merges[pair], at)
        for at, pair in enumerate(itertools.pairwise(expected))
        if pair in merges
    ]:
        (_, merged), at = min(options)
        expected[at : at + 2] = [merged]
    assert merge_symbols(symbols, merges) == expected


def test_hidden_markov_likelihoods_and_counts_are_sums_over_all_paths():
    model = HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3))
    )
    sequences = [[2], [0, 1, 3, 3, 0], [1, 1], [3, 0, 2]]
    likelihoods = []
    counts = np.zeros((8, 3))
    for sequence in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(sequence))))
        chances = model.start[paths[:, 0]] * model.emissions[sequence, paths].prod(
            axis=1
        )
        chances *= model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        likelihoods.append(chances.sum())
        for path, share in zip(paths, chances / chances.sum()):
            np.add.at(
                counts,
                (np.r_[0, 1 + path[:-1], 4 + np.array(sequence)], np.r_[path, path]),
                share,
            )
    for longest in (0, 2, 5):
        assert model.log10_likelihoods(
            *flatten_sequences(sequences), longest
        ) == pytest.approx(np.log10(likelihoods), rel=1e-12)
    assert model.expected_counts(*flatten_sequences(sequences)) == pytest.approx(
        counts, rel=1e-5
    )


def test_a_long_sequence_has_the_same_likelihood_in_stretches():
    chance = np.random.default_rng(4)
    model = HiddenMarkovModel.from_counts(chance.random((55, 4)) ** 9)
    data = flatten_sequences([chance.integers(50, size=9999)])
    assert model.log10_likelihoods(*data, longest=10) == pytest.approx(
        model.log10_likelihoods(*data), rel=1e-12
    )


def test_baum_welch_never_lowers_the_likelihood():
    data = flatten_sequences([[0, 1] * 20, [2, 3, 3] * 15, [1, 0] * 5])
    model = HiddenMarkovModel.from_counts(np.random.default_rng(1).random((8, 3)))
    scores = []
    for _ in range(12):
        scores.append(model.log10_likelihoods(*data).sum())
        model = HiddenMarkovModel.from_counts(model.expected_counts(*data) + 1e-9)
    assert min(np.diff(scores)) > -1e-4 and scores[-1] > scores[0] + 20


def test_crf_marginals_are_sums_over_all_labellings():
    chance = np.random.default_rng(2)
    field = ChainCRF(chance.normal(size=3), chance.normal(size=(2, 2)))
    lengths = [1, 6, 0, 3]
    expected = []
    features = chance.normal(size=(10, 3))
    offsets = counts_to_offsets(np.array(lengths))
    for scores in filter(len, np.split(features @ field.weights, offsets[1:-1])):
        labellings = np.array(list(itertools.product([0, 1], repeat=len(scores))))
        weights = np.exp(
            labellings @ scores
            + field.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    assert field.marginals(features, offsets) == pytest.approx(expected)


def test_a_fitted_crf_uses_neighbours_to_beat_its_features():
    chance = np.random.default_rng(3)
    labels = np.repeat(chance.random(400) < 0.5, 10)
    features = (labels + chance.normal(-0.5, 0.8, len(labels)))[:, None]
    offsets = np.arange(0, 2001, 50)
    field = fit_crf(features[:2000], labels[:2000], offsets)
    alone = np.mean((features[2000:, 0] > 0) == labels[2000:])
    assert (
        np.mean((field.marginals(features[2000:], offsets) > 0.5) == labels[2000:])
        > alone + 0.1
    )
