"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Each text is tokenized into ASCII-lowercased words followed by an end token. A null text has only the end token.

Frequent tokens get dedicated HMM symbols. All other words are emitted in two steps: a state emits the word's *shape*
(its first byte and whether it ends a sentence), and the shape emits the word in proportion to its add-one smoothed
training count, with one pseudo-count reserved for unknown words. This bounds the size of the broadcast model, while
the full vocabulary, which grows with the corpus, stays in a table that is joined.

Rows are treated independently in training and scoring, regardless of id. With no training rows, all counts are zero.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    to_list_array,
    to_string_array,
    split_segments,
    from_string_array,
    counts_to_offsets,
    batch_slices,
    segment_sums,
)
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.hmm import HiddenMarkovModel
from quartercast.llm.tasks import map_documents
from quartercast.llm.words import Words
from quartercast.llm.workspace import workspace
from quartercast.operators.skew import skew_aware_join
from quartercast.sources.filesystem import read_text, write_text
from quartercast.sources.scratch import materialize

N_SHAPES = 512
MAX_BROADCAST_WORD_BYTES = 128

_BATCH_BYTES = 6 << 20
_TRAINING_SEQUENCE_LENGTH = 256
_TOKENS_PER_BATCH = 1 << 18
_PSEUDO_COUNT = 0.05
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a model with ``states`` hidden states, trained for ``passes`` Baum-Welch iterations.

    Up to ``max_symbols`` tokens that occur at least ``min_symbol_count`` times get dedicated symbols. Counts are
    broadcast for up to ``max_broadcast_words`` tokens, including those with dedicated symbols. Counts for all other
    tokens, and for words longer than ``MAX_BROADCAST_WORD_BYTES``, are looked up with a join.
    At initialization, a self-transition is about ``persistence`` times as likely as any other transition, and
    ``seed`` controls the random emission probabilities.
    """

    states: int = 8
    passes: int = 6
    max_symbols: int = 8_000
    min_symbol_count: int = 20
    max_broadcast_words: int = 250_000
    persistence: float = 500
    seed: int = 0

    def __post_init__(self):
        if self.states < 1 or not 0 <= self.max_symbols <= min(
            self.max_broadcast_words, (1 << 16) - N_SHAPES
        ):
            raise ValueError(
                f"a model needs a state, and its symbols must be broadcast and fit 16 bits: {self}"
            )


@dataclass(frozen=True)
class Lexicon:
    """The top ``tokens`` and their ``counts`` by descending frequency. The first ``n_own`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol id and count (0 if not in the lexicon). Ids below ``N_SHAPES`` are shapes."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        symbols = np.where(
            ranks < self.n_own, N_SHAPES + ranks, compute_token_shapes(tokens)
        ).astype(np.uint16)
        return symbols, np.append(self.counts, 0).take(ranks)


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM and its vocabulary statistics.

    ``vocabulary`` contains all ``n_distinct`` training tokens, whose counts ``n`` sum to ``n_tokens``.
    ``shape_totals`` holds the total smoothed count of the words that each shape emits.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    shape_totals: np.ndarray
    hmm: HiddenMarkovModel

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet, then the parameters as one JSON file, to the new location ``path``."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        parameters = {
            "sizes": [self.n_tokens, self.n_distinct],
            "lexicon": [
                self.lexicon.tokens.to_pylist(),
                self.lexicon.counts.tolist(),
                self.lexicon.n_own,
            ],
            "shape_totals": self.shape_totals.tolist(),
            "hmm": [table.tolist() for table in astuple(self.hmm)],
        }
        write_text(
            self.vocabulary.sparkSession,
            f"{path}/parameters.json",
            json.dumps(parameters),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written to ``path`` by ``save``."""
        text = read_text(spark, f"{path}/parameters.json")
        if text is None:
            raise FileNotFoundError(f"no language model at {path}")
        parameters = json.loads(text)
        tokens, counts, n_dedicated = parameters["lexicon"]
        lexicon = Lexicon(
            pa.array(tokens, pa.string()), np.array(counts, np.int64), n_dedicated
        )
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        hmm = HiddenMarkovModel(*map(np.array, parameters["hmm"]))
        return cls(
            vocabulary,
            *parameters["sizes"],
            lexicon,
            np.array(parameters["shape_totals"]),
            hmm,
        )


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and the per-text offsets. The end token is the empty string, so it never matches a word."""
    words = Words(texts, lower=True)
    data, byte_offsets = from_string_array(words.strings())
    text_ends = words.offsets[1:]
    return to_string_array(
        data, np.insert(byte_offsets, text_ends, byte_offsets[text_ends])
    ), counts_to_offsets(words.counts + 1)


def compute_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Return each token's first byte, plus 256 if it ends a sentence. The end token has the shape of a space."""
    data, byte_offsets = from_string_array(tokens)
    padded = np.append(data, np.uint8(0))
    ends_sentence = np.isin(
        padded[byte_offsets[1:] - 1], np.frombuffer(b".!?", np.uint8)
    )
    return np.where(
        np.diff(byte_offsets) > 0,
        padded[byte_offsets[:-1]] + ends_sentence * np.int32(256),
        ord(" "),
    )


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary from ``docs``, then train the HMM on all tokens with Baum-Welch.

    Training texts are split into sequences of a few hundred tokens to bound memory use in the backward pass.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    with workspace(spark, "language-model") as ws:
        partial_counts = map_documents(
            texts, _count_tokens, "token string, shape int, n long", _BATCH_BYTES
        )
        vocabulary = materialize(
            partial_counts.groupBy("token", "shape").agg(F.sum("n").alias("n"))
        )
        token_counts, distinct_counts = np.zeros((2, N_SHAPES), np.int64)
        for shape, n_tokens, n_distinct in (
            vocabulary.groupBy("shape").agg(F.sum("n"), F.count("*")).collect()
        ):
            token_counts[shape], distinct_counts[shape] = n_tokens, n_distinct
        lexicon = _build_lexicon(vocabulary, settings)
        dedicated_counts = lexicon.counts[: lexicon.n_own] + 1
        dedicated_totals = np.bincount(
            compute_token_shapes(lexicon.tokens[: lexicon.n_own]),
            dedicated_counts,
            N_SHAPES,
        )
        shape_totals = token_counts + distinct_counts + 1 - dedicated_totals

        sequences = ws.save(_encode_symbol_sequences(texts, lexicon))
        hmm = _initialize_hmm(np.append(shape_totals, dedicated_counts), settings)
        for _ in range(settings.passes):
            hmm = HiddenMarkovModel.from_counts(
                _compute_expected_counts(sequences, hmm) + _PSEUDO_COUNT
            )
    return LanguageModel(
        vocabulary,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        lexicon,
        shape_totals,
        hmm,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score for each row.

    ``score`` is the log10 probability of the whole text under the model. ``base_score`` is a baseline: the log10
    probability under a unigram model with add-one smoothing of the same counts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.shape_totals, model.hmm)
    )

    def score_batch(batch: pa.RecordBatch) -> dict:
        lexicon, shape_totals, hmm = broadcast_model.value
        tokens, offsets = tokenize_texts(batch["text"])
        symbols, counts = lexicon.look_up(tokens)
        log_counts = np.log10(counts + 1)
        n_in_lexicon = segment_sums(counts > 0, offsets)
        log_prob_given_shape = np.where(
            symbols < N_SHAPES,
            log_counts - np.log10(shape_totals).take(symbols, mode="clip"),
            0,
        )
        return dict(
            doc_id=batch["doc_id"],
            n_tokens=np.diff(offsets),
            n_listed=n_in_lexicon,
            listed_shares=segment_sums(log_counts, offsets, float),
            listed_score=hmm.log10_likelihoods(symbols, offsets)
            + segment_sums(log_prob_given_shape, offsets, float),
            unlisted=to_list_array(
                tokens.filter(counts == 0), offsets - counts_to_offsets(n_in_lexicon)
            ),
        )

    schema = "doc_id long, n_tokens long, n_listed long, listed_shares double, listed_score double"
    scored = map_documents(
        select_id_and_text(docs),
        score_batch,
        f"{schema}, unlisted array<string>",
        _BATCH_BYTES,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    lexicon_misses = scored.select("row", F.explode("unlisted").alias("token"))
    joined = skew_aware_join(
        lexicon_misses, model.vocabulary.select("token", "n"), ["token"]
    ).groupBy("row")
    joined = joined.agg(
        F.count("*").alias("n_joined"),
        F.sum(F.log10(F.col("n") + 1)).alias("joined_shares"),
    )
    log_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return (
        scored.join(joined, "row", "left")
        .fillna(0, ["n_joined", "joined_shares"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.col("n_joined")).alias("n_known"),
            (
                F.col("listed_shares")
                + F.col("joined_shares")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("listed_score") + F.col("joined_shares")).alias("score"),
        )
    )


def _count_tokens(batch: pa.RecordBatch) -> dict:
    tokens, counts = pc.value_counts(tokenize_texts(batch["text"])[0]).flatten()
    return dict(token=tokens, shape=compute_token_shapes(tokens), n=counts)


def _build_lexicon(vocabulary: DataFrame, settings: ModelSettings) -> Lexicon:
    """Build the lexicon from the highest frequency bands that fit in full, which avoids sorting the vocabulary."""
    band = F.floor(F.log2("n") * _BANDS_PER_DOUBLING)
    short_tokens = vocabulary.filter(
        F.octet_length("token") <= MAX_BROADCAST_WORD_BYTES
    )
    band_sizes = sorted(short_tokens.groupBy(band).count().collect(), reverse=True)
    n_bands = np.searchsorted(
        np.cumsum([size for _, size in band_sizes]),
        settings.max_broadcast_words,
        "right",
    )
    top_tokens = (
        short_tokens.filter(band.isin([band_id for band_id, _ in band_sizes[:n_bands]]))
        .select("token", "n")
        .toArrow()
    )
    tokens, counts = top_tokens.sort_by(
        [("n", "descending"), ("token", "ascending")]
    ).columns
    n_dedicated = min(
        settings.max_symbols,
        np.count_nonzero(counts.to_numpy() >= settings.min_symbol_count),
    )
    return Lexicon(
        tokens.combine_chunks().cast(pa.string()), counts.to_numpy(), int(n_dedicated)
    )


def _encode_symbol_sequences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as uint16 symbol ids, so that training passes need not repeat tokenization and lookup."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokens, offsets = tokenize_texts(batch["text"])
        return dict(
            symbols=to_string_array(
                broadcast_lexicon.value.look_up(tokens)[0], 2 * offsets, pa.binary()
            )
        )

    return map_documents(texts, encode_batch, "symbols binary", _BATCH_BYTES)


def _initialize_hmm(
    frequencies: np.ndarray, settings: ModelSettings
) -> HiddenMarkovModel:
    """Initialize the HMM with randomly perturbed emissions to break the symmetry between states."""
    rng = np.random.default_rng(settings.seed)
    n_states = settings.states
    emissions = frequencies[:, None] * rng.lognormal(size=(len(frequencies), n_states))
    transitions = 1 + settings.persistence * np.eye(n_states)
    return HiddenMarkovModel.from_counts(
        np.vstack([np.ones(n_states), transitions, emissions])
    )


def _compute_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    """Run one E-step: accumulate an expected count matrix per partition, then sum the matrices by row index."""
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(hmm)
    state_columns = [f"state_{i}" for i in range(len(hmm.start))]
    counts_shape = (1 + len(state_columns) + len(hmm.emissions), len(state_columns))

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counts_shape)
        for batch in batches:
            data, byte_offsets = from_string_array(batch["symbols"])
            symbols = data.view(np.uint16)
            offsets = split_segments(byte_offsets // 2, _TRAINING_SEQUENCE_LENGTH)
            for chunk in batch_slices(np.diff(offsets), _TOKENS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                total += broadcast_hmm.value.expected_counts(
                    symbols[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
        yield pa.record_batch(
            [np.arange(len(total)), *np.ascontiguousarray(total.T)],
            ["row", *state_columns],
        )

    partial_counts = sequences.mapInArrow(
        accumulate_counts,
        ", ".join(["row long", *(f"{name} double" for name in state_columns)]),
    )
    row_indices, *columns = (
        column.to_numpy()
        for column in partial_counts.groupBy("row")
        .sum(*state_columns)
        .toArrow()
        .columns
    )
    broadcast_hmm.unpersist()
    counts = np.zeros(counts_shape)
    counts[row_indices] = np.column_stack(columns)
    return counts
