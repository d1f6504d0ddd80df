"""Quality filtering by weak supervision: rules act as labelling functions whose accuracies are learned without labels.

Each rule votes good or bad on a text, or abstains. Spark counts how often each vote pattern occurs in the corpus;
there are at most ``3 ** n_rules`` patterns. Expectation-maximisation on these counts estimates each rule's accuracy
on good and on bad texts (Dawid and Skene, 1979). Texts are then filtered on their posterior probability of being
good, so a single unreliable rule cannot reject a text.

Null texts are treated as empty. Each row is evaluated on its own text, regardless of id.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import segment_sums
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.line_counts import COUNT_COLUMNS, count_lines
from quartercast.llm.tasks import make_text_udf
from quartercast.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Hard limits: texts that are too short or too repetitive are rejected regardless of the rule votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Label model priors, and their weight as a pseudo-count of texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.5
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class Rule:
    """A labelling function that thresholds ``measure``, a SQL expression over ``line_counts.COUNT_COLUMNS``.

    The rule votes good at or below ``good_to`` and bad at or above ``bad_from``. It abstains in between and on null.
    """

    name: str
    measure: str
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        measure = F.expr(self.measure)
        return (
            F.when(measure <= self.good_to, GOOD)
            .when(measure >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


# Smoothing constants in the denominators keep one phone number or repeated footer from rejecting a short text.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.25),
    Rule("few_letters", "(word_chars - n_letters) / (word_chars + 50)", 0.1, 0.3),
    Rule("letterless_words", "n_letterless_words / (n_words + 5)", 0.1, 0.3),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.2, 0.6),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", 0.05, 0.4),
    Rule("echoed_words", "try_divide(n_echo_words, n_words)", 0.05, 0.25),
    Rule("repeated_phrases", "n_repeat_words / (n_words + 20)", 0.1, 0.4),
    Rule("repeated_lines", "n_dup_lines / (n_lines + 5)", 0.1, 0.5),
    Rule("odd_word_length", "abs(log2(try_divide(word_chars, n_words) / 5))", 0.8, 1.6),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good text and the log-likelihood ratios of each rule's good and bad votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        logit, good_weights, bad_weights = self.log_odds()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit the label model to vote ``patterns`` and their ``counts`` by expectation-maximisation.

    Empty input yields the priors. Rules are constrained to be no worse than chance, which also prevents label
    switching.
    """

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)

    good_votes = patterns == GOOD
    bad_votes = patterns == BAD
    n_rules = patterns.shape[1]
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(n_rules, _PRIOR_ON_GOOD),
        np.full(n_rules, _PRIOR_ON_BAD),
    )
    for _ in range(iterations):
        prior, good_weights, bad_weights = model.log_odds()
        expected_good = counts / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        expected_bad = counts - expected_good
        sensitivity = smooth_rate(
            expected_good @ good_votes,
            expected_good @ (good_votes | bad_votes),
            _PRIOR_ON_GOOD,
        )
        specificity = smooth_rate(
            expected_bad @ bad_votes,
            expected_bad @ (good_votes | bad_votes),
            _PRIOR_ON_BAD,
        )
        good_share = float(
            smooth_rate(expected_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        )
        model = LabelModel(
            good_share, sensitivity, np.maximum(specificity, 1 - sensitivity)
        )
    return model


def learn_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model to the rule votes on all texts in ``docs``."""
    return _fit_from_counts(_with_counts(docs.select("text")), rules)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, the ``COUNT_COLUMNS``, votes, quality_probability, base_failed and kept for each row.

    ``base_failed`` flags texts that are too short or too repetitive. Any other text is kept if its quality
    probability is at least ``threshold``.
    """
    counts_df = materialize(_with_counts(select_id_and_text(docs)).drop("text"))
    return _with_verdict(
        counts_df, rules, _fit_from_counts(counts_df, rules), threshold
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    threshold: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps. Texts are scanned twice, or once if ``model`` is given."""
    counts_df = _with_counts(docs.select("text", F.struct("*").alias("row")))
    scored_df = _with_verdict(
        counts_df, rules, model or learn_label_model(docs, rules), threshold
    )
    return scored_df.filter("kept").select("row.*")


def _count_texts(texts: pa.Array) -> pa.Array:
    counts, offsets = count_lines(texts)
    return pa.StructArray.from_arrays(
        [segment_sums(counts[name], offsets) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _with_counts(df: DataFrame) -> DataFrame:
    counts_udf = make_text_udf(
        df.sparkSession,
        _count_texts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return df.withColumn("counts", counts_udf("text")).select(*df.columns, "counts.*")


def _votes(rules: Sequence[Rule]) -> Column:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"give 1 to {MAX_RULES} rules, which bounds the number of vote patterns"
        )
    return F.array(*(rule.vote() for rule in rules))


def _fit_from_counts(counts_df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    pattern_counts = sorted(counts_df.groupBy(_votes(rules)).count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        len(pattern_counts), len(rules)
    )
    return fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def _with_verdict(
    counts_df: DataFrame, rules: Sequence[Rule], model: LabelModel, threshold: float
) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    votes_df = counts_df.withColumn("votes", _votes(rules))
    scored_df = votes_df.withColumns(
        {
            "quality_probability": model.posterior(F.col("votes")),
            "base_failed": base_failed,
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
    )
