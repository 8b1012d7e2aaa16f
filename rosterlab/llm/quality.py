"""Quality filtering by weak supervision (Ratner et al., "Data Programming", 2016).

Each rule labels a text good or bad, or abstains. Expectation-maximisation estimates each rule's
accuracy on good and bad texts from the rules' agreement alone (Dawid and Skene, 1979). Texts are
then classified by posterior probability, so a single outlier signal does not cause a rejection.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    exp,
    expr,
    get,
    inline_outer,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from rosterlab.llm.runtime import prepare_executors
from rosterlab.llm.text_signals import SIGNALS, compute_text_signals
from rosterlab.sources.scratch import materialize_as_table

GOOD, ABSTAIN, BAD = 1, 0, -1

# With three possible votes per rule, this caps the number of vote patterns at 531,441.
MAX_RULES = 12

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# In scripts without spaces a "word" is a whole phrase, so word-shape signals are uninformative.
_IS_SPACE_DELIMITED = "5 * n_unspaced_words <= n_words"


class Rule(NamedTuple):
    """SQL predicates on `SIGNALS`. The rule votes if it `applies` and `good` or `bad` is true."""

    name: str
    good: str
    bad: str
    applies: str = "true"

    @property
    def vote(self) -> Column:
        guard = when(~expr(self.applies), ABSTAIN)
        return (
            guard.when(expr(self.bad), BAD)
            .when(expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words + 3"),
    Rule(
        "letters",
        "n_plain_words > 0.85 * n_words",
        "n_plain_words + 3 < 0.7 * n_words",
        _IS_SPACE_DELIMITED,
    ),
    Rule(
        "capitals",
        "n_upper_words < 0.1 * n_words",
        "n_upper_words > 0.3 * n_words + 2",
        _IS_SPACE_DELIMITED,
    ),
    Rule(
        "shouting",
        "n_exclamations < 0.02 * n_words",
        "n_exclamations > 0.2 * n_words + 2",
    ),
    # The stop words are all Latin-script, so their absence must not penalize other scripts.
    Rule(
        "grammar",
        "n_stop_words > 0.15 * n_words",
        "n_stop_words + 2 < 0.08 * (n_words - n_non_latin_words)",
        _IS_SPACE_DELIMITED,
    ),
    Rule(
        "word_length",
        "word_chars > 4.4 * n_words AND word_chars < 6.5 * n_words",
        "word_chars < 3 * n_words OR word_chars > 7 * n_words + 60",
        _IS_SPACE_DELIMITED,
    ),
    Rule(
        "sentences",
        "n_sentence_ends > 0.025 * n_words AND n_sentence_ends < 0.25 * n_words",
        "n_sentence_ends + 0.3 < 0.01 * n_words OR n_sentence_ends > 0.5 * n_words + 2",
        _IS_SPACE_DELIMITED,
    ),
    Rule(
        "variety",
        "n_distinct_words > pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
    Rule("stutter", "n_stutters < 0.03 * n_words", "n_stutters > 0.2 * n_words + 2"),
    Rule(
        "phrases", "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.5 * n_words"
    ),
    Rule("lines", "n_lines > 3 AND n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines + 1"),
)

# Priors for the fraction of good texts and for rule accuracy on good and bad texts, and their
# weight as a document pseudo-count. A bad text's defect may be one that the rule does not check.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 10
# Floor the error rate: rules are correlated, and a corpus may not expose a rule's failure cases.
_MIN_ERROR_RATE = 0.005


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and bad texts when it votes."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its `SIGNALS`."""
        prior, good_weights, bad_weights = self._log_odds()
        terms = (
            get(lit([bad_weight, 0.0, good_weight]), rule.vote - BAD)
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights.tolist(), bad_weights.tolist()
            )
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each row of a vote matrix."""
        prior, good_weights, bad_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights)
            )
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `SIGNALS`, materialized so the texts are read only once."""
    prepare_executors(docs.sparkSession)
    return materialize_as_table(_with_signals(docs, "doc_id"))


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit on all rows of `signals`. Spark counts each vote pattern, which is all EM needs."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules keep the table of vote patterns small"
        )
    patterns = (
        signals.groupBy(*(rule.vote.alias(rule.name) for rule in rules))
        .count()
        .toArrow()
    )
    table = np.column_stack([column.to_numpy() for column in patterns.columns])
    table = table[np.lexsort(table.T)]
    return expectation_maximisation(rules, table[:, :-1], table[:, -1])


def expectation_maximisation(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit the maximum a posteriori model to the patterns in `votes`, weighted by `counts`."""

    def estimate_rate(hits: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
        smoothed = (hits + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
        return np.clip(smoothed, _MIN_ERROR_RATE, 1 - _MIN_ERROR_RATE)

    n_good = n_bad = np.zeros(len(counts))
    for _ in range(max_steps):
        model = LabelModel(
            rules,
            estimate_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD),
            estimate_rate(
                n_good @ (votes == GOOD), n_good @ (votes != ABSTAIN), _PRIOR_ON_GOOD
            ),
            estimate_rate(
                n_bad @ (votes == BAD), n_bad @ (votes != ABSTAIN), _PRIOR_ON_BAD
            ),
        )
        prev_n_good = n_good
        n_good = counts * model.posterior(votes)
        n_bad = counts - n_good
        if np.allclose(n_good / counts, prev_n_good / counts, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `SIGNALS`, `base_failed`, `kept`, `probability` and `objections` per row.

    `base_failed` flags texts with fewer than ten words (including null and empty texts) or with
    over 20% of their words in repeated phrases. Any other text is `kept` if its probability of
    being good is at least `min_probability`. `objections` lists the rules that voted bad. Every row
    is scored and counted, regardless of its doc_id; empty input gives no rows. Long texts are not
    truncated, and invalid UTF-8 bytes are treated as U+FFFD.
    """
    signals = compute_signals(docs)
    predictions = _with_predictions(
        signals, fit_label_model(signals, rules), min_probability
    )
    failed_rules = (when(rule.vote == BAD, rule.name) for rule in rules)
    objections = concat_ws(",", *failed_rules).alias("objections")
    return predictions.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "probability", objections
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, unchanged.

    Signals are computed twice to avoid shuffling the texts in a join with the predictions.
    """
    prepare_executors(docs.sparkSession)
    signals = _with_signals(docs, struct("*").alias("row"))
    model = fit_label_model(signals.drop("row"), rules)
    return (
        _with_predictions(signals, model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _with_signals(docs: DataFrame, passthrough: Column | str) -> DataFrame:
    # The generator blocks predicate pushdown, so filters cannot make Spark recompute the signals.
    return docs.select(
        passthrough, inline_outer(array(compute_text_signals(make_valid_utf8("text"))))
    )


def _with_predictions(
    signals: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    new_columns = {"base_failed": expr(BASE_FAILED), "probability": model.probability()}
    kept_expr = f"NOT base_failed AND probability >= {min_probability} AS kept"
    return signals.withColumns(new_columns).selectExpr("*", kept_expr)
