"""Quality filtering by weak supervision, following Dawid and Skene (1979) and Ratner et al. (2016).

Each rule is a labelling function that votes to keep a document, votes to drop it, or abstains. Without ground-truth
labels, expectation-maximisation (EM) estimates rule accuracies from their agreement across the corpus. Documents are
classified by their posterior probability of being good, so a single unreliable rule cannot reject a document as it
would if every rule had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.quality_signals import compute_quality_signals
from vitrine.storage.scratch import materialize

DROP, ABSTAIN, KEEP = range(3)
# The model is fitted on vote pattern counts, and there are at most 3 ** MAX_RULES distinct patterns.
MAX_RULES = 12

# Priors for the class balance and vote probabilities, and their strength as a pseudo-count of documents.
PRIOR_GOOD_RATE = 0.8
PRIOR_VOTE_PROBS = np.array([[0.45, 0.20, 0.35], [0.02, 0.18, 0.80]])
PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the quality signals. `drop_if` takes precedence; the rule abstains if neither is true."""

    name: str
    drop_if: str = "false"
    keep_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.drop_if), DROP)
            .when(F.expr(self.keep_if), KEEP)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 50", "n_words >= 200"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letter_words < 0.8 * n_words", "n_letter_words > 0.9 * n_words"),
    Rule(
        "capitals", "n_capital_words > 0.3 * n_words", "n_capital_words < 0.1 * n_words"
    ),
    Rule(
        "decoration",
        "n_decorated_words > 0.1 * n_words",
        "n_decorated_words < 0.02 * n_words",
    ),
    Rule(
        "commonest_word",
        "top_word_count > 0.25 * n_words",
        "top_word_count < 0.12 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.15 * n_words", "n_stutters < 0.05 * n_words"),
    Rule(
        "variety",
        "n_distinct_pairs < 0.5 * (n_words - 1)",
        "n_distinct_pairs > 0.7 * n_words",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "sentences",
        "n_sentence_lines < 0.12 * n_lines",
        "n_sentence_lines > 0.5 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. `vote_chances[rule, quality, vote]` is P(vote | quality), where 0 is bad and 1 is good."""

    rules: Sequence[Rule]
    good_share: float
    vote_chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        p_bad = (1 - self.good_share) * self.vote_chances[:, 0]
        p_good = self.good_share * self.vote_chances[:, 1]
        correct = p_bad[:, DROP] + p_good[:, KEEP]
        incorrect = p_bad[:, KEEP] + p_good[:, DROP]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.vote_chances[:, 1] / self.vote_chances[:, 0])

    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its quality signals."""
        weights = (
            F.lit(row.tolist())[rule.vote()]
            for rule, row in zip(self.rules, self.evidence())
        )
        return 1 / (1 + F.exp(-sum(weights, F.lit(self.prior_log_odds()))))


def classify_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return `doc_id`, the quality signals, `objections` (rules that voted to drop), `probability` and `kept` per row.

    If `model` is not provided, it is fitted on all of `docs`. Null or blank text has all-zero signals and is never
    kept. Duplicate rows and rows with a null id are classified normally, and empty input returns no rows.
    """
    signals_df = compute_quality_signals(docs)
    if model is None:
        signals_df = materialize(signals_df)
        model = fit_label_model(signals_df, rules)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote() == DROP, rule.name) for rule in model.rules))
    )
    scored_df = signals_df.withColumns(
        {"objections": failed_rules, "probability": model.probability()}
    )
    return scored_df.withColumn(
        "kept", (F.col("n_words") > 0) & (F.col("probability") >= min_probability)
    )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-7
) -> LabelModel:
    """Count vote patterns in a single aggregation, then run EM on the counts until convergence."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    pattern = sum(rule.vote() * 3**index for index, rule in enumerate(rules))
    pattern_counts = (
        signals_df.groupBy(pattern.alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
    )
    counts = pattern_counts["count"].to_numpy()

    model = LabelModel(
        rules, PRIOR_GOOD_RATE, np.tile(PRIOR_VOTE_PROBS, (len(rules), 1, 1))
    )
    while True:
        log_odds = model.prior_log_odds() + model.evidence()[
            np.arange(len(rules)), votes
        ].sum(axis=1)
        prev_model = model
        model = _estimate_label_model(rules, votes, counts, 1 / (1 + np.exp(-log_odds)))
        if np.abs(model.vote_chances - prev_model.vote_chances).max() < tolerance:
            return model


def _estimate_label_model(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray, p_good: np.ndarray
) -> LabelModel:
    class_counts = (counts * (1 - p_good), counts * p_good)
    vote_counts = np.array(
        [
            [np.bincount(rule_votes, weights, 3) for weights in class_counts]
            for rule_votes in votes.T
        ]
    )
    vote_counts = vote_counts + PRIOR_DOCUMENTS * PRIOR_VOTE_PROBS
    good_rate = (class_counts[1].sum() + PRIOR_DOCUMENTS * PRIOR_GOOD_RATE) / (
        counts.sum() + PRIOR_DOCUMENTS
    )
    return LabelModel(
        rules, good_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
    )
