"""Score document quality with weak supervision.

Each rule labels a document good or bad, or abstains. There are no ground-truth labels, so
expectation-maximisation estimates each rule's reliability from how the rules agree across the
corpus (Dawid and Skene, 1979). Documents are then filtered on their posterior probability of being
good, so a single noisy rule does not reject them. The implementation uses only the DataFrame API.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from commerce_lake.llm.corpus import deduplicate_by_doc_id, select_texts
from commerce_lake.llm.id_joins import exclude_doc_ids
from commerce_lake.llm.text_statistics import text_statistics
from commerce_lake.llm.workspace import store

VOTES = BAD, ABSTAIN, GOOD = range(3)
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Pseudocounts per class and vote. They encode that a rule is better than chance, which makes the
# two classes identifiable, and they alone determine the estimates for a class with no documents.
PRIOR_VOTES_IF_GOOD = (0.2, 2.0, 7.8)
PRIOR_VOTES_IF_BAD = (4.0, 2.0, 4.0)
MAX_ITERATIONS, TOLERANCE = 50, 1e-4


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL conditions on ``text_statistics``; abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule(
        "symbols", bad="n_symbols > 0.25 * n_words", good="n_symbols < 0.05 * n_words"
    ),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.5 * n_letters",
        good="n_capitals < 0.2 * n_letters",
    ),
    Rule(
        "shouting",
        bad="n_exclamations > 0.2 * n_words",
        good="n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "odd_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    Rule(
        "short_words",
        bad="n_short_words < 0.05 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        good="word_chars BETWEEN 3 * n_words AND 8 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences < 0.005 * n_words",
        good="n_sentences > 0.02 * n_words",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 1.5 * sqrt(n_words)",
        good="n_distinct_words > 3 * sqrt(n_words)",
    ),
    Rule(
        "copied_lines",
        bad="n_dup_lines > 0.5 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeats",
        bad="n_repeat_words > 0.5 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents and each rule's vote probabilities given the class."""

    share_good: float
    votes_if_good: list[list[float]]
    votes_if_bad: list[list[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's probability of being correct when it does not abstain."""
        p_good = self.share_good
        p_bad = 1 - self.share_good
        return [
            (p_good * if_good[GOOD] + p_bad * if_bad[BAD])
            / (1 - p_good * if_good[ABSTAIN] - p_bad * if_bad[ABSTAIN])
            for if_good, if_bad in zip(
                self.votes_if_good, self.votes_if_bad, strict=True
            )
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its array of votes."""
        weights = ", ".join(
            f"{math.log(if_good[vote] / if_bad[vote])!r}D"
            for if_good, if_bad in zip(
                self.votes_if_good, self.votes_if_bad, strict=True
            )
            for vote in VOTES
        )
        log_ratios = transform(
            votes,
            lambda vote, rule: expr(f"array({weights})")[rule * len(VOTES) + vote],
        )
        prior_logit = math.log(self.share_good / (1 - self.share_good))
        return 1 / (
            1 + exp(-aggregate(log_ratios, lit(prior_logit), lambda acc, x: acc + x))
        )

    def distance(self, other: "LabelModel") -> float:
        """Return the maximum absolute difference between the two models' vote probabilities."""
        probs, other_probs = (
            sum(m.votes_if_good + m.votes_if_bad, []) for m in (self, other)
        )
        return max(abs(a - b) for a, b in zip(probs, other_probs, strict=True))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``text_statistics``, ``votes``, ``p_good``, ``base_failed`` and ``kept`` per document.

    ``base_failed`` flags texts with fewer than 20 words or over 30% of their words in repeated
    passages. The remaining documents are ``kept`` if ``p_good`` is at least ``min_probability``.
    The model is fitted on all documents that pass the base check, since it only decides on those.

    A null or empty text has counts of 0 and fails the base check. Texts are never truncated,
    identical texts get identical results, and empty input returns no rows. See ``select_texts`` for
    how id edge cases and extra columns are handled.
    """
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    doc_votes = store(
        text_statistics(select_texts(docs)), "text-statistics"
    ).withColumns(
        {
            "votes": array(*(rule.vote() for rule in rules)),
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
        }
    )
    model = fit_label_model(doc_votes.filter("NOT base_failed"), len(rules))
    scored = doc_votes.withColumn("p_good", model.posterior(col("votes")))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows of ``deduplicate_by_doc_id`` that pass ``score_quality``, unchanged."""
    rejected = score_quality(docs, rules).filter("NOT kept")
    return exclude_doc_ids(deduplicate_by_doc_id(docs), rejected)


def fit_label_model(doc_votes: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` column by expectation-maximisation.

    Documents are first aggregated by vote pattern. There are at most 3 ** ``n_rules`` patterns, so
    the cost of an iteration is independent of corpus size.
    """
    patterns = store(
        doc_votes.groupBy("votes").count().repartition(1), "vote-patterns"
    ).coalesce(1)
    model = _maximization_step({}, n_rules)
    for _ in range(MAX_ITERATIONS):
        n_good = col("count") * model.posterior(col("votes"))
        expected = (
            patterns.select("count", n_good.alias("n_good"), posexplode("votes"))
            .groupBy("pos", "col")
            .agg(F.sum("n_good"), F.sum(col("count") - col("n_good")))
        )
        counts = {
            (rule, vote): (good, bad) for rule, vote, good, bad in expected.collect()
        }
        previous_model = model
        model = _maximization_step(counts, n_rules)
        if model.distance(previous_model) < TOLERANCE:
            break
    return model


def _maximization_step(
    counts: dict[tuple[int, int], tuple[float, float]], n_rules: int
) -> LabelModel:
    """Estimate the model from the expected good and bad document counts per rule and vote."""
    class_totals, vote_probs = [], []
    for class_index, prior in enumerate((PRIOR_VOTES_IF_GOOD, PRIOR_VOTES_IF_BAD)):
        smoothed_counts = [
            [
                counts.get((rule, vote), (0, 0))[class_index] + prior[vote]
                for vote in VOTES
            ]
            for rule in range(n_rules)
        ]
        class_totals.append(sum(smoothed_counts[0]))
        vote_probs.append(
            [[count / sum(row) for count in row] for row in smoothed_counts]
        )
    return LabelModel(class_totals[0] / sum(class_totals), *vote_probs)
