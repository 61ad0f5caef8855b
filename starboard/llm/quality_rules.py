"""Quality filtering with an interpretable decision list learned from labelled documents.

Sequential covering (Cohen, "Fast effective rule induction", ICML 1995) grows a conjunction of threshold conditions on
two thirds of the examples, prunes it on the remaining third, removes the covered examples, and repeats. The list
compiles to a single CASE expression over the text statistics, so filtering needs no Python UDF or shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.llm.documents import sample_labelled_documents
from starboard.llm.text_statistics import RATIOS, with_statistics

FEATURES = (*RATIOS, "n_words")
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Feature name -> array with one value per example.
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.statistic] > self.threshold) == self.is_above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that invert ``keeps_by_default`` for documents matching all conditions of any rule."""

    rules: tuple[Rule, ...] = ()
    keeps_by_default: bool = True

    def first_rule_sql(self) -> str:
        """Return a Spark SQL expression for the zero-based index of the first matching rule, or null if none match."""
        cases = [
            f"WHEN {' AND '.join(map(str, rule))} THEN {index}"
            for index, rule in enumerate(self.rules)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "int(NULL)"


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DecisionList:
    """Fit a decision list to ``labels.quality`` (1 = good) on a sample of at most ``max_documents`` documents.

    Text statistics are collected to the driver, but the text is not. Documents that fail the base checks are excluded
    from training because they are rejected regardless of the rules. With no labels, the list keeps every document.
    """
    sample = with_statistics(
        sample_labelled_documents(docs, labels, "quality", max_documents)
    )
    rows = sample.select(
        "draw", "label", F.expr(BASE_FAILURE_CONDITION).alias("base_failed"), *FEATURES
    ).collect()
    rows = sorted(row for row in rows if not row.base_failed)
    examples = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return fit_decision_list(examples, np.array([row.label for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``rule`` (index of the first matching rule) and ``kept``.

    A document fails the base checks, regardless of the rules, if it has fewer than 10 words or more than 20% of its
    words are in repeated n-grams. Null and empty texts therefore fail. Rows are evaluated independently.
    """
    evaluated = with_statistics(docs).withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "rule": F.expr(rules.first_rule_sql()),
        }
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.isnull("rule") == rules.keeps_by_default)
    )


def fit_decision_list(
    examples: Examples, is_good: np.ndarray, min_support: int = 3
) -> DecisionList:
    """Learn rules for the minority class, each with at least ``min_support`` more true than false positives."""
    keeps_by_default = bool(2 * is_good.sum() >= len(is_good))
    is_target = is_good != keeps_by_default
    uncovered, rules = np.ones(len(is_good), bool), []
    while (uncovered & is_target).sum() >= min_support:
        prune_mask = np.zeros(len(is_good), bool)
        for label in (True, False):
            prune_mask[np.flatnonzero(uncovered & (is_target == label))[2::3]] = True
        rule = _prune_rule(
            _grow_rule(examples, is_target, uncovered & ~prune_mask),
            examples,
            is_target,
            prune_mask,
        )
        covered = _coverage_mask(rule, examples, uncovered)
        if (
            not rule
            or _margin(covered & prune_mask, is_target) < 0
            or _margin(covered, is_target) < min_support
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), keeps_by_default)


def _grow_rule(examples: Examples, is_target: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until only the target class is covered or no gain is positive."""
    rule: Rule = ()
    while (covered & ~is_target).any():
        candidates = [
            _best_condition(name, is_above, values[covered], is_target[covered])
            for name, values in examples.items()
            for is_above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule, covered = (*rule, condition), covered & condition.holds(examples)
    return rule


def _best_condition(
    name: str, is_above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition]:
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return 0.0, Condition(name, is_above, 0.0)
    n_covered, n_positive = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_target)
    )
    if is_above:
        n_covered = len(values) - n_covered
        n_positive = is_target.sum() - n_positive
    gains = n_positive * np.log2(
        np.maximum(n_positive, 1) / n_covered / is_target.mean()
    )
    split = gains.argmax()
    return gains[split], Condition(
        name, is_above, _round_number_between(*distinct[split : split + 2].tolist())
    )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of ``[low, high)``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: Rule, examples: Examples, is_target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes the margin on the held-out pruning set."""
    prefixes = (rule[:length] for length in range(1, len(rule) + 1))
    return max(
        prefixes,
        key=lambda prefix: _margin(_coverage_mask(prefix, examples, mask), is_target),
        default=(),
    )


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples) for condition in rule)]
    )


def _margin(covered: np.ndarray, is_target: np.ndarray) -> int:
    return int((covered & is_target).sum() - (covered & ~is_target).sum())
