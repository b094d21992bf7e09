"""Decision lists over numeric columns, learned by sequential covering.

Implements incremental reduced error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule is
grown on two thirds of the uncovered examples, one threshold at a time, and pruned on the remaining
third. The examples it covers are then removed, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetmart.llm.frames import bounded_sample, deterministic_uniform

_MIN_EXAMPLES_PER_RULE = 3

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label predicted for matching rows."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def covers(self, features: Mapping):
        """Evaluate whether all conditions hold, on NumPy arrays or Spark columns."""
        return reduce(
            lambda a, b: a & b, (cond.holds(features) for cond in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered rule list where the first match applies. Null features match no condition."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single ``CASE WHEN`` expression."""
        return self._case(
            features, [rule.verdict for rule in self.rules], lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if the default applies."""
        return self._case(
            features, list(map(str, self.rules)), lit(None).cast("string")
        )

    def _case(
        self, features: Mapping[str, Column], outcomes: Sequence, default: Column
    ) -> Column:
        case_expr = F
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(rule.covers(features), outcome)
        return case_expr.otherwise(default) if self.rules else default


def learn_decision_list(
    rows: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    sample_rows: int = 50_000,
    min_support: float = 0.002,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for the minority class of a boolean label from at most ``sample_rows`` rows.

    Each rule must correctly classify at least a ``min_support`` fraction of the sample, to avoid
    fitting label noise. Rows with a null label or feature are ignored, and exact duplicates count
    once. The default prediction is true if the sample is empty or the classes are tied.
    """
    labeled_df = rows.select(
        deterministic_uniform(struct("*")).alias("draw"),
        label.cast("boolean").alias("label"),
        *[
            column.cast("double").alias(f"x{i}")
            for i, column in enumerate(features.values())
        ],
    )
    valid_df = labeled_df.dropna().distinct()
    _, labels, *values = (
        bounded_sample(valid_df, sample_rows, col("draw")).toArrow().columns
    )
    examples = {name: column.to_numpy() for name, column in zip(features, values)}
    return _sequential_covering(
        examples, labels.to_numpy(), min_support, max_conditions
    )


def _sequential_covering(
    examples: Examples, labels: np.ndarray, min_support: float, max_conditions: int
) -> DecisionList:
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    min_examples = max(_MIN_EXAMPLES_PER_RULE, min_support * len(labels))
    prune_mask = np.arange(len(labels)) % 3 == 2
    uncovered = np.ones(len(labels), bool)
    rules = []
    while conditions := _grow_rule(
        examples, is_target, uncovered & ~prune_mask, max_conditions
    ):
        candidates = [
            Rule(_drop_redundant_conditions(conditions[: n + 1]), not default)
            for n in range(len(conditions))
        ]
        scores = [
            _laplace_precision(
                is_target[rule.covers(examples) & uncovered & prune_mask]
            )
            for rule in candidates
        ]
        rule = candidates[np.argmax(scores)]
        covered = rule.covers(examples) & uncovered
        if (
            max(scores) < 0.5
            or _laplace_precision(is_target[covered]) <= 0.5
            or is_target[covered].sum() < min_examples
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _drop_redundant_conditions(
    conditions: Sequence[Condition],
) -> tuple[Condition, ...]:
    """Keep the last condition per feature and direction, since it implies the earlier ones."""
    return tuple({(cond.feature, cond.above): cond for cond in conditions}.values())


def _laplace_precision(is_correct: np.ndarray) -> float:
    """Return the Laplace-smoothed precision, which is 0.5 for empty input."""
    return (is_correct.sum() + 1) / (len(is_correct) + 2)


def _grow_rule(
    examples: Examples, is_target: np.ndarray, covered: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions
        and 0 < is_target[covered].sum() < covered.sum()
    ):
        splits = [
            split
            for name, values in examples.items()
            for split in _best_thresholds(name, values[covered], is_target[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _best_thresholds(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the FOIL gain and condition of the best midpoint split in each direction."""
    unique_values, codes = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(codes))[:-1]
    hits_below = np.cumsum(np.bincount(codes, is_target))[:-1]
    counts = {
        False: (hits_below, n_below),
        True: (is_target.sum() - hits_below, len(values) - n_below),
    }
    splits = []
    for above, (hits, n_covered) in counts.items():
        gains = hits * np.log(np.maximum(hits, 1) / n_covered / is_target.mean())
        best_idx = gains.argmax()
        threshold = float(unique_values[best_idx : best_idx + 2].mean())
        splits.append((gains[best_idx], Condition(feature, above, threshold)))
    return splits
