"""A sparse ensemble of conjunctive rules that compiles to one column expression.

Gradient-boosted trees generate the candidate rules, one per root-to-node path. Logistic regression
with a lasso penalty then selects a small subset (Friedman and Popescu, "Predictive learning via rule
ensembles", Annals of Applied Statistics 2008).
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSearchConfig:
    """Boosting hyperparameters for generating candidate rules, and the per-row lasso ``penalty``."""

    trees: int = 40
    depth: int = 3
    min_leaf_rows: int = 2
    learning_rate: float = 0.1
    penalty: float = 2e-4
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @property
    def statistics(self) -> list[str]:
        """Names of the features used by the rules; others need not be computed."""
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability as a single column expression."""
        terms = (
            when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Mapping[str, Column]
) -> np.ndarray | Column:
    """Return whether all conditions of a rule hold. Accepts NumPy arrays or Spark columns."""
    matches = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(operator.and_, matches)


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    config: RuleSearchConfig = RuleSearchConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. With fewer than two classes, the model is just the smoothed prior."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    rules_by_mask = {}
    for rule in sorted(_boosted_rules(features, labels, prior, config), key=len):
        rules_by_mask.setdefault(evaluate_rule(rule, features).tobytes(), rule)
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    design_matrix = np.array([np.frombuffer(mask, bool) for mask in rules_by_mask]).T
    intercept, *weights = lasso_logistic(design_matrix, labels, config.penalty).tolist()
    selected_rules = [
        (rule, weight)
        for rule, weight in zip(rules_by_mask.values(), weights)
        if weight
    ]
    return RuleEnsemble(
        intercept, dict(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )


def lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float, max_passes: int = 300
) -> np.ndarray:
    """Fit a lasso logistic regression; return the intercept followed by one weight per boolean column.

    Minimizes mean log loss plus the lasso penalty by coordinate descent, with a clipped Newton step
    and soft thresholding for each weight in turn.
    """
    # Collapse rows that match the same rules into one weighted row, as there are few distinct patterns.
    _, unique_indices, group_ids = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    sample_weights = np.bincount(group_ids) / len(labels)
    positive_weights = np.bincount(group_ids, labels) / len(labels)
    rows_by_column = [
        np.arange(len(unique_indices)),
        *map(np.flatnonzero, design_matrix[unique_indices].T),
    ]
    weights = np.zeros(len(rows_by_column))
    log_odds = np.zeros(len(unique_indices))
    for iteration in range(max_passes):
        previous_weights = weights.copy()
        for column in (
            np.flatnonzero(weights) if iteration % 10 else range(len(rows_by_column))
        ):
            rows = rows_by_column[column]
            probabilities = _sigmoid(log_odds[rows])
            gradient = (
                sample_weights[rows] @ probabilities - positive_weights[rows].sum()
            )
            hessian = (
                sample_weights[rows] @ (probabilities * (1 - probabilities)) + 1e-9
            )
            unpenalized = weights[column] - gradient / hessian
            thresholded = np.sign(unpenalized) * max(
                abs(unpenalized) - bool(column) * penalty / hessian, 0.0
            )
            step = min(max(thresholded - weights[column], -1.0), 1.0)
            weights[column] += step
            log_odds[rows] += step
        if not iteration % 10 and np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights


def _boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    config: RuleSearchConfig,
) -> Iterator[Rule]:
    """Yield the paths of gradient-boosted trees as rules. Each tree uses a random half of the features."""
    rng = np.random.default_rng(config.seed)
    sorted_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(config.trees if len(set(labels)) > 1 else 0):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes = [((), 0, np.ones(len(labels), bool))]
        while nodes:
            path, depth, node_mask = nodes.pop()
            splits = [(0.0, 0.0, "")]
            for name in sampled_features if depth < config.depth else []:
                rows = sorted_indices[name][node_mask[sorted_indices[name]]]
                split = _best_split(
                    features[name][rows],
                    residuals[rows],
                    hessians[rows],
                    config.min_leaf_rows,
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits)
            if gain <= 0:
                log_odds[node_mask] += (
                    config.learning_rate
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            for above in (False, True):
                # Replace any earlier condition with the same feature and direction; the new one is stricter.
                rule = (
                    *(
                        condition
                        for condition in path
                        if condition[:2] != (name, above)
                    ),
                    Condition(name, above, threshold),
                )
                yield tuple(sorted(rule))
                nodes.append(
                    (rule, depth + 1, node_mask & evaluate_rule(rule[-1:], features))
                )


def _best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the gain and threshold of the best split, at the midpoint of two adjacent sorted values."""
    candidates = np.flatnonzero(values[:-1] < values[1:])
    candidates = candidates[
        (candidates + 1 >= min_rows) & (candidates < len(values) - min_rows)
    ]
    if not len(candidates):
        return 0.0, 0.0
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    left_residual = np.cumsum(residuals)[candidates]
    left_hessian = np.cumsum(hessians)[candidates]
    gains = left_residual**2 / (left_hessian + 1) + (
        total_residual - left_residual
    ) ** 2 / (total_hessian - left_hessian + 1)
    best = candidates[gains.argmax()]
    return (
        float(gains.max() - total_residual**2 / (total_hessian + 1)),
        float(values[best] + values[best + 1]) / 2,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
