"""A sparse rule ensemble: conjunctive rules extracted from boosted trees, weighted by lasso logistic regression."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

_NUM_TREES = 40
_MAX_DEPTH = 3
_LEARNING_RATE = 0.15
_SPLITS_PER_FEATURE = 64
_MIN_SAMPLES_LEAF = 2
# Candidate L1 penalties on the summed log loss, as multiples of the square root of the sample count.
_L1_PENALTIES = (1, 0.3, 0.1, 0.03)
_NEWTON_STEPS = 6
_COORDINATE_DESCENT_SWEEPS = 30


class Condition(NamedTuple):
    statistic: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut!r}D"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as a single expression over columns named after the features."""
        terms = [
            f"if({' AND '.join(map(str, rule))}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def fit_rules(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to a feature matrix and 0/1 labels. If a class is missing, fit only a smoothed base rate."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    masks = (
        dict(_tree_paths(feature_names, features, labels, prior, seed))
        if 0 < labels.sum() < len(labels)
        else {}
    )
    # Deduplicate rules that match the same samples, keeping the shortest.
    rules = list(
        {
            masks[rule].tobytes(): rule for rule in sorted(masks, key=len, reverse=True)
        }.values()
    )
    if not rules:
        return RuleEnsemble(prior, {})
    design = np.column_stack(
        [np.ones(len(labels), bool), *(masks[rule] for rule in rules)]
    ).astype(np.float32)
    fits = [np.append(prior, np.zeros(len(rules)))]
    for penalty in _L1_PENALTIES:
        fits.append(
            _fit_lasso_logistic(
                design, labels, penalty * np.sqrt(len(labels)), fits[-1]
            )
        )
    # Select the penalty by the Bayesian information criterion to avoid overfitting noisy labels.
    best = min(
        fits[1:],
        key=lambda fit: 2 * _log_loss(design, labels, fit)
        + np.log(len(labels)) * np.count_nonzero(fit),
    )
    intercept, *weights = best.tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def _tree_paths(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    prior: float,
    seed: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Train gradient-boosted trees and yield the decision path and sample mask of every non-root node."""
    rng = np.random.default_rng(seed)
    thresholds = [_candidate_splits(column) for column in features.T]
    bins = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(thresholds, features.T, strict=True)
    ]
    log_odds = np.full(len(labels), prior)
    for _ in range(_NUM_TREES):
        predicted = _sigmoid(log_odds)
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        sampled_columns = rng.choice(
            len(feature_names), -(-len(feature_names) // 2), replace=False
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            splits = [
                (*_find_best_split(bins[column][mask], residual[mask]), column)
                for column in sampled_columns
            ]
            gain, split_idx, column = max(splits)
            if len(path) == _MAX_DEPTH or gain <= 1e-9:
                log_odds[mask] += (
                    _LEARNING_RATE * residual[mask].sum() / (hessian[mask].sum() + 1)
                )
                continue
            for above in (False, True):
                child_path = tuple(
                    sorted(
                        [
                            *path,
                            Condition(
                                feature_names[column],
                                above,
                                float(thresholds[column][split_idx]),
                            ),
                        ]
                    )
                )
                nodes.append((child_path, mask & ((bins[column] > split_idx) == above)))
                yield nodes[-1]


def _candidate_splits(values: np.ndarray) -> np.ndarray:
    """Return split thresholds: an even sample of midpoints between adjacent values, plus those of the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    widest_gaps = np.argsort(-np.diff(distinct))[: _SPLITS_PER_FEATURE // 2]
    return np.union1d(
        midpoints[:: len(midpoints) // _SPLITS_PER_FEATURE + 1], midpoints[widest_gaps]
    )


def _find_best_split(bins: np.ndarray, residual: np.ndarray) -> tuple[float, int]:
    """Return the largest reduction in squared error and its split index, taking the middle index on ties."""
    n_left = np.cumsum(np.bincount(bins))
    n_right = len(bins) - n_left
    gain = (
        np.cumsum(np.bincount(bins, residual - residual.mean())) ** 2
        * len(bins)
        / np.maximum(n_left * n_right, 1)
    )
    gain[np.minimum(n_left, n_right) < _MIN_SAMPLES_LEAF] = 0
    best_splits = np.flatnonzero(gain == gain.max())
    return gain.max(), best_splits[len(best_splits) // 2]


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, weights: np.ndarray
) -> np.ndarray:
    """Optimise the weights by coordinate descent on successive quadratic approximations. The intercept is unpenalised."""
    penalties = np.append(0, np.full(len(weights) - 1, penalty))

    def objective(candidate: np.ndarray) -> float:
        return _log_loss(design, labels, candidate) + penalties @ np.abs(candidate)

    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights.astype(np.float32))
        gradient = (design.T @ (predicted - labels).astype(np.float32)).astype(float)
        scaled = (
            design * np.sqrt(np.maximum(predicted * (1 - predicted), 1e-4))[:, None]
        )
        hessian, proposed = (scaled.T @ scaled).astype(float), weights.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for j in np.flatnonzero((proposed != 0) | (np.abs(gradient) > penalties)):
                rho = proposed[j] * hessian[j, j] - gradient[j]
                new_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                gradient += hessian[j] * (new_weight - proposed[j])
                proposed[j] = new_weight
        weights = min(
            (weights * (1 - step) + proposed * step for step in (1, 0.5, 0.1, 0.01)),
            key=objective,
        )
    return weights


def _log_loss(design: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    log_odds = design @ weights.astype(np.float32)
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(dtype=float)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
