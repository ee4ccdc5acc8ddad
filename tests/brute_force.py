"""Brute-force reference implementations that operate on plain Python rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import product

import numpy as np


def split_hash(key: object, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:split:{key}".encode()).hexdigest()


def fold_of(key: object) -> int:
    return int(hashlib.md5(f"42:fold:{key}".encode()).hexdigest()[:8], 16) % 5


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def labelled(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["intent"] in (0, 1)]


def split(
    rows: Sequence[dict], key: str = "session_id", one_in: int = 5, seed: int = 42
) -> tuple[list, list]:
    """Split rows into training and holdout sets, stratified by label."""
    holdout_size = math.ceil(len(rows) / one_in)
    rows_by_class = [
        [row for row in rows if row["intent"] == label] for label in (0, 1)
    ]
    quotas, remainders = map(
        list,
        zip(*(divmod(holdout_size * len(group), len(rows)) for group in rows_by_class)),
    )
    quotas[remainders.index(max(remainders))] += holdout_size - sum(quotas)
    train, holdout = [], []
    for group, quota in zip(rows_by_class, quotas):
        group.sort(key=lambda row: split_hash(row[key], seed))
        holdout += group[:quota]
        train += group[quota:]
    return train, holdout


class ReferenceNetwork:
    """A dictionary-based Bayesian network that performs inference by enumeration."""

    def __init__(
        self,
        rows: Sequence[dict],
        edges: Iterable[tuple[str, str]],
        prior_weight: float,
    ) -> None:
        edges = set(edges)
        nodes = {name for edge in edges for name in edge}
        self.prior_weight = prior_weight
        self.states = {node: {row[node] for row in rows} - {None} for node in nodes} | {
            "intent": {0, 1}
        }
        self.parents = {
            node: sorted(parent for parent, child in edges if child == node)
            for node in self.states
        }
        self.count((row, 1) for row in rows)

    def count(self, weighted_rows: Iterable[tuple[dict, float]]) -> None:
        counts: Counter = Counter()
        for row, weight in weighted_rows:
            for node, parents in self.parents.items():
                counts[
                    node, tuple(row[parent] for parent in parents), row[node]
                ] += weight
        self.counts = counts

    def probability(self, node: str, parent_states: tuple, state: object) -> float:
        prior = self.prior_weight / math.prod(
            len(self.states[parent]) for parent in self.parents[node]
        )
        total = sum(
            self.counts[node, parent_states, node_state]
            for node_state in self.states[node]
        )
        return (
            self.counts[node, parent_states, state] + prior / len(self.states[node])
        ) / (total + prior)

    def completions(self, row: dict) -> list[tuple[dict, float]]:
        """Return every completion of the row's missing values, with its posterior probability."""
        domains = [
            states if row[node] is None else [row[node]]
            for node, states in self.states.items()
        ]
        assignments = [dict(zip(self.states, values)) for values in product(*domains)]
        joint_probs = [
            math.prod(
                self.probability(
                    node, tuple(map(assignment.get, parents)), assignment[node]
                )
                for node, parents in self.parents.items()
            )
            for assignment in assignments
        ]
        total = sum(joint_probs)
        return [
            (assignment, p / total) for assignment, p in zip(assignments, joint_probs)
        ]

    def knows(self, row: dict) -> bool:
        return all(
            row[node] in {None, *states}
            for node, states in self.states.items()
            if node != "intent"
        )

    def score(self, row: dict) -> float:
        if not self.knows(row):
            return 0.5
        return sum(
            p
            for assignment, p in self.completions({**row, "intent": None})
            if assignment["intent"] == 1
        )

    def missing_posteriors(self, row: dict) -> list[tuple]:
        """Return ``(feature, state, prob)`` tuples for the row's missing features."""
        missing = [
            node for node in self.states if node != "intent" and row[node] is None
        ]
        marginals: Counter = Counter()
        for assignment, p in (
            self.completions({**row, "intent": None})
            if missing and self.knows(row)
            else ()
        ):
            marginals.update({(node, str(assignment[node])): p for node in missing})
        return [(*key, p) for key, p in marginals.items()]

    def cells(self) -> list[tuple]:
        """Return the conditional probability tables as ``(node, parent_states, state, n, prob)`` tuples."""
        return [
            (
                node,
                "|".join(
                    f"{parent}={value}" for parent, value in zip(parents, parent_states)
                )
                or "<no_parents>",
                str(state),
                self.counts[node, parent_states, state],
                self.probability(node, parent_states, state),
            )
            for node, parents in self.parents.items()
            for parent_states in product(*(self.states[parent] for parent in parents))
            for state in self.states[node]
        ]


def reference_intent_scorer(
    train: Sequence[dict], parents: Sequence[str], prior_weight: float = 1
) -> Callable[[dict], float]:
    """Return a function that scores a row by the smoothed purchase rate for its parent states."""
    prior = prior_weight / math.prod(
        len({row[name] for row in train}) for name in parents
    )
    groups = group_rows(train, lambda row: tuple(row[name] for name in parents))

    def score(row: dict) -> float:
        group = groups.get(tuple(row[name] for name in parents), [])
        return (sum(train_row["intent"] for train_row in group) + prior / 2) / (
            len(group) + prior
        )

    return score


def losses(scores: Sequence[float], labels: Sequence[int]) -> tuple[float, float]:
    """Return the mean log loss and the Brier score."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(-np.log(np.where(labels, scores, 1 - scores)).mean()), float(
        ((scores - labels) ** 2).mean()
    )


def reachable(start: str, edges: Iterable[tuple[str, str]]) -> set[str]:
    """Return the nodes reachable from ``start`` through one or more edges."""
    edges, visited, frontier = list(edges), set(), {start}
    while (
        frontier := {child for parent, child in edges if parent in frontier} - visited
    ):
        visited |= frontier
    return visited


def is_acyclic(edges: set[tuple[str, str]]) -> bool:
    return not any(parent in reachable(parent, edges) for parent, _ in edges)


def family_score(rows: Sequence[dict], node: str, parents: Sequence[str]) -> float:
    """Return a node's BDeu log marginal likelihood, using an equivalent sample size of 1."""
    prior = 1 / math.prod(len({row[parent] for row in rows}) for parent in parents)
    cell_prior = prior / len({row[node] for row in rows})
    score = 0.0
    for group in group_rows(
        rows, lambda row: tuple(row[parent] for parent in parents)
    ).values():
        score += math.lgamma(prior) - math.lgamma(len(group) + prior)
        for count in Counter(row[node] for row in group).values():
            score += math.lgamma(count + cell_prior) - math.lgamma(cell_prior)
    return score


def mutual_information(pairs: Sequence[tuple]) -> float:
    a_counts = Counter(a for a, _ in pairs)
    b_counts = Counter(b for _, b in pairs)
    total = len(pairs)
    return sum(
        n / total * math.log2(n * total / a_counts[a] / b_counts[b])
        for (a, b), n in Counter(pairs).items()
    )


def auroc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return (
        float(
            np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
        )
        if labels.any()
        else None
    )


def isotonic_regression(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their fitted values, using the max-min formula over interval label means."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, labels)
    )
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, fitted
