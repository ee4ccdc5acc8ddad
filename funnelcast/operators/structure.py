"""Bayesian network structure learning using the BDeu marginal likelihood.

The score of a node given its parents is ``S(parents + node) - S(parents)``, where ``S`` sums one term per observed
value combination of a column set. Spark computes ``S`` for many column sets in a single pass over the pattern
counts, so the search only has to compare the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame

from funnelcast.functions.probability import log_gamma
from funnelcast.functions.sql import double, alias_expressions, quote_identifier
from funnelcast.operators.graphs import Edge, has_cycle
from funnelcast.plans.expansion import repartition_across_cores
from funnelcast.schema import FUNNEL_PRIOR_WEIGHT, LABEL

MAX_PARENTS = 4
COMPARED_DECIMALS = 4

# Up to this many reachable column sets, computing all of them in one job is cheaper than one job per search step.
PREFETCHED_SETS = 1024

Family = tuple[str, frozenset[str]]


class FamilyScores:
    """Lazily computed BDeu log scores for ``(node, parents)`` families. The pattern counts must not contain nulls."""

    def __init__(
        self,
        counts_df: DataFrame,
        variables: Sequence[str],
        prior_weight: float = FUNNEL_PRIOR_WEIGHT,
        known_cardinalities: Mapping[str, int] | None = None,
    ) -> None:
        if len(variables) > 63:
            raise ValueError(
                "A set of columns is held in the bits of one integer, which allows 63 variables."
            )
        cardinalities = counts_df.selectExpr(
            *(
                f"greatest(count(DISTINCT {quote_identifier(name)}), 1)"
                for name in variables
            )
        ).first()
        self._counts = counts_df
        self._prior_weight = prior_weight
        self._widths = {
            **dict(zip(variables, cardinalities)),
            **(known_cardinalities or {}),
        }
        self._bits = {name: 1 << position for position, name in enumerate(variables)}
        self._sums: dict[int, float] = {}

    def prefetch(self, max_size: int) -> None:
        """Precompute all sets of up to ``max_size`` columns, unless there are more than ``PREFETCHED_SETS``."""
        sizes = range(max_size + 1)
        if sum(math.comb(len(self._bits), size) for size in sizes) <= PREFETCHED_SETS:
            self._compute(
                self._mask(columns)
                for size in sizes
                for columns in combinations(self._bits, size)
            )

    def of(self, families: Iterable[Family]) -> dict[Family, float]:
        """Return the score of each family, running at most one Spark job."""
        masks = {
            (node, parents): (self._mask({node, *parents}), self._mask(parents))
            for node, parents in families
        }
        self._compute(mask for pair in masks.values() for mask in pair)
        return {
            family: self._sums[family_mask] - self._sums[parent_mask]
            for family, (family_mask, parent_mask) in masks.items()
        }

    def _mask(self, columns: Iterable[str]) -> int:
        return sum(self._bits[name] for name in columns)

    def _compute(self, masks: Iterable[int]) -> None:
        uncached_masks = sorted(set(masks) - self._sums.keys())
        if not uncached_masks:
            return
        in_set_exprs = {name: f"_set & {bit}L != 0" for name, bit in self._bits.items()}
        num_cells = " * ".join(
            f"IF({in_set_exprs[name]}, {cardinality}D, 1D)"
            for name, cardinality in self._widths.items()
        )
        sums_df = (
            repartition_across_cores(self._counts)
            .selectExpr(
                "*",
                f"explode(array({', '.join(f'{mask}L' for mask in uncached_masks)})) AS _set",
            )
            .groupBy(
                "_set",
                *alias_expressions(
                    **{
                        name: f"IF({condition}, {quote_identifier(name)}, NULL)"
                        for name, condition in in_set_exprs.items()
                    }
                ),
            )
            .agg(
                *alias_expressions(
                    n="sum(n)", _prior=f"{double(self._prior_weight)} / ({num_cells})"
                )
            )
            .groupBy("_set")
            .agg(
                *alias_expressions(
                    total=f"sum({log_gamma('n + _prior')} - {log_gamma('_prior')})"
                )
            )
        )
        self._sums |= dict.fromkeys(uncached_masks, 0.0) | dict(sums_df.collect())


def select_parents(
    counts_df: DataFrame,
    candidates: Sequence[str],
    target: str = LABEL,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> list[tuple[str | None, float]]:
    """Greedily add parents of a binary target until the score stops improving, breaking ties by name.

    Returns the steps as ``(added parent, score)``, starting with ``(None, score without parents)``.
    """
    scorer = FamilyScores(counts_df, [*candidates, target], prior_weight, {target: 2})
    scorer.prefetch(len(candidates) + 1)
    parents: frozenset[str] = frozenset()
    steps: list[tuple[str | None, float]] = [
        (None, scorer.of([(target, parents)])[target, parents])
    ]
    while families := {
        name: (target, parents | {name}) for name in sorted(set(candidates) - parents)
    }:
        scores = scorer.of(families.values())
        rounded_scores = {
            name: round(scores[family], COMPARED_DECIMALS)
            for name, family in families.items()
        }
        best_parent = max(rounded_scores, key=rounded_scores.__getitem__)
        if rounded_scores[best_parent] <= round(steps[-1][1], COMPARED_DECIMALS):
            break
        parents |= {best_parent}
        steps.append((best_parent, scores[families[best_parent]]))
    return steps


def learn_graph(
    counts_df: DataFrame,
    variables: Sequence[str],
    max_parents: int = MAX_PARENTS,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> list[Edge]:
    """Run hill climbing from the empty graph until no single edge addition, removal or reversal improves the score."""
    scorer = FamilyScores(counts_df, variables, prior_weight)
    scorer.prefetch(max_parents + 1)
    graph: dict[str, frozenset[str]] = {name: frozenset() for name in variables}
    while moves := list(_candidate_moves(graph, max_parents)):
        scores = scorer.of(
            family for parent_sets in (graph, *moves) for family in parent_sets.items()
        )
        gains = [
            round(
                sum(
                    scores[node, new_parents] - scores[node, graph[node]]
                    for node, new_parents in move.items()
                ),
                COMPARED_DECIMALS,
            )
            for move in moves
        ]
        if max(gains) <= 0:
            break
        graph |= moves[gains.index(max(gains))]
    return _sorted_edges(graph)


def _candidate_moves(
    graph: Mapping[str, frozenset[str]], max_parents: int
) -> Iterator[dict[str, frozenset[str]]]:
    """Yield each valid single-edge change as a mapping from the affected nodes to their new parents."""
    for parent, child in permutations(graph, 2):
        if parent in graph[child]:
            removal = {child: graph[child] - {parent}}
            moves = [removal, {**removal, parent: graph[parent] | {child}}]
        else:
            moves = [{child: graph[child] | {parent}}]
        for move in moves:
            if max(map(len, move.values())) <= max_parents and not has_cycle(
                _sorted_edges({**graph, **move})
            ):
                yield move


def _sorted_edges(graph: Mapping[str, frozenset[str]]) -> list[Edge]:
    return sorted(
        (parent, child) for child, parents in graph.items() for parent in parents
    )
