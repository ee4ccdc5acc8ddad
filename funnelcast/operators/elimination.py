"""Variable elimination (Zhang and Poole, 1994) as joins and aggregations, batched over queries and networks.

Each stage enumerates the unobserved variables of a few conditional probability tables (CPTs), joins those CPTs, and
sums out every variable that no later CPT needs. Cost therefore depends on the largest intermediate factor, not on
the length of a chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import product

from funnelcast.functions.sql import quote_identifiers, alias_expressions, text
from funnelcast.operators.layout import combination_count_expr
from funnelcast.operators.network import Network, with_probabilities
from funnelcast.plans.colocation import local_join
from funnelcast.plans.expansion import repartition_across_cores
from funnelcast.plans.joins import shuffle_join
from funnelcast.plans.storage import materialize_parquet, materialize

# Merge steps into one stage while their scope has at most this many assignments, which is cheaper than another job.
STAGE_ASSIGNMENTS = 1024

# A CPT's unobserved parents cannot be summed out independently. Fail fast above this many combinations, since the
# job would never finish.
MAX_COMPLETIONS = 10**11


class Stage(NamedTuple):
    """An elimination stage: ``nodes`` whose CPTs are joined, variables in ``scope``, and those later CPTs ``need``."""

    nodes: set[int]
    scope: set[int]
    need: set[int]


def plan_elimination_stages(
    widths: Sequence[int], parents: Sequence[Iterable[int]]
) -> list[Stage]:
    """Plan stages by greedily eliminating the variable with the smallest intermediate factor."""
    families = {
        node: {node, *node_parents} for node, node_parents in enumerate(parents)
    }
    stages: list[Stage] = []
    frontier: set[int] = set()

    def factor_size(scope: set[int]) -> int:
        return math.prod(widths[position] for position in scope)

    def get_scope(variable: int) -> set[int]:
        return frontier.union(
            *(family for family in families.values() if variable in family)
        )

    while families:
        variable = min(
            sorted(set().union(*families.values())),
            key=lambda candidate: factor_size(get_scope(candidate)),
        )
        nodes, scope = {
            node for node, family in families.items() if variable in family
        }, get_scope(variable)
        families = {
            node: family for node, family in families.items() if node not in nodes
        }
        remaining_vars = set().union(*families.values())
        frontier = scope & remaining_vars
        if stages and factor_size(stages[-1].scope | scope) <= max(
            STAGE_ASSIGNMENTS, factor_size(stages[-1].scope), factor_size(scope)
        ):
            previous_stage = stages.pop()
            nodes, scope = nodes | previous_stage.nodes, scope | previous_stage.scope
        stages.append(Stage(nodes, scope, remaining_vars))
    return stages


def sum_out(network: Network, queries: DataFrame) -> DataFrame:
    """Compute each query's joint ``_weight`` for every state of the target and the ``_asked`` variable.

    Each query provides ``_widths``, ``_assignment`` (the evidence), ``_needs`` (positions to enumerate if
    unobserved) and ``_forced`` (positions whose own CPTs are excluded).

    With many small networks, queries are partitioned by network first, so their completions are never shuffled.
    """
    layout = network.layout
    passthrough_cols = quote_identifiers(queries.drop("_assignment").columns)
    weighted = queries.selectExpr("*", "1D AS _weight")
    join = local_join if network.is_many_small else shuffle_join
    for stage_idx, stage in enumerate(
        plan_elimination_stages(layout.widths, layout.parents)
    ):
        if stage_idx:
            weighted = materialize(weighted).frame
        scope = _positions_array(stage.scope)
        unobserved = (
            f"filter(array_intersect(_needs, {scope}), i -> _assignment[i] IS NULL)"
        )
        error_message = text(
            f"A session lacks so much that it has over {MAX_COMPLETIONS} completions; use fewer parents."
        )
        guarded_expr = f"IF({combination_count_expr(unobserved)} > {MAX_COMPLETIONS}, raise_error({error_message}), {unobserved})"
        stage_network, weighted = (
            network.dealt_with(weighted, combination_count_expr(unobserved))
            if network.is_many_small
            else (network, weighted)
        )
        completions = layout.fill_in(
            weighted, guarded_expr, stage_network.is_dealt
        ).selectExpr("*", f"{_mask_assignment(scope)} AS _in_scope")

        # Many queries share an assignment, so deduplicate to compute each factor product once.
        distinct_assignments = completions.selectExpr(
            *stage_network.local_keys, "_forced", "_in_scope AS _assignment"
        ).distinct()
        factors = with_factor_products(
            stage_network,
            distinct_assignments,
            f"array_except({_positions_array(stage.nodes)}, _forced)",
        )
        factors = factors.withColumnRenamed("_assignment", "_in_scope")
        retained_positions = f"array_append({_positions_array({*stage.need, len(layout.features)})}, _asked)"
        weighted = (
            join(completions, factors, [*layout.by, "_forced", "_in_scope"], "left")
            .selectExpr(
                *passthrough_cols,
                f"{_mask_assignment(retained_positions)} AS _assignment",
                "_weight * coalesce(_product, 1D) AS _weight",
            )
            .groupBy(*passthrough_cols, "_assignment")
            .agg(*alias_expressions(_weight="sum(_weight)"))
        )
    return weighted


def with_factor_products(
    network: Network, assignments: DataFrame, nodes: str | None = None
) -> DataFrame:
    """Add the ``_product`` of the entries matching ``_assignment`` in the CPTs of ``nodes``. Rows must be distinct."""
    layout = network.layout
    partitioned = (
        repartition_across_cores(assignments, *assignments.columns)
        if layout.is_large and not network.is_dealt
        else assignments
    )
    if not network.cells.small and not network.is_dealt:
        # Lookups in large tables sketch their join keys first, and each sketch would recompute all upstream shuffles.
        partitioned = materialize_parquet(partitioned).frame

    def get_matching_cells(positions: set[int]) -> DataFrame:
        positions_expr = _positions_array(positions)
        return layout.cells_hit(
            partitioned,
            f"array_intersect({nodes}, {positions_expr})" if nodes else positions_expr,
        )

    factors = reduce(
        DataFrame.union,
        (
            with_probabilities(subnetwork, get_matching_cells(node_ids))
            for node_ids, subnetwork in network.by_size
        ),
    )
    return factors.groupBy(*quote_identifiers(assignments.columns)).agg(
        product("prob").alias("_product")
    )


def _positions_array(positions: Iterable[int]) -> str:
    return f"array({', '.join(map(str, sorted(positions)))})"


def _mask_assignment(positions: str) -> str:
    """Build a SQL expression that nulls out every ``_assignment`` entry except those at ``positions``."""
    return f"transform(_assignment, (number, i) -> IF(array_contains({positions}, i), number, NULL))"
