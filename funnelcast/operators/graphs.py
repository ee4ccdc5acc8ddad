"""Directed graphs over column names: funnel construction, edge list validation and feature-target relationships."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from graphlib import CycleError, TopologicalSorter
from itertools import pairwise

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    quote_identifiers,
    alias_expressions,
    quote_identifier,
    text,
    string_array_literal,
)
from funnelcast.plans.expansion import expand_by_column_set, repartition_across_cores
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import FUNNEL_STEPS, LABEL, SIGNALS

Edge = tuple[str, str]


def funnel_edges(features: Sequence[str] = SIGNALS, target: str = LABEL) -> list[Edge]:
    """Return edges between consecutive funnel steps that are both features, and from every feature to the target."""
    step_edges = [edge for edge in pairwise(FUNNEL_STEPS) if set(edge) <= set(features)]
    return step_edges + [(name, target) for name in features]


def get_nodes(edges: Iterable[Edge]) -> set[str]:
    """Return the names of all nodes in the edge list."""
    return {name for edge in edges for name in edge}


def has_cycle(edges: Iterable[Edge]) -> bool:
    """Return whether the directed graph contains a cycle, including self-loops."""
    sorter: TopologicalSorter[str] = TopologicalSorter()
    for parent, child in edges:
        sorter.add(child, parent)
    try:
        sorter.prepare()
    except CycleError:
        return True
    return False


def validate_graphs(
    edges_df: DataFrame, features: Sequence[str] = SIGNALS, target: str = LABEL
) -> Materialized:
    """Validate a table of ``(graph_id, parent_node, child_node)`` edges and return one row per graph.

    Each row has the graph's ``nodes``, its distinct ``edges`` as ``[parent, child]``, its unused features
    (``left_out``), and its validation error (``problem``), if any. Only edges between known nodes are collected,
    so row size is bounded by the number of features regardless of user input.
    """
    allowed_nodes = string_array_literal([*features, target])
    has_known_nodes = f"coalesce(array_contains({allowed_nodes}, parent_node) AND array_contains({allowed_nodes}, child_node), false)"
    children_expr = "transform(filter(edges, edge -> edge[0] = node), edge -> edge[1])"
    error_expr = f"""CASE
        WHEN NOT all_known THEN 'an edge has a missing or unknown name'
        WHEN NOT array_contains(nodes, {text(target)}) THEN {text(f'no edge names {target}')}
        WHEN exists(edges, edge -> edge[0] = edge[1]) THEN 'a node is its own parent'
        WHEN exists(nodes, node -> array_contains({_reachable_nodes(children_expr, 'edges')}, node)) THEN 'the edges form a cycle'
    END"""
    agg_exprs = alias_expressions(
        all_known=f"bool_and({has_known_nodes})",
        edges=f"sort_array(collect_set(array(parent_node, child_node)) FILTER (WHERE {has_known_nodes}))",
    )
    return materialize(
        edges_df.groupBy("graph_id")
        .agg(*agg_exprs)
        .selectExpr("*", "sort_array(array_distinct(flatten(edges))) AS nodes")
        .selectExpr(
            "graph_id",
            "nodes",
            "edges",
            f"array_except({string_array_literal(features)}, nodes) AS left_out",
            f"{error_expr} AS problem",
        )
    )


def select_valid_graphs(graphs: Materialized, *columns: str) -> Materialized:
    """Select ``graph_id`` and the given columns from the graphs that passed validation."""
    return graphs.bounding(
        graphs.frame.where("problem IS NULL").select("graph_id", *columns)
    )


def counts_per_graph(
    counts_df: DataFrame, graphs: Materialized, features: Sequence[str] = SIGNALS
) -> Materialized:
    """Re-aggregate pattern counts for each valid ``graph_id``, setting the graph's unused features to null."""
    node_sets = select_valid_graphs(graphs, "nodes")
    group_columns = [name for name in counts_df.columns if name != "n"]
    masked_features = {
        name: f"IF(array_contains(nodes, {text(name)}), {quote_identifier(name)}, NULL)"
        for name in features
    }
    aggregated_df = (
        expand_by_column_set(counts_df, node_sets.frame, "nodes")
        .groupBy(
            "nodes",
            *alias_expressions(
                **{
                    name: masked_features.get(name, quote_identifier(name))
                    for name in group_columns
                }
            ),
        )
        .agg(*alias_expressions(n="sum(n)"))
    )
    graph_counts_df = lookup_join(
        repartition_across_cores(aggregated_df), node_sets, ["nodes"], "inner"
    )
    return materialize(
        graph_counts_df.select("graph_id", *quote_identifiers(counts_df.columns))
    )


def relations_to_target(
    graphs: Materialized, features: Sequence[str] = SIGNALS, target: str = LABEL
) -> DataFrame:
    """Return one row per valid graph and feature, with the feature's closest ``relation`` to the target."""
    target_literal = text(target)
    undirected_edges = "concat(edges, transform(edges, edge -> reverse(edge)))"
    relation_expr = f"""CASE
        WHEN array_contains(edges, array(feature, {target_literal})) THEN 'parent'
        WHEN array_contains(edges, array({target_literal}, feature)) THEN 'child'
        WHEN exists(edges, edge -> edge[0] = feature AND array_contains(edges, array({target_literal}, edge[1])))
            THEN 'co_parent'
        WHEN array_contains(connected, feature) THEN 'indirect'
        WHEN array_contains(nodes, feature) THEN 'disconnected'
        ELSE 'left_out'
    END"""
    return (
        select_valid_graphs(graphs, "nodes", "edges")
        .frame.selectExpr(
            "*",
            f"{_reachable_nodes(f'array({target_literal})', undirected_edges)} AS connected",
        )
        .selectExpr("*", f"explode({string_array_literal(features)}) AS feature")
        .selectExpr("graph_id", "feature", f"{relation_expr} AS relation")
    )


def _reachable_nodes(start_nodes: str, edges: str) -> str:
    """Build a SQL expression for the array ``start_nodes`` plus all nodes reachable from it via ``edges``.

    One iteration per element of ``nodes`` is enough, since the node count bounds the path length.
    """
    successors_expr = f"transform(filter({edges}, link -> array_contains(seen, link[0])), link -> link[1])"
    return f"aggregate(nodes, {start_nodes}, (seen, step) -> array_union(seen, {successors_expr}))"
