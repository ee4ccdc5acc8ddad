"""Fit discrete Bayesian networks by aggregation and store their conditional probability tables (CPTs) as DataFrames.

Sessions are scanned once to count their distinct patterns. All later steps use those counts, for a single network
or for many at once, identified by key columns such as a file or graph ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame

from funnelcast.functions.probability import bdeu
from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    alias_expressions,
    quote_identifier,
    string_array,
    text,
    string_array_literal,
)
from funnelcast.functions.states import combination_label
from funnelcast.operators.graphs import (
    Edge,
    funnel_edges,
    has_cycle,
    get_nodes,
    select_valid_graphs,
)
from funnelcast.operators.layout import (
    NetworkLayout,
    combination_count_expr,
    build_network_states,
    network_cardinalities,
)
from funnelcast.operators.sessions import filter_labelled
from funnelcast.plans.colocation import PARTITION_COLUMN, copartition, local_join
from funnelcast.plans.joins import lookup_join, salted_join
from funnelcast.plans.storage import (
    Materialized,
    materialize_parquet,
    materialize,
    row_size_expr,
    small_table_bytes,
)
from funnelcast.schema import (
    CUSTOM_GRAPH_PRIOR_WEIGHT,
    FUNNEL_PRIOR_WEIGHT,
    LABEL,
    SIGNALS,
)

COMBINATION_KEYS = ("node_no", "parent_numbers")

# Maximum number of states for packing all counts of a parent combination into one row.
STATES_PER_ROW = 256

# Maximum number of state assignments for colocating all CPTs of a network in one task.
ASSIGNMENTS_PER_TASK = 50_000


@dataclass(frozen=True)
class Network:
    """Fitted networks. ``cells`` has the layout's keys, the ``COMBINATION_KEYS``, ``state_no`` and a count ``n``.

    Storage is sparse: only cells seen in training, plus a total with a null ``state_no`` per seen parent combination.
    A co-partitioned network (``is_dealt``) is only valid for rows returned by ``dealt_with`` or derived from them.
    """

    layout: NetworkLayout
    prior_weight: float
    cells: Materialized
    is_dealt: bool = False

    @property
    def is_many_small(self) -> bool:
        """Whether the networks are large in total but each fits in one task, allowing partitioning by network."""
        layout = self.layout
        fits_in_task = (
            layout.most_assignments <= ASSIGNMENTS_PER_TASK
            and max(layout.widths) <= STATES_PER_ROW
        )
        return bool(layout.by) and layout.is_large and fits_in_task

    @property
    def local_keys(self) -> list[str]:
        """The network keys, plus the partition column when co-partitioned so that grouping avoids a shuffle."""
        return (
            [PARTITION_COLUMN, *self.layout.keys] if self.is_dealt else self.layout.keys
        )

    def dealt_with(self, df: DataFrame, fan_out: str) -> tuple[Network, DataFrame]:
        """Co-partition the networks with ``df``, where each row will later expand to ``fan_out`` rows."""
        partitioned, cells = copartition(df, self.cells, self.layout.by, fan_out)
        return replace(self, cells=cells, is_dealt=True), partitioned

    @cached_property
    def by_size(self) -> list[tuple[set[int], Network]]:
        """Node positions split by CPT size into one or two sets, each paired with the network filtered to those nodes.

        Most cells belong to a few nodes with many parents. Separating those lets the remaining CPTs be broadcast.
        """
        nodes = set(range(len(self.layout.variables)))
        cells = self.cells.frame
        if self.cells.small or self.is_dealt:
            return [(nodes, self)]
        size_rows = (
            cells.groupBy("node_no")
            .agg(*alias_expressions(bytes=f"sum({row_size_expr(cells.schema)})"))
            .collect()
        )
        sizes = sorted((row.bytes, row.node_no) for row in size_rows)
        cumulative_sizes = accumulate(size for size, _ in sizes)
        broadcast_limit = small_table_bytes(cells.sparkSession)
        small_nodes = {
            node
            for (_, node), total in zip(sizes, cumulative_sizes)
            if total <= broadcast_limit
        }
        if not small_nodes or small_nodes == nodes:
            return [(nodes, self)]
        is_small = f"node_no IN ({', '.join(map(str, sorted(small_nodes)))})"
        return [
            (
                small_nodes,
                replace(self, cells=replace(self.cells.where(is_small), small=True)),
            ),
            (
                nodes - small_nodes,
                replace(self, cells=self.cells.where(f"NOT {is_small}")),
            ),
        ]


def count_patterns(
    sessions: DataFrame, columns: Sequence[str] = (*SIGNALS, LABEL)
) -> Materialized:
    """Count rows as ``n`` for each distinct combination of values in ``columns``, including nulls."""
    missing = [name for name in columns if name not in sessions.columns]
    if missing:
        raise ValueError(f"The sessions have no column named {', '.join(missing)}.")
    return materialize(
        sessions.groupBy(*quote_identifiers(columns)).agg(
            *alias_expressions(n="count(*)")
        )
    )


def fit_network(
    counts: Materialized,
    edges: Sequence[Edge],
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
    *,
    target: str = LABEL,
    by: Sequence[str] = (),
    drop_unobserved: bool = False,
) -> Network:
    """Fit one graph to the pattern counts labelled 0 or 1, separately for each ``by`` group.

    Each node's CPT is a BDeu estimate from the rows where the node and its parents were observed. A feature that
    is always null in a group has no states there, so any later value is treated as unknown. With ``drop_unobserved``,
    the feature is instead dropped from that group's network and its values are ignored.
    """
    if has_cycle(edges):
        raise ValueError("The edges of a network must not form a cycle.")
    unknown = get_nodes(edges) - set(counts.frame.columns)
    if unknown:
        raise ValueError(
            f"The edges name unknown columns: {', '.join(sorted(unknown))}."
        )
    features = [
        name
        for name in counts.frame.columns
        if name in get_nodes(edges) and name != target
    ]
    training = counts.view(filter_labelled(counts.frame, target))
    edges_expr = f"CAST(array({', '.join(string_array_literal(edge) for edge in edges)}) AS ARRAY<ARRAY<STRING>>) AS edges"
    states = build_network_states(training, features, by)
    networks = network_cardinalities(states, features, by).selectExpr("*", edges_expr)
    layout = NetworkLayout.from_edges(
        networks, states, features, target, by, drop_unobserved
    )
    return estimate_cpts(layout, encode_counts(layout, training.frame), prior_weight)


def fit_funnel(
    counts: Materialized,
    features: Sequence[str] = SIGNALS,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
    *,
    by: Sequence[str] = (),
    drop_unobserved: bool = False,
) -> Network:
    """Fit the funnel graph over the given features."""
    return fit_network(
        counts,
        funnel_edges(features),
        prior_weight,
        by=by,
        drop_unobserved=drop_unobserved,
    )


def fit_graphs(
    counts: Materialized,
    graphs: Materialized,
    features: Sequence[str] = SIGNALS,
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
) -> Network:
    """Fit each valid graph from ``validate_graphs`` to its labelled ``counts_per_graph`` rows in one query plan."""
    by = ["graph_id"]
    states = build_network_states(counts, features, by)
    networks = lookup_join(
        network_cardinalities(states, features, by),
        select_valid_graphs(graphs, "edges"),
        by,
    )
    layout = NetworkLayout.from_edges(networks, states, features, LABEL, by)
    return estimate_cpts(layout, encode_counts(layout, counts.frame), prior_weight)


def encode_counts(layout: NetworkLayout, counts: DataFrame) -> DataFrame:
    """Encode labelled pattern counts as network keys, a distinct ``_assignment`` of all variables and a count ``n``."""
    patterns = counts.groupBy(*layout.keys, *quote_identifiers(layout.variables)).agg(
        *alias_expressions(n="sum(n)")
    )
    return layout.encode(patterns, layout.variables).select(
        *layout.keys, "_assignment", "n"
    )


def estimate_cpts(
    layout: NetworkLayout, assignments: DataFrame, prior_weight: float
) -> Network:
    """Estimate CPTs from rows with an ``_assignment`` and an integer or fractional count ``n``."""
    if prior_weight <= 0:
        raise ValueError(f"The prior weight must be positive, not {prior_weight}.")
    cells = (
        layout.cells_hit(assignments)
        .where("forall(parent_numbers, number -> number IS NOT NULL)")
        .selectExpr(
            *layout.keys,
            *COMBINATION_KEYS,
            "n",
            "explode(array(state_no, NULL)) AS state_no",
        )
        .groupBy(*layout.keys, *COMBINATION_KEYS, "state_no")
        .agg(*alias_expressions(n="sum(n)"))
    )
    return Network(layout, prior_weight, materialize(cells))


def with_probabilities(network: Network, cells: DataFrame) -> DataFrame:
    """Add the training count ``n`` and the BDeu estimate ``prob`` to rows with the ``cells_hit`` schema."""
    prob_expr = bdeu(
        "coalesce(n, 0)",
        "_total",
        "_combinations",
        double(network.prior_weight),
        "_width",
    )
    cell_counts = _with_counts(network, cells)
    return cell_counts.selectExpr(
        *quote_identifiers(cells.columns), "coalesce(n, 0) AS n", f"{prob_expr} AS prob"
    )


def _with_counts(network: Network, cells: DataFrame) -> DataFrame:
    """Add each cell's count ``n`` and its parent combination's ``_total``; each is null if unseen in training."""
    training_counts = network.cells
    combination_keys = [*network.layout.by, *COMBINATION_KEYS]
    if not training_counts.small and max(network.layout.widths) <= STATES_PER_ROW:
        # Pack the state counts and their total into one row so the cells are shuffled only once.
        count_map_expr = "map_from_entries(collect_list(struct(state_no, n)) FILTER (WHERE state_no IS NOT NULL))"
        aggs = alias_expressions(
            _total="max(n) FILTER (WHERE state_no IS NULL)", _counts=count_map_expr
        )
        join = local_join if network.is_dealt else salted_join
        combinations = training_counts.frame.groupBy(
            *network.local_keys, *COMBINATION_KEYS
        ).agg(*aggs)
        joined = join(cells, combinations, combination_keys, "left")
        return joined.selectExpr("*", "try_element_at(_counts, state_no) AS n")
    join_keys = [*combination_keys, "state_no"]
    # Both lookups reuse one broadcast of a small table. A literal null would become a filter and force a second one.
    totals = (
        training_counts
        if training_counts.small
        else training_counts.where("state_no IS NULL")
    )
    null_state_cells = cells.selectExpr(
        "* EXCEPT (state_no)",
        "state_no AS _own",
        "nullif(state_no, state_no) AS state_no",
    )
    with_totals = (
        lookup_join(null_state_cells, totals, join_keys)
        .drop("state_no")
        .withColumnsRenamed({"n": "_total", "_own": "state_no"})
    )
    return lookup_join(with_totals, training_counts, join_keys, same_keys=cells)


def build_dense_cpts(network: Network, *nodes: str) -> DataFrame:
    """Build full CPTs for ``nodes`` (all by default), including combinations unseen in training.

    ``combination_no`` is 0-based, with ``parents`` in alphabetical order, their states in code point order and
    the last parent varying fastest; ``state_no`` indexes the node's own states.
    """
    layout = network.layout
    node_positions = [layout.position(node) for node in nodes or layout.variables]
    tables = (
        layout.table.frame.selectExpr(
            *layout.keys, "_widths", "posexplode(_parents) AS (node_no, positions)"
        )
        .where(
            f"_widths[node_no] > 0 AND node_no IN ({', '.join(map(str, node_positions))})"
        )
        .selectExpr(
            "*", "array_repeat(CAST(NULL AS INT), size(_widths)) AS _assignment"
        )
    )
    if network.is_many_small and not network.cells.small:
        network, tables = network.dealt_with(
            tables, f"{combination_count_expr('positions')} * _widths[node_no]"
        )
    combinations = layout.fill_in(tables, "positions", network.is_dealt).selectExpr(
        *network.local_keys,
        "node_no",
        "positions",
        "_number AS combination_no",
        "transform(positions, i -> _assignment[i]) AS parent_numbers",
        "_widths[node_no] AS _width",
        f"{combination_count_expr('positions')} AS _combinations",
    )
    decoded = _with_parent_states(
        layout,
        combinations,
        max(len(layout.parents[position]) for position in node_positions),
    )
    node_names = string_array_literal(layout.variables)
    return with_probabilities(
        network, lookup_join(decoded, layout.states, [*layout.by, "node_no"], "inner")
    ).selectExpr(
        *layout.keys,
        f"{node_names}[node_no] AS node",
        f"transform(positions, i -> {node_names}[i]) AS parents",
        "combination_no",
        "parent_states",
        "state_no",
        "state",
        "n",
        "prob",
    )


def _with_parent_states(
    layout: NetworkLayout, combinations: DataFrame, max_parents: int
) -> DataFrame:
    """Decode ``parent_numbers`` into ``parent_states`` with one lookup per parent, avoiding an explode and regroup."""
    result = combinations
    state_cols = [f"_state{index}" for index in range(max_parents)]
    for index, name in enumerate(state_cols):
        parent_key_exprs = (
            f"get(positions, {index}) AS node_no",
            f"get(parent_numbers, {index}) AS state_no",
        )
        keyed = result.selectExpr(
            "* EXCEPT (node_no)", "node_no AS _child", *parent_key_exprs
        )
        decoded = layout.decode(
            keyed, same_keys=combinations.selectExpr(*layout.keys, *parent_key_exprs)
        )
        result = decoded.drop("node_no", "state_no").withColumnsRenamed(
            {"_child": "node_no", "state": name}
        )
    parent_states_expr = f"array_compact({string_array(state_cols)}) AS parent_states"
    result = result.selectExpr(
        *quote_identifiers(combinations.columns), parent_states_expr
    )
    # Joins to a large state table shuffle. Materialize so later hot-key detection does not repeat them.
    return result if layout.states.small else materialize_parquet(result).frame


def format_cpts(network: Network) -> DataFrame:
    """Return all CPT cells in a flat schema, labelling each combination as ``parent=state|parent=state``."""
    label = combination_label("parents", "parent_states")
    return build_dense_cpts(network).selectExpr(
        *network.layout.keys, "node", f"{label} AS parent_states", "state", "n", "prob"
    )


def get_parents(layout: NetworkLayout, node: str) -> list[str]:
    """Return the variables that are parents of ``node`` in any of the networks."""
    return [
        layout.variables[position]
        for position in sorted(layout.parents[layout.position(node)])
    ]


def to_long_format(
    cells: DataFrame, node: str, parents: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert one node's CPT to long format: the ``keep`` columns, ``<node>_state``, one per parent and ``prob``."""
    parent_state_exprs = (
        f"get(parent_states, int(array_position(parents, {text(name)})) - 1) AS {quote_identifier(name)}"
        for name in parents
    )
    return cells.selectExpr(
        *quote_identifiers(keep),
        f"state AS {quote_identifier(f'{node}_state')}",
        *parent_state_exprs,
        "prob",
    )
