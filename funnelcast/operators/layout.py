"""Bayesian network structure stored as tables, so that one query plan can process any number of different graphs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from funnelcast.functions.sql import (
    quote_identifiers,
    join_identifiers,
    alias_expressions,
    string_array,
    string_array_literal,
)
from funnelcast.functions.states import to_state_string
from funnelcast.plans.expansion import MAX_FAN_OUT, replicate_rows
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize

TARGET_STATES = ("0", "1")

# Sentinel index for a value that is not among its variable's known states.
UNKNOWN_STATE = -1


@dataclass(frozen=True)
class NetworkLayout:
    """The variables, states and parents of one network per ``by`` group.

    ``states`` has one ``(node_no, state, state_no)`` row per state, indexed from 0 in sorted order, so a variable's
    cardinality is unbounded. ``table`` has one row per network, with four arrays in the same order as
    ``variables``. For the graph ``device -> used_search -> intent`` they are::

        _widths     [2, 2, 2]             cardinalities (number of states)
        _parents    [[], [0], [1]]        parent indices, sorted by parent name
        _ancestors  [[], [0], [1, 0]]
        _heeded     [true, true, true]    whether the variable's value is used as evidence

    A feature with no states has no conditional probability table (CPT) and is never a parent.
    """

    features: tuple[str, ...]
    target: str
    by: tuple[str, ...]
    table: Materialized
    states: Materialized

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        states: Materialized,
        features: Sequence[str],
        target: str,
        by: Sequence[str],
    ) -> NetworkLayout:
        """Create a layout by materializing ``rows`` as its ``table``, along with summary statistics."""
        node_indices = range(len(features) + 1)
        assignment_count_expr = (
            "aggregate(_widths, 1D, (ways, width) -> ways * greatest(width, 1))"
        )
        table = materialize(
            rows,
            assignments=f"coalesce(sum({assignment_count_expr}), 0)",
            most_assignments=f"coalesce(max({assignment_count_expr}), 0)",
            widths=f"array({', '.join(f'greatest(max(_widths[{i}]), 1)' for i in node_indices)})",
            parents=f"array({', '.join(f'array_distinct(flatten(collect_set(_parents[{i}])))' for i in node_indices)})",
            sole_row=(
                "max(string(NULL))"
                if by
                else f"max(to_json(struct({join_identifiers(rows.columns)})))"
            ),
        )
        return cls(tuple(features), target, tuple(by), table, states)

    @classmethod
    def from_edges(
        cls,
        networks_df: DataFrame,
        states: Materialized,
        features: Sequence[str],
        target: str,
        by: Sequence[str],
        drop_unobserved: bool = False,
    ) -> NetworkLayout:
        """Create a layout from ``network_cardinalities`` rows with an added ``edges`` array of ``[parent, child]``."""
        variables = [*features, target]
        node_names = string_array_literal(variables)
        sorted_indices = f"array({', '.join(str(variables.index(name)) for name in sorted(variables))})"
        is_parent = (
            f"_widths[i] > 0 AND array_contains(edges, array({node_names}[i], node))"
        )
        is_evidence = "array_contains(flatten(edges), node)" + (
            " AND _widths[i] > 0" if drop_unobserved else ""
        )
        ancestors_expr = f"""aggregate({sorted_indices}, _parents, (known, via) ->
            transform(known, above -> IF(array_contains(above, via), array_union(above, known[via]), above))
        )"""
        rows = networks_df.selectExpr(
            *quote_identifiers(by),
            "_widths",
            f"transform({node_names}, node -> filter({sorted_indices}, i -> {is_parent})) AS _parents",
            f"transform({node_names}, (node, i) -> {is_evidence}) AS _heeded",
        )
        return cls.of(
            rows.selectExpr("*", f"{ancestors_expr} AS _ancestors"),
            states,
            features,
            target,
            by,
        )

    @property
    def variables(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    @property
    def keys(self) -> list[str]:
        return quote_identifiers(self.by)

    @property
    def widths(self) -> list[int]:
        """The maximum cardinality of each variable across all networks, with a minimum of 1."""
        return self.table.measures["widths"]

    @property
    def parents(self) -> list[list[int]]:
        """The union of each variable's parent indices across all networks."""
        return self.table.measures["parents"]

    @property
    def is_large(self) -> bool:
        """Whether the total number of state assignments requires distributing the work across tasks."""
        return self.table.measures["assignments"] > MAX_FAN_OUT

    @property
    def most_assignments(self) -> float:
        """The maximum number of joint state assignments in any one network."""
        return self.table.measures["most_assignments"]

    def position(self, node: str) -> int:
        """Return the index (``node_no``) of a variable."""
        if node not in self.variables:
            raise ValueError(f"The network has no node named '{node}'.")
        return self.variables.index(node)

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add the given layout columns from each row's network; they are null if no network matches.

        A single network's layout holds only a few numbers per variable, so it is inlined as a literal to avoid a join.
        """
        if self.by:
            return lookup_join(
                rows,
                self.table.view(self.table.frame.select(*self.keys, *columns)),
                self.by,
            )
        layout_struct = from_json(
            lit(self.table.measures["sole_row"]).cast("string"), self.table.frame.schema
        )
        return rows.withColumns({name: layout_struct[name] for name in columns})

    def encode(
        self, patterns_df: DataFrame, observed_variables: Collection[str]
    ) -> DataFrame:
        """Add ``_assignment``, an array with each variable's state index, or null if not in ``observed_variables``.

        The input rows must be distinct.
        """
        values_expr = string_array(
            (
                to_state_string(patterns_df.schema[name])
                if name in observed_variables
                else "NULL"
            )
            for name in self.variables
        )
        exploded_df = patterns_df.selectExpr(
            "*", f"posexplode({values_expr}) AS (_node_no, _state)"
        )
        states_df = self.states.frame.withColumnsRenamed(
            {name: f"_{name}" for name in ("node_no", "state", "state_no")}
        )
        entry_expr = f"struct(_node_no, IF(_state IS NULL, NULL, coalesce(_state_no, {UNKNOWN_STATE})) AS number)"
        # Grouping by the input columns reuses the shuffle from the upstream deduplication.
        return (
            lookup_join(
                exploded_df,
                self.states.view(states_df),
                [*self.by, "_node_no", "_state"],
            )
            .groupBy(*quote_identifiers(patterns_df.columns))
            .agg(
                *alias_expressions(
                    _assignment=f"sort_array(collect_list({entry_expr})).number"
                )
            )
        )

    def decode(self, rows: DataFrame, same_keys: DataFrame | None = None) -> DataFrame:
        """Look up each row's ``state`` by ``node_no`` and ``state_no``; ``same_keys`` is passed to ``lookup_join``."""
        return lookup_join(
            rows, self.states, [*self.by, "node_no", "state_no"], same_keys=same_keys
        )

    def fill_in(
        self, rows: DataFrame, indices_expr: str, is_repartitioned: bool = False
    ) -> DataFrame:
        """Expand each row into all state combinations of the variables selected by the SQL array ``indices_expr``.

        Rows must have ``_widths`` and ``_assignment``; the latter is updated with each combination. Combinations are
        decoded from a zero-based mixed-radix ``_number``, with the last variable varying fastest, so they can be
        distributed evenly across partitions. If ``is_repartitioned`` is true, rows expand in their current partitions.
        """
        trailing_indices = (
            "slice(_open, int(array_position(_open, i)) + 1, size(_open))"
        )
        strides_expr = f"transform(_widths, (unused, i) -> IF(array_contains(_open, i), {combination_count_expr(trailing_indices, '1L')}, NULL))"
        with_indices_df = rows.selectExpr("*", f"{indices_expr} AS _open")
        with_strides_df = with_indices_df.selectExpr(
            "*",
            f"{strides_expr} AS _strides",
            f"{combination_count_expr('_open', '1L')} AS _count",
        )
        state_indices = ", ".join(
            f"coalesce(int((_number div _strides[{i}]) % greatest(_widths[{i}], 1)), _assignment[{i}])"
            for i in range(len(self.variables))
        )
        return replicate_rows(
            with_strides_df,
            "_count",
            "_number",
            few=is_repartitioned or not self.is_large,
        ).selectExpr(
            "* EXCEPT (_open, _strides, _count, _assignment)",
            f"array({state_indices}) AS _assignment",
        )

    def cells_hit(self, rows: DataFrame, nodes: str | None = None) -> DataFrame:
        """Explode each row into the CPT cell matching its ``_assignment`` for each of ``nodes`` (all by default).

        Adds ``node_no``, ``parent_numbers``, ``state_no``, the node's cardinality (``_width``) and its number of
        parent combinations (``_combinations``). Nodes whose own state is null produce no rows.
        """
        cells_expr = f"""transform({nodes or f"sequence(0, {len(self.features)})"}, i -> struct(
            i AS node_no,
            transform(_parents[i], parent -> _assignment[parent]) AS parent_numbers,
            _assignment[i] AS state_no,
            _widths[i] AS _width,
            {combination_count_expr("_parents[i]")} AS _combinations
        ))"""
        with_layout_df = self.attach(rows, "_parents", "_widths")
        return with_layout_df.selectExpr(
            *quote_identifiers(rows.columns), f"inline({cells_expr})"
        ).where("state_no IS NOT NULL")


def combination_count_expr(indices_expr: str, initial_value: str = "1D") -> str:
    """Build a SQL expression counting the state combinations of the variables at ``indices_expr``.

    ``initial_value`` is a SQL literal for 1 that determines the result type.
    """
    return f"aggregate({indices_expr}, {initial_value}, (ways, position) -> ways * _widths[position])"


def build_network_states(
    training_data: Materialized, features: Sequence[str], by: Sequence[str]
) -> Materialized:
    """Build ``NetworkLayout.states`` from each feature's distinct training values, per ``by`` group.

    The target is added as the last node, with its two fixed states.
    """
    train_df = training_data.frame
    keys = quote_identifiers(by)
    values_expr = string_array(
        to_state_string(train_df.schema[name]) for name in features
    )
    feature_states_df = (
        train_df.selectExpr(*keys, f"posexplode({values_expr}) AS (node_no, state)")
        .where("state IS NOT NULL")
        .distinct()
    )
    numbered_df = with_running_totals(
        training_data.bounding(feature_states_df),
        [*by, "node_no"],
        ["state"],
        place="1",
    )
    target_states_df = (
        train_df.groupBy(*keys)
        .count()
        .selectExpr(
            *keys,
            f"{len(features)} AS node_no",
            f"posexplode({string_array_literal(TARGET_STATES)}) AS (state_no, state)",
        )
    )
    return materialize(
        numbered_df.selectExpr(
            "* EXCEPT (place)", "int(place - 1) AS state_no"
        ).unionByName(target_states_df)
    )


def network_cardinalities(
    states: Materialized, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per network, with each variable's cardinality in the ``_widths`` array."""
    cardinalities = ", ".join(
        f"int(count_if(node_no = {node_index}))"
        for node_index in range(len(features) + 1)
    )
    return states.frame.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(_widths=f"array({cardinalities})")
    )
