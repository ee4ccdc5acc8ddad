"""Auditing, pivoting and scoring for exported intent tables in long format.

Rows have ``intent_state``, one string column per candidate parent, and ``prob``. Multiple models can share one
table, identified by key columns. A model's parents are the columns in which it has at least one non-null value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    alias_expressions,
    quote_identifier,
    string_array,
    text,
    string_array_literal,
)
from funnelcast.functions.states import stack_feature_states, to_state_string
from funnelcast.operators.inference import UNINFORMED_SCORE
from funnelcast.plans.joins import lookup_join, prune_lookup_table
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import LABEL, POSITIVE_STATES

STATE_COLUMN = f"{LABEL}_state"
IS_POSITIVE = f"{STATE_COLUMN} IN ({', '.join(map(text, POSITIVE_STATES))})"
SUM_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LongTables:
    """Long-format intent tables and the key columns identifying each model. ``by`` is empty for a single model."""

    rows: DataFrame
    by: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return quote_identifiers(self.by)

    @property
    def features(self) -> list[str]:
        """The candidate parent columns, excluding the label column if present."""
        return [
            name
            for name in self.rows.columns
            if name not in (*self.by, STATE_COLUMN, LABEL, "prob")
        ]

    def positive_slice(self) -> DataFrame:
        """Return one row per parent combination, with the purchase probability as ``p_intent_1``."""
        return self.rows.where(IS_POSITIVE).selectExpr(
            *self.keys, *quote_identifiers(self.features), "prob AS p_intent_1"
        )

    def per_model(self, **extra_aggs: str) -> Materialized:
        """Aggregate by model into ``_is_parent`` (one flag per feature) and any extra aggregates."""
        parent_flags = ", ".join(
            f"count({quote_identifier(name)}) > 0" for name in self.features
        )
        agg_exprs = alias_expressions(
            _is_parent=f"CAST(array({parent_flags}) AS ARRAY<BOOLEAN>)", **extra_aggs
        )
        return materialize(self.rows.groupBy(*self.keys).agg(*agg_exprs))


def parent_edges(tables: LongTables) -> DataFrame:
    """Return each model's parent-to-intent edges, with the number of distinct states of each parent."""
    return (
        tables.rows.selectExpr(
            *tables.keys, stack_feature_states(tables.rows.schema, tables.features)
        )
        .where("state IS NOT NULL")
        .groupBy(*tables.keys, *alias_expressions(parent_node="feature"))
        .agg(
            *alias_expressions(
                child_node=text(LABEL), state_count="count(DISTINCT state)"
            )
        )
    )


def audit_tables(tables: LongTables) -> DataFrame:
    """Check per model that every parent combination exists and sums to 1, and count the uniform ones."""
    combinations_df = tables.rows.groupBy(
        *tables.keys, *quote_identifiers(tables.features)
    ).agg(
        *alias_expressions(
            _bad_sum=f"abs(sum(prob) - 1) > {double(SUM_TOLERANCE)}",
            _uninformed=f"bool_and(prob = {double(UNINFORMED_SCORE)})",
        )
    )
    cardinality_exprs = [
        f"count(DISTINCT {quote_identifier(name)})" for name in tables.features
    ]
    audit_exprs = alias_expressions(
        parent_count=" + ".join(
            ["0", *(f"IF({expr} > 0, 1, 0)" for expr in cardinality_exprs)]
        ),
        expected_combinations=" * ".join(
            ["1L", *(f"greatest({expr}, 1)" for expr in cardinality_exprs)]
        ),
        found_combinations="count(*)",
        bad_sums="count_if(_bad_sum)",
        uninformed="count_if(_uninformed)",
    )
    return (
        combinations_df.groupBy(*tables.keys)
        .agg(*audit_exprs)
        .selectExpr(
            "*",
            "found_combinations = expected_combinations AND bad_sums = 0 AS is_valid",
        )
    )


def build_matrix_cells(tables: LongTables) -> DataFrame:
    """Build each model's dense matrix of intent states by parent combinations, as input for wide-format export.

    Combinations are numbered in state order, with parents sorted alphabetically and nulls first. Cells missing
    from the long table have a null ``prob``.
    """
    reordered_df = tables.rows.select(
        *tables.keys, STATE_COLUMN, *quote_identifiers(sorted(tables.features)), "prob"
    )
    tables = LongTables(reordered_df, tables.by)
    features = quote_identifiers(tables.features)
    combinations = materialize(
        tables.rows.groupBy(*tables.keys, *features).agg(
            *alias_expressions(
                _probs=f"map_from_entries(collect_list(struct({STATE_COLUMN}, prob)))"
            )
        )
    )
    numbered_df = with_running_totals(
        combinations, tables.by, features or ["size(_probs)"], _column_no="1"
    )
    models = tables.per_model(_lines=f"sort_array(collect_set({STATE_COLUMN}))")
    parents_expr = f"filter({string_array_literal(tables.features)}, (name, i) -> _is_parent[i]) AS parents"
    return (
        lookup_join(
            numbered_df,
            models.bounding(models.frame.selectExpr("*", parents_expr)),
            tables.by,
        )
        .selectExpr(
            "*",
            f"filter({string_array(features)}, (value, i) -> _is_parent[i]) AS parent_states",
        )
        .selectExpr("*", "posexplode(_lines) AS (state_no, state)")
        .selectExpr(
            *tables.keys,
            "parents",
            "parent_states",
            "_column_no - 1 AS combination_no",
            "state_no",
            "state",
            "try_element_at(_probs, state) AS prob",
        )
    )


class TableScorer:
    """Scores each row against its model's intent table. Lookup tables are built once and reused across batches."""

    def __init__(self, tables: LongTables) -> None:
        self._by = list(tables.by)
        self._cell_keys = [*tables.by, "_combination"]
        self._features = tables.features
        self._models = tables.per_model()
        self._cells = materialize(
            self._with_combination(tables.positive_slice(), self._models)
            .groupBy(*tables.keys, "_combination")
            .agg(
                *alias_expressions(
                    p_intent="IF(_combination IS NULL, NULL, avg(p_intent_1))"
                )
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_intent``, which is null for an unknown model, a null or unknown parent state, or a missing cell."""
        keyed_df = self._with_combination(df, self._models)
        return lookup_join(keyed_df, self._cells, self._cell_keys).drop("_combination")

    def score_batch(self, batch: Materialized) -> DataFrame:
        """Score a micro-batch like ``score``, pruning the lookup tables to avoid shuffling every model's rows."""
        keyed_df = self._with_combination(
            batch.frame, prune_lookup_table(self._models, batch, self._by)
        )
        pruned_cells = prune_lookup_table(
            self._cells, batch.view(keyed_df), self._cell_keys
        )
        return lookup_join(keyed_df, pruned_cells, self._cell_keys).drop("_combination")

    def _with_combination(self, df: DataFrame, models: Materialized) -> DataFrame:
        """Add a composite join key of parent states, so that one equi-join handles models with different parents.

        States are length-prefixed to prevent key collisions. The key is null if any parent state is null.
        """
        state_exprs = (to_state_string(df.schema[name]) for name in self._features)
        key_parts = (
            f"IF(_is_parent[{i}], concat(octet_length({s}), ':', {s}), '')"
            for i, s in enumerate(state_exprs)
        )
        join_key_expr = f"concat({', '.join([text(''), *key_parts])}) AS _combination"
        return lookup_join(df, models, self._by).selectExpr(
            *quote_identifiers(df.columns), join_key_expr
        )
