"""Feature importance and sensitivity reports for exported intent tables.

All table rows are weighted equally, including combinations unseen in training, which default to 0.5. The
metrics therefore describe the table rather than observed traffic; see ``information`` for traffic-based metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from funnelcast.functions.probability import (
    round_for_comparison,
    mutual_information_bits,
)
from funnelcast.functions.sql import alias_expressions, over, text, string_array_literal
from funnelcast.functions.states import stack_rows, to_state_string
from funnelcast.operators.exported_tables import LongTables
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import Materialized, materialize

TOP_FEATURES = 10

# Sentinel feature name for table-level totals. It cannot collide with a real column name.
_WHOLE_TABLE = ""
_IS_WHOLE = f"(feature = {text(_WHOLE_TABLE)})"


class Explanation:
    """Feature reports built from totals aggregated by model, feature and state in a single scan."""

    def __init__(
        self, tables: LongTables, features: Sequence[str] | None = None
    ) -> None:
        self._by = list(tables.by)
        self._keys = tables.keys
        self._features = tables.features if features is None else list(features)
        _validate_features(self._features, tables.features)
        state_exprs = {
            name: to_state_string(tables.rows.schema[name]) for name in self._features
        } | {_WHOLE_TABLE: "''"}
        self._totals = materialize(
            tables.positive_slice()
            .selectExpr(
                *self._keys, "p_intent_1", stack_rows(state_exprs, "feature", "state")
            )
            .where("state IS NOT NULL")
            .groupBy(*self._keys, "feature", "state")
            .agg(*alias_expressions(cells="count(*)", mass="sum(p_intent_1)"))
        )

    def overall(self) -> DataFrame:
        """Return each model's number of positive-class ``cells`` and their mean probability, ``overall_p``."""
        table_totals_df = self._totals.frame.where(_IS_WHOLE)
        return table_totals_df.selectExpr(
            *self._keys, "cells", "mass / cells AS overall_p"
        )

    def ranking(self, top_n: int | None = None) -> DataFrame:
        """Rank each model's features by mutual information with intent, optionally keeping only the ``top_n``."""
        ranked_df = self._per_feature.frame.where(f"NOT {_IS_WHOLE}").select(
            *self._keys, "feature", "mi_bits", "feature_rank"
        )
        return (
            ranked_df
            if top_n is None
            else ranked_df.where(f"feature_rank <= {int(top_n)}")
        )

    def summary(self) -> DataFrame:
        """Return ``overall_p``, ``top_feature`` and ``top_mi_bits`` for each model.

        The last two are null for models with no features.
        """
        return self._per_feature.frame.where("feature_rank = 1").selectExpr(
            *self._keys,
            "overall_p",
            f"IF({_IS_WHOLE}, NULL, feature) AS top_feature",
            f"IF({_IS_WHOLE}, NULL, mi_bits) AS top_mi_bits",
        )

    def states(self) -> DataFrame:
        """Return all state-level and feature-level metrics per model, feature and state, unordered."""
        return self._per_state.frame

    def effects(self) -> DataFrame:
        """Return each state's expected probability and lift, numbered by feature and state within each model."""
        return with_running_totals(
            self._per_state, self._by, ["feature", "state"], position="1"
        ).selectExpr(
            *self._keys,
            "feature",
            "state",
            "row_share",
            "expected_p_intent_1",
            "overall_p",
            "delta_vs_overall",
            "CAST(position AS INT) AS list_no",
        )

    def sensitivity(self, feature: str) -> DataFrame:
        """Rank the states of ``feature`` by expected probability in each model that uses it."""
        _validate_features([feature], self._features)
        return self._ranked_states(f"feature = {text(feature)}")

    def top_feature_sensitivity(self) -> DataFrame:
        """Return the sensitivity report for each model's most informative feature."""
        return self._ranked_states("feature_rank = 1")

    def first_parent_sensitivity(self) -> DataFrame:
        """Return the sensitivity report for each model's first parent in table column order."""
        return self._ranked_states("parent_no = 1")

    def _ranked_states(self, condition: str) -> DataFrame:
        states = self._per_state.bounding(self._per_state.frame.where(condition))
        order_by = [f"-{round_for_comparison('expected_p_intent_1')}", "state"]
        return with_running_totals(states, self._by, order_by, position="1").selectExpr(
            *self._keys,
            "feature",
            "mi_bits",
            "state",
            "expected_p_intent_1",
            "delta_vs_overall",
            "CAST(position AS INT) AS state_rank",
        )

    @cached_property
    def _per_feature(self) -> Materialized:
        """Metrics and ranks per model and feature, with the table-level totals row ranked last.

        Window partitions stay small because they hold one row per table column.
        """
        mi_window = over(
            self._by, f"{_IS_WHOLE}, {round_for_comparison('mi_bits')} DESC, feature"
        )
        position_window = over(
            self._by,
            f"{_IS_WHOLE}, array_position({string_array_literal(self._features)}, feature)",
        )
        return self._totals.bounding(
            self._totals.frame.groupBy(*self._keys, "feature")
            .agg(
                *alias_expressions(
                    feature_cells="sum(cells)",
                    mass="sum(mass)",
                    mi_bits=mutual_information_bits("cells", "mass"),
                )
            )
            .selectExpr(
                *self._keys,
                "feature",
                "feature_cells",
                "mi_bits",
                f"max(IF({_IS_WHOLE}, mass / feature_cells, NULL)) {over(self._by)} AS overall_p",
                f"row_number() {mi_window} AS feature_rank",
                f"row_number() {position_window} AS parent_no",
            )
        )

    @cached_property
    def _per_state(self) -> Materialized:
        state_totals_df = self._totals.frame.where(f"NOT {_IS_WHOLE}")
        return self._totals.bounding(
            lookup_join(
                state_totals_df, self._per_feature, [*self._by, "feature"], "inner"
            ).selectExpr(
                "* EXCEPT (cells, mass, feature_cells)",
                "cells / feature_cells AS row_share",
                "mass / cells AS expected_p_intent_1",
                "mass / cells - overall_p AS delta_vs_overall",
            )
        )


def _validate_features(
    features: Sequence[str], available_features: Sequence[str]
) -> None:
    for feature in features:
        if feature not in available_features:
            raise ValueError(
                f"Unknown feature: {feature}. The table has {', '.join(available_features) or 'no parents'}."
            )
