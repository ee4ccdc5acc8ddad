"""Mutual information computed from unsmoothed frequencies in observed sessions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from funnelcast.functions.probability import (
    round_for_comparison,
    mutual_information_bits,
)
from funnelcast.functions.sql import alias_expressions, quote_identifier, text
from funnelcast.functions.states import to_state_string
from funnelcast.operators.states import aggregate_by_state
from funnelcast.schema import LABEL


def feature_mutual_information(
    sessions_df: DataFrame,
    features: Sequence[str],
    weight: str = "1",
    label: str = LABEL,
) -> DataFrame:
    """Rank features by their mutual information with the label, in bits.

    Each feature is evaluated on the labelled sessions where it is non-null. ``weight`` is a SQL expression for
    the number of sessions each row represents.
    """
    return (
        aggregate_by_state(
            sessions_df,
            features,
            seen=weight,
            bought=f"{weight} * {quote_identifier(label)}",
        )
        .groupBy("feature")
        .agg(
            *alias_expressions(
                sessions="sum(seen)",
                state_count="count(*)",
                mi_bits=mutual_information_bits("seen", "bought"),
            )
        )
        .selectExpr(
            "*",
            f"row_number() OVER (ORDER BY {round_for_comparison('mi_bits')} DESC, feature) AS feature_rank",
        )
    )


def pairwise_mutual_information(
    counts_df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute each feature pair's mutual information in bits, both overall and conditional on the label.

    ``counts_df`` holds labelled pattern counts. Let T(columns) be the sum of n log n over the columns' value
    combinations. N times the mutual information is T(a, b) - T(a) - T(b) + T(); the conditional form adds the
    label to every term. A single cube aggregation yields all eight sums.
    """
    state_exprs = {name: to_state_string(counts_df.schema[name]) for name in features}
    pair_structs = ", ".join(
        f"struct({text(a)} AS feature_a, {text(b)} AS feature_b, {state_exprs[a]} AS a, {state_exprs[b]} AS b)"
        for a, b in combinations(sorted(features), 2)
    )
    grouping_sets = [
        ["feature_a", "feature_b", *subset]
        for size in range(4)
        for subset in combinations(("a", "b", "y"), size)
    ]
    signed_term = "IF((a IS NULL) = (b IS NULL), 1, -1) * n * log2(n)"
    return (
        counts_df.selectExpr(
            f"inline(array({pair_structs}))", f"{quote_identifier(label)} AS y", "n"
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupingSets(grouping_sets, "feature_a", "feature_b", "a", "b", "y")
        .agg(*alias_expressions(n="sum(n)"))
        .groupBy("feature_a", "feature_b")
        .agg(
            *alias_expressions(
                sessions="max(n)",
                mi_bits=f"greatest(sum(IF(y IS NULL, {signed_term}, 0)) / max(n), 0D)",
                mi_given_intent_bits=f"greatest(sum(IF(y IS NULL, 0, {signed_term})) / max(n), 0D)",
            )
        )
    )
