"""Pairwise model comparison on shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.functions.probability import predicted_class
from funnelcast.functions.sql import alias_expressions
from funnelcast.operators.metrics import usable_predictions
from funnelcast.plans.storage import materialize

# Models are paired in blocks of this size, so a join key with many models is spread across tasks.
MODELS_PER_BLOCK = 128


def compare_model_pairs(
    predictions: DataFrame, models_per_block: int = MODELS_PER_BLOCK
) -> DataFrame:
    """Compute each model pair's Brier scores on shared sessions, and how often only one of the two is correct.

    Valid predictions are deduplicated per model and session by highest score, breaking ties by highest label.

    To avoid a session-level self-join, sessions are first aggregated per model and ``panel``, a hash of which models
    scored the session and which were correct. Only these aggregates are joined, and each joined pair contributes
    to one result row.
    """
    outcomes = (
        usable_predictions(predictions)
        .groupBy("session_id", "model_id")
        .agg(
            *alias_expressions(
                p="max(p_intent)",
                y="IF(max(IF(y = 1, p_intent, NULL)) = max(p_intent), 1, 0)",
            )
        )
        .selectExpr(
            "session_id",
            "model_id",
            f"{predicted_class('p')} = y AS is_right",
            "(p - y) * (p - y) AS error",
        )
    )
    aggregates = materialize(
        outcomes.groupBy("session_id")
        .agg(
            *alias_expressions(
                seats="sort_array(collect_list(struct(model_id, is_right, error)))"
            )
        )
        .where("size(seats) > 1")
        .selectExpr(
            "sha2(CAST(struct(seats.model_id, seats.is_right) AS STRING), 256) AS panel",
            "seats",
        )
        .selectExpr("panel", "posexplode(seats) AS (position, seat)")
        .groupBy("panel", "position", "seat.model_id", "seat.is_right")
        .agg(*alias_expressions(sessions="count(*)", error="sum(seat.error)"))
    )
    block_expr = f"position div {models_per_block}"
    left = aggregates.frame.selectExpr(
        "panel", f"{block_expr} AS block", "struct(*) AS a"
    )
    right = aggregates.frame.selectExpr(
        "panel", f"explode(sequence(0L, {block_expr})) AS block", "struct(*) AS b"
    )
    return (
        left.join(right.hint("merge"), ["panel", "block"])
        .where("a.position < b.position")
        .groupBy(*alias_expressions(model_a="a.model_id", model_b="b.model_id"))
        .agg(
            *alias_expressions(
                sessions="sum(a.sessions)",
                brier_a="sum(a.error) / sum(a.sessions)",
                brier_b="sum(b.error) / sum(a.sessions)",
                only_a_right="sum(IF(a.is_right AND NOT b.is_right, a.sessions, 0))",
                only_b_right="sum(IF(b.is_right AND NOT a.is_right, a.sessions, 0))",
            )
        )
    )
