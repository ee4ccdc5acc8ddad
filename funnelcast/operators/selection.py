"""Select sessions and visitors by score for downstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.probability import round_for_comparison
from funnelcast.functions.sql import double, quote_identifiers, alias_expressions, over
from funnelcast.operators.metrics import VALID_SCORE
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import DECISION_THRESHOLD, KEY


def session_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest valid ``p_intent`` per group and session, regardless of label."""
    return (
        predictions.where(VALID_SCORE)
        .groupBy(*quote_identifiers(by), KEY)
        .agg(*alias_expressions(p_intent="max(p_intent)"))
    )


def select_weighted_sessions(
    predictions: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Select sessions scoring at least ``threshold`` and add ``weight``, the score normalized to sum to 1 per group."""
    selected = materialize(
        session_scores(predictions.where(f"p_intent >= {double(threshold)}"), by)
    )
    totals = selected.frame.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(_total="sum(p_intent)")
    )
    return lookup_join(selected.frame, selected.bounding(totals), by).selectExpr(
        *quote_identifiers(selected.frame.columns),
        "try_divide(p_intent, _total) AS weight",
    )


def top_sessions(scored: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` sessions per group with their ``rank``: by score, then latest start, then smallest ID.

    Spark also applies the rank limit before the shuffle, so a skewed group shuffles only ``limit`` rows per task.
    """
    order = (
        f"{round_for_comparison('p_intent')} DESC, started_at DESC NULLS LAST, {KEY}"
    )
    return scored.selectExpr("*", f"row_number() {over(by, order)} AS rank").where(
        f"rank <= {int(limit)}"
    )


def visitor_scores(
    predictions: DataFrame, sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``session_scores`` into a count and mean, maximum and latest scores per group and non-null visitor."""
    visits = sessions.where("visitor_id IS NOT NULL").select(
        KEY, "visitor_id", "started_at"
    )
    latest = f"max(struct(started_at, {KEY}, p_intent))"
    return (
        session_scores(predictions, by)
        .join(visits, KEY)
        .groupBy(*quote_identifiers(by), "visitor_id")
        .agg(
            *alias_expressions(
                sessions="count(*)",
                mean_p="avg(p_intent)",
                max_p="max(p_intent)",
                latest_session_id=f"{latest}.{KEY}",
                latest_p=f"{latest}.p_intent",
            )
        )
    )
