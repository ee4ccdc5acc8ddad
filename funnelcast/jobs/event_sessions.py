"""Predict purchase probability for held-out daily sessions built from a raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.jobs.reporting import report_quality
from funnelcast.operators.intent_table import score_held_out
from funnelcast.operators.sessions import EVENT_FLAGS, build_daily_sessions
from funnelcast.operators.split import assign_holdout
from funnelcast.plans.storage import materialize
from funnelcast.schema import KEY, LABEL, SEED
from funnelcast.sources.files import write_csv
from funnelcast.sources.outputs import predictions_path

PARENTS = (*EVENT_FLAGS, "prior_purchaser", "segment")
USER_DAY = ("user_id", "session_date")


def run_event_sessions(
    events: DataFrame, customers: DataFrame, output: str, seed: int = SEED
) -> DataFrame:
    """Fit the intent table on sessions with a non-null segment, then write and return the held-out predictions."""
    sessions = materialize(
        build_daily_sessions(events, customers)
        .where("segment IS NOT NULL")
        .drop("balance")
    )
    scored = score_held_out(
        assign_holdout(sessions.frame, seed=seed, ties=USER_DAY), PARENTS
    )
    predictions = write_csv(
        scored.selectExpr(*USER_DAY, KEY, "p_intent", f"{LABEL} AS y"),
        predictions_path(output),
    )
    report_quality(predictions, output)
    return predictions
