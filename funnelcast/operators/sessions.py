"""Build the session table: select columns, validate labels, normalize tracker schemas and aggregate events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, StringType

from funnelcast.functions.csv_text import parse_flag
from funnelcast.functions.sql import (
    all_not_null,
    alias_expressions,
    quote_identifier,
    text,
)
from funnelcast.plans.ordering import PRECEDING_FRAME
from funnelcast.schema import KEY, LABEL, SIGNALS

# Maps each flag column to the event type that sets it.
EVENT_FLAGS = {
    "viewed": "view",
    "clicked": "click",
    "signed_up": "signup",
    "had_error": "error",
}
PURCHASE_EVENT = "purchase"


def available_features(
    sessions: DataFrame, candidates: Sequence[str] = SIGNALS
) -> list[str]:
    """Return the candidate columns present in ``sessions``, preserving candidate order."""
    return [name for name in candidates if name in sessions.columns]


def filter_labelled(sessions: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep sessions whose label parses as 0 or 1 and cast the label to an integer."""
    parsed_label = _label_expr(sessions, label)
    return sessions.where(f"{parsed_label} IN (0, 1)").withColumn(
        label, expr(f"CAST({parsed_label} AS INT)")
    )


def filter_unlabelled(sessions: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep sessions with a null or invalid label, the complement of ``filter_labelled``."""
    return sessions.where(
        f"NOT coalesce({_label_expr(sessions, label)} IN (0, 1), false)"
    )


def complete(
    sessions: DataFrame, features: Sequence[str] = SIGNALS, label: str = LABEL
) -> DataFrame:
    """Keep labelled sessions with no null features."""
    return filter_labelled(sessions, label).where(all_not_null(features))


def normalize_signal_names(
    sessions: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename a tracker's columns to the canonical signal names.

    ``column_mapping`` maps canonical names to the tracker's names where they differ.
    """
    return sessions.selectExpr(
        KEY,
        *(
            f"{quote_identifier(column_mapping.get(name, name))} AS {name}"
            for name in SIGNALS
        ),
        LABEL,
    )


def build_daily_sessions(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one labelled session per user and calendar day, with event flags and customer attributes."""
    flags = {**EVENT_FLAGS, LABEL: PURCHASE_EVENT}
    flag_aggs = {
        name: f"max(IF(event_type = {text(event)}, 1, 0))"
        for name, event in flags.items()
    }
    daily_sessions = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", *alias_expressions(session_date="CAST(ts AS DATE)"))
        .agg(*alias_expressions(session_id="min(event_id)", **flag_aggs))
    )
    profiles = customers.selectExpr(
        "c_custkey AS user_id", "c_mktsegment AS segment", "c_acctbal AS balance"
    )
    # Each window partition has one row per day, regardless of the user's event count.
    prior_purchase_expr = f"max({LABEL}) OVER (PARTITION BY user_id ORDER BY session_date {PRECEDING_FRAME})"
    return daily_sessions.join(profiles, "user_id", "left").selectExpr(
        "user_id",
        "session_date",
        "session_id",
        *EVENT_FLAGS,
        f"coalesce({prior_purchase_expr}, 0) AS prior_purchaser",
        "segment",
        "balance",
        LABEL,
    )


def _label_expr(sessions: DataFrame, label: str) -> str:
    if label not in sessions.columns:
        raise ValueError(f"Sessions must contain a binary column named '{label}'.")
    data_type = sessions.schema[label].dataType
    if isinstance(data_type, StringType):
        return parse_flag(quote_identifier(label))
    if isinstance(data_type, BooleanType):
        return f"CAST({quote_identifier(label)} AS INT)"
    return quote_identifier(label)
