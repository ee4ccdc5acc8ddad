"""Replay live sessions for offline evaluation against their final outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from funnelcast.functions.probability import round_for_comparison
from funnelcast.functions.sql import (
    all_not_null,
    quote_identifiers,
    join_identifiers,
    alias_expressions,
)
from funnelcast.operators.exported_tables import LongTables, TableScorer
from funnelcast.operators.metrics import AUROC, ROWS, summarize_histogram
from funnelcast.operators.sessions import filter_labelled
from funnelcast.plans.joins import HOT_KEY_SHARE, salted_join, shuffle_join
from funnelcast.plans.ordering import get_latest_rows
from funnelcast.plans.storage import materialize_parquet, materialize
from funnelcast.schema import KEY, LABEL

ELAPSED_SECONDS = (0, 30, 60, 120, 300, 600)

MESSAGE_ORDER = ("sent_at", "message_id")


def with_final_labels(sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each session's latest outcome, keeping only 0/1 labels. Assumes ``sessions`` has no hot keys."""
    final_outcomes = filter_labelled(
        get_latest_rows(outcomes, [KEY], ["reported_at", "outcome_id"])
    )
    return shuffle_join(sessions, final_outcomes.select(KEY, LABEL), [KEY])


def build_snapshots(
    messages: DataFrame,
    outcomes: DataFrame,
    seconds: Sequence[int] = ELAPSED_SECONDS,
    models: LongTables | None = None,
) -> DataFrame:
    """Return each labelled session's latest message as of each ``elapsed_seconds`` cutoff after its first message.

    If ``models`` is given, keep only snapshots with non-null model keys and add ``p_intent``. Each message is scored
    once, even if it spans several cutoffs.
    """
    cutoffs = sorted({int(elapsed) for elapsed in seconds})
    intervals = _message_validity_intervals(
        with_final_labels(_prune_hot_sessions(messages, cutoffs), outcomes), cutoffs
    )
    if models is not None:
        # Lookups in large tables scan for hot keys first. Materialize to avoid repeating the upstream shuffles.
        intervals = TableScorer(models).score(
            materialize_parquet(intervals.where(all_not_null(models.by))).frame
        )
    return (
        intervals.selectExpr(
            "*", f"explode(array({', '.join(map(str, cutoffs))})) AS elapsed_seconds"
        )
        .where(
            "elapsed_seconds >= _from AND (_until IS NULL OR elapsed_seconds < _until)"
        )
        .drop("_from", "_until")
    )


def metrics_by_elapsed_time(
    messages: DataFrame,
    outcomes: DataFrame,
    models: LongTables,
    seconds: Sequence[int] = ELAPSED_SECONDS,
) -> DataFrame:
    """Compute total and scored snapshot counts, Brier score and AUROC per model and ``elapsed_seconds``."""
    group_keys = [*models.by, "elapsed_seconds"]
    projected = messages.select(
        *quote_identifiers([KEY, *MESSAGE_ORDER, *models.by, *models.features])
    )
    scored = build_snapshots(projected, outcomes, seconds, models)
    histogram = scored.groupBy(
        *quote_identifiers(group_keys),
        *alias_expressions(score=round_for_comparison("p_intent")),
    ).agg(
        *alias_expressions(
            sessions="count(*)",
            positives=f"count(p_intent) FILTER (WHERE {LABEL} = 1)",
            negatives=f"count(p_intent) FILTER (WHERE {LABEL} = 0)",
            squared_error=f"sum(pow(p_intent - {LABEL}, 2))",
        )
    )
    brier = f"try_divide(sum(squared_error), {ROWS})"
    return summarize_histogram(
        histogram,
        group_keys,
        sessions="sum(sessions)",
        scored=ROWS,
        brier=brier,
        auroc=AUROC,
    )


def _message_validity_intervals(
    messages: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Keep messages that are their session's latest at some cutoff and add the interval ``[_from, _until)``.

    ``_until`` is null if the message is still the latest at the last cutoff.
    """
    # Spark partitions a null-safe join by these two expressions, so the window reuses the label join's shuffle.
    partition_keys = f"coalesce({KEY}, CAST(0 AS {messages.schema[KEY].dataType.simpleString()})), isnull({KEY})"
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY {join_identifiers(MESSAGE_ORDER)})"
    return (
        messages.selectExpr(
            "*",
            f"min(sent_at) {window} AS _landed_at",
            f"lead(sent_at) {window} AS _next_at",
        )
        .select(
            "*",
            *alias_expressions(
                _from=_next_cutoff_expr("sent_at", cutoffs),
                _until=_next_cutoff_expr("_next_at", cutoffs),
            ),
        )
        .where(f"_from < coalesce(_until, {cutoffs[-1] + 1})")
        .drop("_landed_at", "_next_at")
    )


def _prune_hot_sessions(messages: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Reduce sessions too large for one task to their first message and the latest as of each cutoff."""
    key_hash = xxhash64(KEY)
    is_hot = key_hash.isin(
        messages.select(key_hash.alias("digest"))
        .freqItems(["digest"], HOT_KEY_SHARE)
        .first()[0]
    )
    hot_messages = messages.where(is_hot)
    session_starts = materialize(
        hot_messages.groupBy(KEY).agg(*alias_expressions(_landed_at="min(sent_at)"))
    ).frame
    cutoff_cols = alias_expressions(
        _from=_next_cutoff_expr("sent_at", sorted({0, *cutoffs}))
    )
    with_cutoffs = salted_join(
        hot_messages, session_starts, [KEY], same_keys=session_starts
    ).select("*", *cutoff_cols)
    latest = get_latest_rows(with_cutoffs, [KEY, "_from"], MESSAGE_ORDER)
    return messages.where(~is_hot).union(
        latest.select(*quote_identifiers(messages.columns))
    )


def _next_cutoff_expr(timestamp_col: str, cutoffs: Sequence[int]) -> str:
    """Build SQL for the first cutoff at or after ``timestamp_col``, or null if there is none.

    ``cutoffs`` are seconds after ``_landed_at`` and must be in ascending order.
    """
    when_clauses = (
        f"WHEN {timestamp_col} <= _landed_at + INTERVAL {elapsed} SECOND THEN {elapsed}"
        for elapsed in cutoffs
    )
    return f"CASE {' '.join(when_clauses)} END"
