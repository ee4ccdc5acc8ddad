"""Incrementally maintained aggregates over live sessions and their late-arriving labels.

Each session is counted once, using its latest message and latest outcome. Both streams feed one stateful aggregation
by session, which keeps those two rows as its state. When either changes, the session's previous contribution is
retracted from the totals and its new one is added.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelcast.functions.probability import EXACT_SUM_TYPE
from funnelcast.functions.sql import all_not_null, join_identifiers, alias_expressions
from funnelcast.operators.exported_tables import LongTables, TableScorer
from funnelcast.operators.intent_table import with_bdeu_estimate
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import KEY, LABEL, SIGNALS
from funnelcast.sources.keyed_table import KeyedTable
from funnelcast.sources.tables import SIGNAL_COLUMNS
from funnelcast.streaming.runner import start_foreach_batch

HAS_LABEL = f"{LABEL} IN (0, 1)"


def current_sessions(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the latest message columns and latest label for each session in either input, null where missing."""
    message_expr = (
        f"struct(sent_at, message_id, model_id, {join_identifiers(SIGNALS)}) AS message"
    )
    outcome_expr = f"struct(reported_at, outcome_id, {LABEL}) AS outcome"
    return (
        messages.selectExpr(KEY, message_expr)
        .unionByName(outcomes.selectExpr(KEY, outcome_expr), allowMissingColumns=True)
        .groupBy(KEY)
        .agg(*alias_expressions(message="max(message)", outcome="max(outcome)"))
        .select(KEY, "message.*", f"outcome.{LABEL}")
    )


class LiveQuality:
    """Track the mean score, purchase rate and Brier score of scored, labelled sessions by model and send date."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        group_keys_ddl = "model_id BIGINT, sent_on DATE"
        sums_ddl = f"sessions BIGINT, positives BIGINT, score_sum {EXACT_SUM_TYPE}, error_sum {EXACT_SUM_TYPE}"
        sessions_ddl = f"{KEY} BIGINT, {group_keys_ddl}, p_intent DOUBLE, {LABEL} INT"
        self._output = output
        is_eligible = f"p_intent IS NOT NULL AND {HAS_LABEL}"
        self._sessions = KeyedTable(
            spark, f"{output}/sessions", sessions_ddl, [KEY], is_eligible
        )
        self._totals = KeyedTable(
            spark,
            f"{output}/quality",
            f"{group_keys_ddl}, {sums_ddl}",
            ["sent_on", "model_id"],
            "sessions > 0",
        )

    def start(
        self,
        messages: DataFrame,
        outcomes: DataFrame,
        models: LongTables,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing all available data."""
        scorer = TableScorer(models)
        measure_exprs = {
            "sessions": "1L",
            "positives": f"CAST({LABEL} AS BIGINT)",
            "score_sum": f"CAST(p_intent AS {EXACT_SUM_TYPE})",
            "error_sum": f"CAST(pow(p_intent - {LABEL}, 2) AS {EXACT_SUM_TYPE})",
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = materialize(batch_df)
            scored = scorer.score_batch(changes).selectExpr(
                KEY, "model_id", "CAST(sent_at AS DATE) AS sent_on", "p_intent", LABEL
            )
            _upsert_sessions_and_totals(
                self._sessions,
                self._totals,
                changes.bounding(scored),
                measure_exprs,
                batch_id,
            )

        return start_foreach_batch(
            current_sessions(messages, outcomes),
            process_batch,
            self._output,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the quality metrics from the stored totals, one row per model and day."""
        return self._totals.read().selectExpr(
            "model_id",
            "sent_on",
            "sessions",
            "double(score_sum) / sessions AS mean_pred",
            "positives / sessions AS emp_rate",
            "double(error_sum) / sessions AS brier",
        )


class LiveIntentTable:
    """Maintain the intent table over all labelled live sessions whose latest message has no null signals."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        sessions_ddl = f"{KEY} BIGINT, {SIGNAL_COLUMNS}, {LABEL} INT"
        counts_ddl = f"{SIGNAL_COLUMNS}, n BIGINT, positives BIGINT"
        self._output = output
        is_eligible = f"{all_not_null(SIGNALS)} AND {HAS_LABEL}"
        self._sessions = KeyedTable(
            spark, f"{output}/sessions", sessions_ddl, [KEY], is_eligible
        )
        self._totals = KeyedTable(
            spark, f"{output}/counts", counts_ddl, SIGNALS, "n > 0"
        )

    def start(
        self,
        messages: DataFrame,
        outcomes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. Without a ``trigger_interval``, it stops after processing all available data."""
        measure_exprs = {"n": "1L", "positives": f"CAST({LABEL} AS BIGINT)"}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            _upsert_sessions_and_totals(
                self._sessions,
                self._totals,
                materialize(batch_df.select(KEY, *SIGNALS, LABEL)),
                measure_exprs,
                batch_id,
            )

        return start_foreach_batch(
            current_sessions(messages, outcomes),
            process_batch,
            self._output,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the stored counts and their smoothed probabilities, one row per observed signal combination."""
        return with_bdeu_estimate(materialize(self._totals.read())).drop("q")


def _upsert_sessions_and_totals(
    sessions: KeyedTable,
    totals: KeyedTable,
    changes: Materialized,
    measure_exprs: Mapping[str, str],
    batch_id: int,
) -> None:
    """Upsert changed sessions and apply their deltas to the totals. Both writes build on the pre-batch snapshots."""

    def compute_deltas(df: DataFrame, sign: str) -> DataFrame:
        return df.selectExpr(
            *totals.keys,
            *(f"{sign}{expr} AS {name}" for name, expr in measure_exprs.items()),
        )

    retractions = compute_deltas(sessions.read(before=batch_id, only=changes), "-")
    additions = compute_deltas(changes.frame.where(sessions.keep), "+")
    run_concurrently(
        sessions.spark,
        lambda: totals.add(retractions.unionByName(additions), batch_id),
        lambda: sessions.upsert(changes.frame, batch_id),
    )
