"""Materialized views of the message stream. Each message is scored with the exported table for its model.

Messages within a session are ordered by ``sent_at``, then ``message_id``, rather than by arrival time, so the views
are independent of micro-batch order and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelcast.functions.probability import EXACT_SUM_TYPE, predicted_class
from funnelcast.functions.sql import alias_expressions
from funnelcast.operators.exported_tables import LongTables, TableScorer
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import get_latest_rows
from funnelcast.plans.storage import materialize
from funnelcast.schema import KEY, SIGNALS
from funnelcast.sources.keyed_table import KeyedTable
from funnelcast.streaming.runner import deduplicate_messages, start_foreach_batch

IS_HIGH_INTENT = f"{predicted_class('p_intent')} = 1"


class LatestScores:
    """Maintains the latest message and its nullable score for each session."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "session_id BIGINT, message_id BIGINT, sent_at TIMESTAMP_NTZ, model_id BIGINT, p_intent DOUBLE"
        self._output = output
        self._table = KeyedTable(spark, f"{output}/latest_scores", schema, [KEY])

    def start(
        self, messages: DataFrame, models: LongTables, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        scorer = TableScorer(models)

        def write_batch(latest_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                scorer.score_batch(materialize(latest_df)).drop(*SIGNALS), batch_id
            )

        input_df = messages.select(KEY, "message_id", "sent_at", "model_id", *SIGNALS)
        return start_foreach_batch(
            get_latest_rows(input_df, [KEY], ["sent_at", "message_id"]),
            write_batch,
            self._output,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the view, with one row per session."""
        return self._table.read()


class HourlyIntent:
    """Maintains total, scored and high-intent message counts and the mean score per shop and ``sent_at`` hour."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "shop_id BIGINT, hour_start TIMESTAMP_NTZ, messages BIGINT, scored BIGINT, high_intent BIGINT, "
            f"score_sum {EXACT_SUM_TYPE}"
        )
        self._output = output
        self._table = KeyedTable(
            spark, f"{output}/hourly_intent", schema, ["hour_start", "shop_id"]
        )

    def start(
        self, messages: DataFrame, models: LongTables, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        scorer = TableScorer(models)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Avoid date_trunc, which converts through the session time zone and is affected by DST gaps.
            hour_expr = "make_timestamp_ntz(year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0)"
            increments_df = scorer.score_batch(materialize(batch_df)).selectExpr(
                "shop_id",
                f"{hour_expr} AS hour_start",
                "1L AS messages",
                "IF(p_intent IS NULL, 0L, 1L) AS scored",
                f"IF({IS_HIGH_INTENT}, 1L, 0L) AS high_intent",
                f"CAST(p_intent AS {EXACT_SUM_TYPE}) AS score_sum",
            )
            self._table.add(increments_df, batch_id)

        input_df = messages.where("shop_id IS NOT NULL").select(
            "message_id", "shop_id", "sent_at", "model_id", *SIGNALS
        )
        return start_foreach_batch(
            deduplicate_messages(input_df), write_batch, self._output, interval
        )

    def read(self) -> DataFrame:
        """Return the view, with one row per shop and hour."""
        return self._table.read().selectExpr(
            "* EXCEPT (score_sum)", "try_divide(double(score_sum), scored) AS mean_p"
        )


class HighIntentMoments:
    """Maintains each session's first high-intent message, if any, and the number of messages preceding it.

    Late data can change both, so scored messages are logged and each micro-batch recomputes the affected sessions
    from the log. The recomputation uses only aggregations and never collects a session's full history in one place.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "session_id BIGINT, message_id BIGINT, sent_at TIMESTAMP_NTZ, shop_id BIGINT, p_intent DOUBLE"
        self._output = output
        self._log = KeyedTable(
            spark, f"{output}/scored_messages", schema, [KEY, "message_id"]
        )
        self._table = KeyedTable(
            spark, f"{output}/high_intent", f"{schema}, messages_before BIGINT", [KEY]
        )

    def start(
        self, messages: DataFrame, models: LongTables, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        scorer = TableScorer(models)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_messages = materialize(batch_df)
            self._log.upsert(
                scorer.score_batch(new_messages).drop("model_id", *SIGNALS), batch_id
            )
            affected_keys = (
                new_messages.view(new_messages.frame.select(KEY)) if batch_id else None
            )
            history_df = self._log.read(before=batch_id + 1, only=affected_keys)
            self._table.upsert(first_high_intent_messages(history_df), batch_id)

        input_df = messages.select(
            KEY, "message_id", "sent_at", "shop_id", "model_id", *SIGNALS
        )
        return start_foreach_batch(
            deduplicate_messages(input_df), write_batch, self._output, interval
        )

    def read(self) -> DataFrame:
        """Return the view, with one row per session that has a high-intent message."""
        return self._table.read()


def first_high_intent_messages(scored_df: DataFrame) -> DataFrame:
    """Return each session's first high-intent message and ``messages_before``, given its full scored history."""
    agg_exprs = alias_expressions(
        _first="min(struct(sent_at, message_id, shop_id, p_intent))"
    )
    first_messages = materialize(
        scored_df.where(IS_HIGH_INTENT).groupBy(KEY).agg(*agg_exprs)
    )
    is_earlier = (
        "struct(sent_at, message_id) < struct(_first.sent_at, _first.message_id)"
    )
    return (
        lookup_join(scored_df, first_messages, [KEY], "inner")
        .groupBy(KEY, "_first")
        .agg(*alias_expressions(messages_before=f"count_if({is_earlier})"))
        .select(
            KEY,
            "_first.message_id",
            "_first.sent_at",
            "_first.shop_id",
            "_first.p_intent",
            "messages_before",
        )
    )
