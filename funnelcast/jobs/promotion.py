"""Retrain the intent table, evaluate it against each saved model on live sessions, and publish the better model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.probability import round_for_comparison
from funnelcast.functions.sql import alias_expressions
from funnelcast.operators.exported_tables import LongTables, TableScorer
from funnelcast.operators.inference import with_scores
from funnelcast.operators.intent_table import with_bdeu_estimate
from funnelcast.operators.network import count_patterns, fit_funnel
from funnelcast.operators.replay import MESSAGE_ORDER, with_final_labels
from funnelcast.operators.sessions import complete
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.joins import shuffle_join
from funnelcast.plans.ordering import get_latest_rows
from funnelcast.schema import KEY, LABEL, SIGNALS
from funnelcast.sources.files import (
    new_version_id,
    read_document,
    write_document,
    write_table,
)
from funnelcast.sources.networks import export_long_table


def run_promotion(
    sessions: DataFrame,
    messages: DataFrame,
    outcomes: DataFrame,
    models: LongTables,
    output: str,
) -> DataFrame:
    """Compare a retrained candidate with each saved model on that model's complete live sessions.

    Returns one row per saved model, with both Brier scores and the table selected for ``serving``. The candidate is
    ``promoted`` only where it is strictly better. Its long table and the decisions are written to a new version
    directory. ``published.json`` is updated last, so an interrupted run leaves the previous version intact.
    """
    spark = sessions.sparkSession
    version = new_version_id()
    patterns = count_patterns(complete(sessions))

    def evaluate_candidate() -> DataFrame:
        counts = patterns.frame.groupBy(*SIGNALS).agg(
            *alias_expressions(n="sum(n)", positives=f"sum(n * {LABEL})")
        )
        candidate = patterns.bounding(
            with_bdeu_estimate(patterns.bounding(counts)).select(*SIGNALS, "p_intent")
        )
        live = complete(
            with_final_labels(get_latest_rows(messages, [KEY], MESSAGE_ORDER), outcomes)
        )
        saved_scores = (
            TableScorer(models)
            .score(live)
            .withColumnRenamed("p_intent", "p_saved")
            .where("p_saved IS NOT NULL")
        )
        brier_exprs = alias_expressions(
            brier_saved=f"avg(pow(p_saved - {LABEL}, 2))",
            brier_candidate=f"avg(pow(p_intent - {LABEL}, 2))",
        )
        metrics = (
            with_scores(saved_scores, candidate)
            .groupBy(*models.keys)
            .agg(*alias_expressions(sessions="count(*)"), *brier_exprs)
        )
        should_promote = f"coalesce({round_for_comparison('brier_candidate')} < {round_for_comparison('brier_saved')}, false)"
        decisions = shuffle_join(
            models.rows.select(*models.keys).distinct(), metrics, models.by, "left"
        ).selectExpr(
            *models.keys,
            "coalesce(sessions, 0) AS sessions",
            "brier_saved",
            "brier_candidate",
            f"{should_promote} AS promoted",
            f"IF({should_promote}, 'candidate', 'own') AS serving",
        )
        return write_table(decisions, f"{output}/{version}/decisions")

    decisions, _ = run_concurrently(
        spark,
        evaluate_candidate,
        lambda: export_long_table(fit_funnel(patterns), LABEL, f"{output}/{version}"),
    )
    write_document(spark, {"version": version}, f"{output}/published.json")
    return decisions


def get_published_path(spark: SparkSession, output: str) -> str:
    """Return the directory of the last fully published version, which holds ``decisions`` and the candidate table."""
    return f"{output}/{read_document(spark, f'{output}/published.json')['version']}"
