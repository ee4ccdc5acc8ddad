"""Job reporting helpers. Summaries are logged; output that scales with the data is written to files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from funnelcast.functions.probability import round_for_comparison
from funnelcast.functions.sql import alias_expressions
from funnelcast.operators.metrics import (
    probability_quality,
    round_metrics,
    score_histogram,
)
from funnelcast.operators.sessions import filter_unlabelled
from funnelcast.plans.storage import materialize
from funnelcast.schema import KEY, LABEL
from funnelcast.sources.files import write_csv, write_document, write_table

logger = logging.getLogger("funnelcast")


def compute_quality_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return AUROC, average precision and Brier score for newly computed scores, rounded to four decimals."""
    return round_metrics(
        probability_quality(
            score_histogram(predictions, by, round_for_comparison("p_intent")), by
        )
    )


def report_quality(predictions: DataFrame, output: str) -> dict[str, Any]:
    """Log one model's ``quality_table`` and write it to ``metrics.json``."""
    return report_metrics(
        compute_quality_metrics(predictions), "Held-out metrics", output
    )


def report_metrics(metrics_df: DataFrame, title: str, output: str) -> dict[str, Any]:
    """Log a one-row table and write it to ``metrics.json``."""
    metrics = metrics_df.first().asDict()
    logger.info("%s: %s", title, metrics)
    write_document(metrics_df.sparkSession, metrics, f"{output}/metrics.json")
    return metrics


def write_metrics_table(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write per-model metrics as CSV rounded to four decimals, and return them unrounded without recomputation."""
    unrounded = materialize(metrics_df).frame
    write_csv(round_metrics(unrounded), path)
    logger.info("Wrote the metrics to %s", path)
    return unrounded


def set_aside(df: DataFrame, description: str, path: str) -> int:
    """Write invalid rows to ``path``, log a warning if there are any, and return the row count."""
    observation = Observation()
    write_table(df.observe(observation, *alias_expressions(rows="count(*)")), path)
    count = observation.get["rows"]
    if count:
        logger.warning("Set aside %d %s; see %s", count, description, path)
    return count


def quarantine_unlabelled(sessions: DataFrame, output: str) -> int:
    """Write the keys and labels of the sessions that are not labelled 0 or 1."""
    return set_aside(
        filter_unlabelled(sessions).select(KEY, LABEL),
        "sessions not labelled 0 or 1",
        f"{output}/unlabelled",
    )
