"""Train the funnel network, evaluate it on held-out sessions and export it for analysis."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from funnelcast.jobs.reporting import report_quality, quarantine_unlabelled
from funnelcast.operators.discretize import Edges, compute_float_edges, with_bins
from funnelcast.operators.inference import score
from funnelcast.operators.network import Network, count_patterns, fit_funnel
from funnelcast.operators.sessions import available_features, filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.plans.actions import run_concurrently
from funnelcast.schema import FUNNEL_PRIOR_WEIGHT, HELD_OUT_SHARE, KEY, LABEL, SEED
from funnelcast.sources.files import write_csv, write_document
from funnelcast.sources.networks import export_tables, save_network
from funnelcast.sources.outputs import edges_path, model_path, predictions_path


@dataclass(frozen=True)
class FunnelFit:
    """A fitted network, the bin edges of its float features, and the binned held-out sessions with pattern counts."""

    network: Network
    edges: Edges
    held_out: DataFrame
    held_out_patterns: DataFrame

    def predictions(self) -> DataFrame:
        """Return the key, score and label of each held-out session."""
        scored = score(self.network, self.held_out, self.held_out_patterns)
        return scored.selectExpr(KEY, "p_intent", f"{LABEL} AS y")


@dataclass(frozen=True)
class FunnelResult:
    """The fitted network, the held-out predictions as written, and their metrics."""

    network: Network
    predictions: DataFrame
    metrics: dict[str, Any]


def train_funnel(
    sessions: DataFrame,
    seed: int = SEED,
    share: float = HELD_OUT_SHARE,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> FunnelFit:
    """Split the labelled sessions and fit on the available features, binning floats at the training quartiles."""
    features = available_features(sessions)
    split = assign_holdout(
        filter_labelled(sessions).select(KEY, *features, LABEL), share, seed
    )
    bin_edges = compute_float_edges(split.where("NOT held_out"), features)
    binned = with_bins(split, bin_edges)
    counts = count_patterns(binned, [*features, LABEL, "held_out"])
    network = fit_funnel(counts.where("NOT held_out"), features, prior_weight)
    return FunnelFit(
        network, bin_edges, binned.where("held_out"), counts.frame.where("held_out")
    )


def run_funnel_network(
    sessions: DataFrame,
    output: str,
    seed: int = SEED,
    share: float = HELD_OUT_SHARE,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> FunnelResult:
    """Train the funnel network, score the held-out sessions and evaluate the predictions.

    Overwrites these outputs: the held-out predictions and their metrics, the intent table as long and wide CSV, the
    network with its bin edges, and the quarantined sessions without a valid label.
    """
    spark = sessions.sparkSession
    fit = train_funnel(sessions, seed, share, prior_weight)

    def evaluate() -> FunnelResult:
        predictions = write_csv(fit.predictions(), predictions_path(output))
        return FunnelResult(
            fit.network, predictions, report_quality(predictions, output)
        )

    result, *_ = run_concurrently(
        spark,
        evaluate,
        lambda: export_tables(fit.network, [LABEL], output),
        lambda: save_network(fit.network, model_path(output), fit.edges),
        lambda: write_document(spark, fit.edges, edges_path(output)),
        lambda: quarantine_unlabelled(sessions, output),
    )
    return result
