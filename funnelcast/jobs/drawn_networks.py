"""Fit and report on custom Bayesian networks, defined by a single edge list or a table of proposed graphs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelcast.functions.probability import round_for_comparison
from funnelcast.jobs.reporting import logger, report_metrics, set_aside
from funnelcast.operators.graphs import (
    Edge,
    validate_graphs,
    counts_per_graph,
    get_nodes,
    select_valid_graphs,
)
from funnelcast.operators.inference import score, single_state_posteriors
from funnelcast.operators.metrics import (
    classification_report,
    histogram_from_counts,
    round_metrics,
)
from funnelcast.operators.network import (
    Network,
    count_patterns,
    fit_graphs,
    fit_network,
    format_cpts,
)
from funnelcast.operators.sessions import filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.plans.actions import run_concurrently
from funnelcast.schema import (
    BEHAVIOUR_EDGES,
    CUSTOM_GRAPH_PRIOR_WEIGHT,
    KEY,
    LABEL,
    SEED,
)
from funnelcast.sources.files import write_csv, write_document

MODEL_NAME = "BayesNet"
ATTRIBUTE_DECIMALS = 2


@dataclass(frozen=True)
class CustomNetworkFit:
    """A fitted network, the pattern counts of the held-out sessions, and the columns excluded from the graph."""

    network: Network
    held_out_counts: DataFrame
    left_out: list[str]


def train_custom_network(
    sessions: DataFrame,
    edges: Sequence[Edge],
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
    seed: int = SEED,
) -> CustomNetworkFit:
    """Split the labelled sessions and fit the network on the training set."""
    nodes = get_nodes(edges)
    if LABEL not in nodes:
        raise ValueError(
            f"No edge names '{LABEL}', so the network could say nothing about it."
        )
    excluded_cols = [name for name in sessions.columns if name not in {*nodes, KEY}]
    counts = count_patterns(
        assign_holdout(filter_labelled(sessions), seed=seed),
        [*sorted(nodes), "held_out"],
    )
    network = fit_network(counts.where("NOT held_out"), edges, prior_weight)
    return CustomNetworkFit(network, counts.frame.where("held_out"), excluded_cols)


def build_attribute_table(network: Network) -> DataFrame:
    """Return the probabilities of high and low intent given each attribute value alone, formatted for reporting."""
    return single_state_posteriors(network).selectExpr(
        "feature AS attribute",
        "CASE state WHEN '0' THEN 'No' WHEN '1' THEN 'Yes' ELSE state END AS attribute_value",
        f"bround({round_for_comparison('p_intent')}, {ATTRIBUTE_DECIMALS}) AS intent_high",
        f"bround({round_for_comparison('1 - p_intent')}, {ATTRIBUTE_DECIMALS}) AS intent_low",
    )


def run_attribute_table(
    sessions: DataFrame,
    output: str,
    edges: Sequence[Edge] = BEHAVIOUR_EDGES,
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
    seed: int = SEED,
) -> DataFrame:
    """Fit the network, write its conditional probability tables, and write and return its attribute table."""
    fit = train_custom_network(sessions, edges, prior_weight, seed)
    _report_excluded_columns(fit, output)
    attributes, _ = run_concurrently(
        sessions.sparkSession,
        lambda: write_csv(
            build_attribute_table(fit.network), f"{output}/attributes.csv"
        ),
        lambda: write_csv(format_cpts(fit.network), f"{output}/tables.csv"),
    )
    return attributes


def run_network_report(
    sessions: DataFrame,
    output: str,
    edges: Sequence[Edge] = BEHAVIOUR_EDGES,
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
    seed: int = SEED,
) -> DataFrame:
    """Fit the network, write its attribute table, and write and return its metrics on the held-out sessions."""
    fit = train_custom_network(sessions, edges, prior_weight, seed)
    _report_excluded_columns(fit, output)

    def evaluate() -> DataFrame:
        scored_df = score(fit.network, fit.held_out_counts).selectExpr(
            "p_intent", "n", f"n * {LABEL} AS positives"
        )
        report = round_metrics(classification_report(histogram_from_counts(scored_df)))
        summary = write_csv(
            report.selectExpr(f"'{MODEL_NAME}' AS model", "*"), f"{output}/summary.csv"
        )
        report_metrics(summary, "Held-out metrics", output)
        return summary

    summary, _ = run_concurrently(
        sessions.sparkSession,
        evaluate,
        lambda: write_csv(
            build_attribute_table(fit.network), f"{output}/attributes.csv"
        ),
    )
    return summary


def run_proposed_graphs(
    sessions: DataFrame,
    edges: DataFrame,
    output: str,
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
) -> Network:
    """Fit every valid graph in an edge table.

    Quarantines invalid graphs with their rejection reasons and writes the features excluded from each valid graph.
    """
    spark = sessions.sparkSession
    graphs, counts = run_concurrently(
        spark,
        lambda: validate_graphs(edges),
        lambda: count_patterns(filter_labelled(sessions)),
    )
    rejected_df = graphs.frame.where("problem IS NOT NULL").select(
        "graph_id", "problem"
    )
    excluded_df = select_valid_graphs(graphs, "left_out").frame.selectExpr(
        "graph_id", "explode(left_out) AS feature"
    )
    networks, *_ = run_concurrently(
        spark,
        lambda: fit_graphs(
            counts_per_graph(counts.frame, graphs), graphs, prior_weight=prior_weight
        ),
        lambda: set_aside(rejected_df, "unusable graphs", f"{output}/refused_graphs"),
        lambda: write_csv(excluded_df, f"{output}/left_out.csv"),
    )
    return networks


def _report_excluded_columns(fit: CustomNetworkFit, output: str) -> None:
    logger.info("Features left out of the graph: %s", ", ".join(fit.left_out) or "none")
    write_document(
        fit.held_out_counts.sparkSession, fit.left_out, f"{output}/left_out.json"
    )
