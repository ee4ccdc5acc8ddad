"""Queries that score sessions with Bayesian networks and intent tables, and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.probability import round_for_comparison, predicted_class
from funnelcast.functions.states import is_finite
from funnelcast.jobs.drawn_networks import run_attribute_table, run_network_report
from funnelcast.jobs.event_sessions import run_event_sessions
from funnelcast.jobs.funnel_network import run_funnel_network
from funnelcast.operators.discretize import compute_quantile_edges, with_bins
from funnelcast.operators.graphs import get_nodes
from funnelcast.operators.inference import (
    missing_feature_posteriors,
    score,
    single_state_posteriors,
)
from funnelcast.operators.intent_table import fit_intent_table, score_held_out
from funnelcast.operators.network import (
    Network,
    count_patterns,
    fit_funnel,
    fit_network,
)
from funnelcast.operators.scenarios import (
    compute_flag_effects,
    evaluate_interventions,
    explain_scores,
    score_scenarios,
)
from funnelcast.operators.selection import top_sessions
from funnelcast.operators.sessions import complete, filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.operators.states import aggregate_by_state
from funnelcast.plans.storage import unique_folder_path
from funnelcast.queries.preparation import FLOAT_BINS
from funnelcast.schema import BEHAVIOUR_EDGES, KEY, LABEL, SIGNALS
from funnelcast.sources.sessions import read_sessions
from funnelcast.sources.tables import read_table, table_path

FOLLOW_UPS_PER_SHOP = 20


def funnel_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a funnel network on the training split and predict purchase probability for held-out web sessions."""
    sessions = read_sessions(spark, table_path(data_dir, "web_sessions"))
    return run_funnel_network(
        sessions, unique_folder_path(spark, "funnel-network")
    ).predictions


def event_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event log by user and day, and predict purchase probability for held-out sessions."""
    events = read_table(spark, data_dir, "events")
    customers = read_table(spark, data_dir, "customer")
    return run_event_sessions(
        events, customers, unique_folder_path(spark, "event-sessions")
    )


def attribute_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the behaviour network's high and low intent posteriors given each individual attribute value."""
    return run_attribute_table(
        read_table(spark, data_dir, "behaviour_sessions"),
        unique_folder_path(spark, "attribute-table"),
    )


def explicit_network_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the behaviour network's confusion matrix and classification metrics on held-out sessions."""
    return run_network_report(
        read_table(spark, data_dir, "behaviour_sessions"),
        unique_folder_path(spark, "network-report"),
    )


def score_full_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out sessions that have no missing signals using an intent table lookup."""
    split = assign_holdout(
        complete(read_table(spark, data_dir, "web_sessions")).select(
            KEY, *SIGNALS, LABEL
        )
    )
    return score_held_out(split).selectExpr(KEY, "p_intent", f"{LABEL} AS y")


def score_with_binned_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out sessions with an intent table that adds dwell time and cart value bins fitted on training rows."""
    parents = [*SIGNALS, *FLOAT_BINS]
    sessions = complete(read_table(spark, data_dir, "web_sessions")).where(
        " AND ".join(map(is_finite, FLOAT_BINS))
    )
    split = assign_holdout(sessions.select(KEY, *parents, LABEL))
    binned = with_bins(
        split, compute_quantile_edges(split.where("NOT held_out"), list(FLOAT_BINS))
    )
    scored = score_held_out(binned, parents).withColumnsRenamed(FLOAT_BINS)
    return scored.selectExpr(KEY, *FLOAT_BINS.values(), f"{LABEL} AS y", "p_intent")


def score_missing_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every web session with the funnel network, marginalizing over missing signals."""
    sessions, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    missing_count_expr = " + ".join(f"IF({name} IS NULL, 1, 0)" for name in SIGNALS)
    return score(network, sessions, counts).selectExpr(
        KEY, f"{missing_count_expr} AS missing_signals", "p_intent"
    )


def score_explicit_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every behaviour session with the network that models intent as a cause of behaviour."""
    sessions = read_table(spark, data_dir, "behaviour_sessions")
    counts = count_patterns(sessions, sorted(get_nodes(BEHAVIOUR_EDGES)))
    scored = (
        score(fit_network(counts, BEHAVIOUR_EDGES), sessions, counts.frame)
        .select(KEY, "p_intent")
        .distinct()
    )
    return scored.selectExpr(
        "*", f"{predicted_class(round_for_comparison('p_intent'))} AS y_pred"
    )


def missing_signal_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior distribution of each missing signal given the session's observed signals."""
    sessions, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    return missing_feature_posteriors(network, sessions, counts).select(
        KEY, "feature", "state", "prob"
    )


def funnel_attribute_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the funnel network's purchase probability given a single signal with the observed purchase rate."""
    _, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    observed = aggregate_by_state(
        filter_labelled(counts), SIGNALS, sessions="n", purchases=f"n * {LABEL}"
    )
    joined = single_state_posteriors(network).join(
        observed.hint("merge"), ["feature", "state"]
    )
    return joined.selectExpr(
        "* EXCEPT (purchases)", "purchases / sessions AS observed_rate"
    )


def session_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's score and the signal with the largest leave-one-out effect on it."""
    sessions, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    return explain_scores(network, sessions, counts).select(
        KEY, "p_intent", "top_feature", "top_state", "p_without"
    )


def what_if_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all sessions under each what-if scenario and summarize the score changes."""
    _, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    return score_scenarios(
        network, counts, read_table(spark, data_dir, "what_if_scenarios")
    )


def intervention_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how intervening on each scenario's signals affects downstream funnel stages and, in turn, purchases."""
    _, _, network = _fit_funnel_on_all_sessions(spark, data_dir)
    return evaluate_interventions(
        network, read_table(spark, data_dir, "what_if_scenarios")
    )


def toggle_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score change across complete sessions when each flag is toggled from 0 to 1."""
    return compute_flag_effects(
        fit_intent_table(complete(read_table(spark, data_dir, "web_sessions")))
    )


def top_sessions_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's 20 highest-scoring sessions without a purchase, for follow-up offers."""
    sessions, counts, network = _fit_funnel_on_all_sessions(spark, data_dir)
    candidates = score(
        network, sessions.where(f"shop_id IS NOT NULL AND {LABEL} = 0"), counts
    )
    top_candidates = top_sessions(candidates, ["shop_id"], FOLLOW_UPS_PER_SHOP)
    return top_candidates.selectExpr("shop_id", "rank AS shop_rank", KEY, "p_intent")


def _fit_funnel_on_all_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Network]:
    """Return all web sessions, their pattern counts, and a funnel network fitted on the labelled sessions."""
    sessions = read_table(spark, data_dir, "web_sessions")
    counts = count_patterns(sessions)
    return sessions, counts.frame, fit_funnel(counts)
