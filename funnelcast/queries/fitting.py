"""Queries to fit conditional probability tables (CPTs) and Bayesian networks, and to learn network structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.drawn_networks import run_proposed_graphs
from funnelcast.jobs.incremental import IncrementalIntentTable
from funnelcast.jobs.node_export import run_node_export
from funnelcast.operators.expectation_maximization import refit_with_missing
from funnelcast.operators.exported_tables import STATE_COLUMN
from funnelcast.operators.graphs import validate_graphs, get_nodes, relations_to_target
from funnelcast.operators.information import (
    feature_mutual_information,
    pairwise_mutual_information,
)
from funnelcast.operators.intent_table import fit_intent_table
from funnelcast.operators.network import (
    count_patterns,
    build_dense_cpts,
    fit_funnel,
    fit_network,
    to_long_format,
    format_cpts,
)
from funnelcast.operators.sessions import complete, filter_labelled
from funnelcast.operators.structure import learn_graph, select_parents
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import Materialized, materialize, unique_folder_path
from funnelcast.schema import BEHAVIOUR_EDGES, FUNNEL_STEPS, LABEL, SIGNALS
from funnelcast.sources.files import write_csv
from funnelcast.sources.literals import literal_table
from funnelcast.sources.networks import export_long_table, export_tables
from funnelcast.sources.outputs import long_table_path
from funnelcast.sources.tables import read_table
from funnelcast.sources.wide_tables import wide_lines


def fit_funnel_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the funnel network, export the CPTs for intent and the first funnel step, and return all CPT cells."""
    network = fit_funnel(_labelled_counts(spark, data_dir))
    export_tables(
        network, [LABEL, FUNNEL_STEPS[0]], unique_folder_path(spark, "funnel-tables")
    )
    return format_cpts(network)


def node_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each funnel node's CPT as wide and long CSV files, then read them back field by field."""
    return run_node_export(
        read_table(spark, data_dir, "web_sessions"),
        unique_folder_path(spark, "node-tables"),
    )


def fit_custom_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the predefined behaviour network, in which intent has a child node, and return all CPT cells."""
    sessions = filter_labelled(read_table(spark, data_dir, "behaviour_sessions"))
    counts = count_patterns(sessions, sorted(get_nodes(BEHAVIOUR_EDGES)))
    return format_cpts(fit_network(counts, BEHAVIOUR_EDGES))


def fit_supplied_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each valid analyst-proposed graph and return all CPT cells."""
    sessions = read_table(spark, data_dir, "web_sessions")
    edges = read_table(spark, data_dir, "network_edges")
    return format_cpts(
        run_proposed_graphs(
            sessions, edges, unique_folder_path(spark, "proposed-graphs")
        )
    )


def em_fit_missing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the funnel CPTs with ten expectation-maximization iterations, including sessions with missing signals."""
    counts = _labelled_counts(spark, data_dir)
    return format_cpts(refit_with_missing(fit_funnel(counts), counts.frame)).drop("n")


def intent_cpt_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dense intent CPT with per-cell session counts, including unobserved signal combinations."""
    cells = build_dense_cpts(fit_funnel(_labelled_counts(spark, data_dir)), LABEL)
    long_df = to_long_format(cells, LABEL, SIGNALS, keep=["combination_no", "n"])
    output_df = long_df.select("combination_no", STATE_COLUMN, *SIGNALS, "n", "prob")
    return write_csv(
        output_df, long_table_path(unique_folder_path(spark, "intent-table"), LABEL)
    )


def cpt_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted intent CPT as wide-format CSV lines."""
    return wide_lines(
        build_dense_cpts(fit_funnel(_labelled_counts(spark, data_dir)), LABEL), LABEL
    )


def cpt_no_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the intent CPT of a network with no edges, which reduces to the smoothed purchase rate."""
    counts = count_patterns(
        filter_labelled(read_table(spark, data_dir, "web_sessions")), [LABEL]
    )
    return export_long_table(
        fit_funnel(counts, features=[]), LABEL, unique_folder_path(spark, "root-table")
    )


def intent_cpt_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one intent CPT per shop, smoothed over that shop's own state space."""
    sessions = complete(
        read_table(spark, data_dir, "web_sessions"), [*SIGNALS, "shop_id"]
    )
    cpt = fit_intent_table(sessions, by=["shop_id"])
    return cpt.selectExpr(
        "* EXCEPT (q, p_intent)", "CAST(q AS BIGINT) AS q", "p_intent"
    )


def intent_cpt_many_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse intent CPT (observed cells only) with shop, campaign and page views as additional parents."""
    sessions = filter_labelled(read_table(spark, data_dir, "web_sessions"))
    return fit_intent_table(sessions, ["shop_id", "campaign", "page_views", *SIGNALS])


def intent_cpt_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all daily loads into a persisted intent CPT and return the result."""
    cpt = IncrementalIntentTable(spark, unique_folder_path(spark, "incremental-table"))
    cpt.catch_up(read_table(spark, data_dir, "web_sessions"))
    return cpt.read()


def select_intent_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the parents of intent by forward selection on likelihood and return them in selection order."""
    steps = select_parents(_complete_counts(spark, data_dir), SIGNALS)
    rows = [(index, *step) for index, step in enumerate(steps)]
    return literal_table(spark, rows, "step INT, added_signal STRING, log_score DOUBLE")


def learn_network_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a graph from the complete sessions and return its edges for comparison with the predefined funnel."""
    edges = learn_graph(_complete_counts(spark, data_dir), [*SIGNALS, LABEL])
    return literal_table(spark, edges, "parent_node STRING, child_node STRING")


def network_structure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each signal's relation to intent in each valid proposed graph, with its observed mutual information."""
    graphs, mutual_information = run_concurrently(
        spark,
        lambda: validate_graphs(read_table(spark, data_dir, "network_edges")),
        lambda: materialize(
            feature_mutual_information(
                _labelled_counts(spark, data_dir).frame, SIGNALS, weight="n"
            )
        ),
    )
    return lookup_join(
        relations_to_target(graphs), mutual_information, ["feature"]
    ).selectExpr("graph_id", "feature", "relation", "coalesce(mi_bits, 0D) AS mi_bits")


def observed_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by mutual information with intent in the observed sessions."""
    sessions = filter_labelled(read_table(spark, data_dir, "web_sessions"))
    return feature_mutual_information(
        sessions, [*SIGNALS, "logged_in", "page_views", "campaign", "shop_id"]
    )


def signal_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise mutual information between signals to check the graph's independence assumptions."""
    return pairwise_mutual_information(_labelled_counts(spark, data_dir).frame, SIGNALS)


def _labelled_counts(spark: SparkSession, data_dir: str) -> Materialized:
    return count_patterns(filter_labelled(read_table(spark, data_dir, "web_sessions")))


def _complete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_patterns(complete(read_table(spark, data_dir, "web_sessions"))).frame
