"""Export the probability tables of selected funnel network nodes for analysts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.operators.discretize import compute_float_edges, with_bins
from funnelcast.operators.network import count_patterns, fit_funnel, get_parents
from funnelcast.operators.sessions import available_features, filter_labelled
from funnelcast.schema import FUNNEL_PRIOR_WEIGHT, LABEL
from funnelcast.sources.networks import export_tables, read_exported_fields


def run_node_export(
    sessions: DataFrame,
    output: str,
    nodes: Sequence[str] | None = None,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> DataFrame:
    """Fit the funnel on all labelled sessions and overwrite the wide and long CSV tables of ``nodes`` (default: all).

    Returns the fields read back from the exported files. Files for other nodes are left unchanged.
    """
    features = available_features(sessions)
    variables = [*features, LABEL]
    nodes = nodes or variables
    if unknown := [node for node in nodes if node not in variables]:
        raise ValueError(
            f"The network has no node named {', '.join(unknown)}; it has {', '.join(variables)}."
        )
    training = filter_labelled(sessions).select(*variables)
    counts = count_patterns(
        with_bins(training, compute_float_edges(training, features)), variables
    )
    network = fit_funnel(counts, features, prior_weight)
    export_tables(network, nodes, output, alphabetical=True)
    parent_counts = {node: len(get_parents(network.layout, node)) for node in nodes}
    return read_exported_fields(sessions.sparkSession, parent_counts, output)
