"""Exact inference on fitted Bayesian networks using joins and aggregations.

Sessions with identical evidence have identical posteriors, so evidence patterns are deduplicated before inference.
The cost scales with the number of patterns and states rather than the number of sessions, which are only involved
in one final lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    join_identifiers,
    alias_expressions,
    quote_identifier,
    string_array,
    string_array_literal,
)
from funnelcast.functions.states import to_state_string
from funnelcast.operators.elimination import sum_out
from funnelcast.operators.layout import TARGET_STATES, UNKNOWN_STATE, NetworkLayout
from funnelcast.operators.network import Network
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import Materialized, materialize

UNINFORMED_SCORE = 1 / len(TARGET_STATES)

# Policies for values unseen in training: return the uniform score, treat the value as missing, or fail the job.
UNKNOWN_POLICIES = ("uniform", "missing", "error")


def score(
    network: Network,
    sessions_df: DataFrame,
    patterns_df: DataFrame | None = None,
    on_unknown: str = "uniform",
) -> DataFrame:
    """Add ``p_intent``: the probability that the target is 1, given the session's non-null features.

    Null or absent features are marginalized out, other columns are ignored, and the label is never used as evidence.
    Pass ``patterns_df`` to avoid an extra scan if a table covering all the sessions' evidence is already available.
    """
    columns = evidence_columns(network.layout, sessions_df)
    evidence_df = (sessions_df if patterns_df is None else patterns_df).select(
        *quote_identifiers(columns)
    )
    return with_scores(sessions_df, score_patterns(network, evidence_df, on_unknown))


def score_patterns(
    network: Network, evidence_df: DataFrame, on_unknown: str = "uniform"
) -> Materialized:
    """Compute ``p_intent`` for each distinct evidence pattern that the network can score."""
    columns = quote_identifiers(evidence_columns(network.layout, evidence_df))
    queries_df = (
        evidence_df.select(*columns)
        .distinct()
        .selectExpr(*columns, "CAST(NULL AS INT) AS node_no")
    )
    return materialize(
        marginals(network, queries_df, on_unknown).selectExpr(
            *columns, "_p1 / (_p0 + _p1) AS p_intent"
        )
    )


def with_scores(df: DataFrame, scores: Materialized) -> DataFrame:
    """Join ``p_intent`` from the output of ``score_patterns``; unmatched rows default to ``UNINFORMED_SCORE``."""
    scored_df = lookup_join(df, scores, scores.frame.columns[:-1])
    return scored_df.selectExpr(
        *quote_identifiers(df.columns),
        f"coalesce(p_intent, {double(UNINFORMED_SCORE)}) AS p_intent",
    )


def missing_feature_posteriors(
    network: Network, sessions_df: DataFrame, patterns_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per session, null ``feature`` and possible ``state``, with the state's posterior ``prob``.

    Sessions with no null features, or with a value unseen in training, produce no rows.
    """
    layout = network.layout
    columns = evidence_columns(layout, sessions_df)
    features = [name for name in layout.features if name in columns]
    has_null_feature = " OR ".join(
        f"{name} IS NULL" for name in quote_identifiers(features)
    )
    evidence_df = (
        (sessions_df if patterns_df is None else patterns_df)
        .where(has_null_feature)
        .select(*quote_identifiers(columns))
        .distinct()
    )
    missing_nodes = ", ".join(
        f"IF({quote_identifier(name)} IS NULL, {layout.position(name)}, NULL)"
        for name in features
    )
    queries_df = evidence_df.selectExpr(
        "*", f"explode(array_compact(array({missing_nodes}))) AS node_no"
    )
    joint_probs = materialize(marginals(network, queries_df))
    totals_df = joint_probs.frame.groupBy(*quote_identifiers(queries_df.columns)).agg(
        *alias_expressions(_total="sum(_p0 + _p1)")
    )
    posteriors_df = layout.decode(
        lookup_join(
            joint_probs.frame, joint_probs.bounding(totals_df), queries_df.columns
        )
    ).selectExpr(
        *quote_identifiers(columns),
        f"{string_array_literal(layout.variables)}[node_no] AS feature",
        "state",
        "(_p0 + _p1) / _total AS prob",
    )
    return lookup_join(
        sessions_df.where(has_null_feature),
        materialize(posteriors_df),
        columns,
        "inner",
    )


def single_state_posteriors(network: Network) -> DataFrame:
    """Return each feature state's marginal probability ``p_state``, and ``p_intent`` given only that state."""
    layout = network.layout
    return layout.decode(
        marginals(
            network, prior_queries(layout).where(f"node_no < {len(layout.features)}")
        )
    ).selectExpr(
        *layout.keys,
        f"{string_array_literal(layout.variables)}[node_no] AS feature",
        "state",
        "_p0 + _p1 AS p_state",
        "_p1 / (_p0 + _p1) AS p_intent",
    )


def evidence_columns(layout: NetworkLayout, df: DataFrame) -> list[str]:
    """Return the columns a posterior depends on: the network's keys and the features present in ``df``."""
    return [*layout.by, *(name for name in layout.features if name in df.columns)]


def prior_queries(layout: NetworkLayout) -> DataFrame:
    """Build a query with no evidence for each variable that has at least one state."""
    nodes_df = layout.table.frame.selectExpr(
        *layout.keys, "posexplode(_widths) AS (node_no, width)"
    )
    return nodes_df.where("width > 0").drop("width")


def marginals(
    network: Network,
    queries_df: DataFrame,
    on_unknown: str = "uniform",
    forced: bool = False,
) -> DataFrame:
    """Compute unnormalized marginals for distinct rows of evidence, each with a nullable query variable ``node_no``.

    Each query yields one row per ``state_no`` of its variable, with the joint probability of that state, the evidence
    and target 0 (``_p0``) or target 1 (``_p1``). If ``forced`` is true, evidence is treated as an intervention rather
    than an observation: it is fixed regardless of its parents, and so carries no information about them.

    Barren nodes (features that are neither queried, observed, nor an ancestor of the target, the query variable or
    any evidence) sum to 1 and are never enumerated.
    """
    layout = network.layout
    target_index = len(network.layout.features)
    columns = quote_identifiers(queries_df.columns)
    encoded_df = layout.encode(
        queries_df, set(layout.features) & set(queries_df.columns)
    )
    valid_df = _handle_unknown_states(
        layout,
        layout.attach(encoded_df, "_widths", "_ancestors", "_heeded"),
        on_unknown,
    )
    is_relevant = f"i = {target_index} OR i <=> node_no OR _evidence[i] IS NOT NULL"
    required_nodes = f"flatten(transform(_ancestors, (above, i) -> IF({is_relevant}, array_append(above, i), array())))"
    observed_nodes = (
        f"filter(sequence(0, {target_index}), i -> _evidence[i] IS NOT NULL)"
    )
    prepared_df = valid_df.where("node_no IS NULL OR _widths[node_no] > 0").selectExpr(
        f"struct({join_identifiers(queries_df.columns)}) AS _question",
        *layout.keys,
        "node_no AS _asked",
        "_widths",
        "_evidence AS _assignment",
        f"array_distinct({required_nodes}) AS _needs",
        f"{observed_nodes if forced else 'CAST(array() AS ARRAY<INT>)'} AS _forced",
    )
    joint_prob_exprs = {
        f"_p{state}": f"sum(IF(_assignment[{target_index}] = {state}, _weight, 0D))"
        for state in TARGET_STATES
    }
    return (
        sum_out(network, prepared_df)
        .groupBy("_question", *alias_expressions(state_no="get(_assignment, _asked)"))
        .agg(*alias_expressions(**joint_prob_exprs))
        .select(
            *(f"_question.{name}" for name in columns), "state_no", *joint_prob_exprs
        )
    )


def _handle_unknown_states(
    layout: NetworkLayout, patterns_df: DataFrame, on_unknown: str
) -> DataFrame:
    """Apply the ``on_unknown`` policy and add ``_evidence``: the ``_assignment`` with unknown states set to null."""
    if on_unknown not in UNKNOWN_POLICIES:
        raise ValueError(
            f"on_unknown must be one of {', '.join(UNKNOWN_POLICIES)}, not '{on_unknown}'."
        )
    values_expr = string_array(
        (
            to_state_string(patterns_df.schema[name])
            if name in patterns_df.columns
            else "NULL"
        )
        for name in layout.features
    )
    known_evidence = f"array(transform(_assignment, number -> IF(number = {UNKNOWN_STATE}, NULL, number)))"
    first_unknown_value = f"get(filter({values_expr}, (value, i) -> _assignment[i] = {UNKNOWN_STATE} AND _heeded[i]), 0)"
    fallback_by_policy = {
        "uniform": "array()",
        "missing": known_evidence,
        "error": f"raise_error('A session has the unknown state ' || {first_unknown_value})",
    }
    case_prefix = f"CASE WHEN _widths IS NULL THEN array() WHEN {first_unknown_value} IS NULL THEN {known_evidence}"
    return patterns_df.selectExpr(
        "*",
        f"explode({case_prefix} ELSE {fallback_by_policy[on_unknown]} END) AS _evidence",
    )
