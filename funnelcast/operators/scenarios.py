"""What-if analysis of how scores change when evidence is overridden, toggled or masked.

Most functions condition on modified evidence to show what a model would predict. Only ``evaluate_interventions``
propagates a change down the graph to estimate its effect, assuming the edges are causal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.probability import round_for_comparison, predicted_class
from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    alias_expressions,
    quote_identifier,
    text,
    string_array_literal,
)
from funnelcast.functions.states import stack_feature_states, stack_rows
from funnelcast.operators.inference import (
    UNINFORMED_SCORE,
    prior_queries,
    evidence_columns,
    marginals,
    score_patterns,
    with_scores,
)
from funnelcast.operators.network import Network
from funnelcast.plans.expansion import expand_by_column_set, repartition_across_cores
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import FLAGS, SIGNALS


def score_scenarios(
    network: Network, counts: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Compute mean session scores before and after each ``scenario_id``, and count sessions that change class.

    A scenario has one column per feature, holding an override for all sessions or null to keep the original value.
    """
    features = network.layout.features
    override_names_sql = ", ".join(
        f"IF({quote_identifier(name)} IS NULL, NULL, {text(name)})" for name in features
    )
    overrides = materialize(
        scenarios.selectExpr(
            "scenario_id",
            f"array_compact(array({override_names_sql})) AS _forced",
            "struct(*) AS _values",
        )
    )
    scenario_counts = lookup_join(
        expand_by_column_set(
            repartition_across_cores(counts), overrides.frame, "_forced"
        ),
        overrides,
        ["_forced"],
        "inner",
    )
    override_exprs = [
        f"coalesce(_values.{name}, {name}) AS {name}"
        for name in quote_identifiers(features)
    ]
    scores = score_patterns(
        network,
        counts.select(*quote_identifiers(features)).union(
            scenario_counts.selectExpr(*override_exprs)
        ),
    )
    with_baseline = with_scores(scenario_counts, scores).selectExpr(
        "scenario_id", "n", "p_intent AS p_before", *override_exprs
    )
    class_before = predicted_class(round_for_comparison("p_before"))
    class_after = predicted_class(round_for_comparison("p_intent"))
    return (
        with_scores(with_baseline, scores)
        .groupBy("scenario_id")
        .agg(
            *alias_expressions(
                sessions="sum(n)",
                mean_before="sum(n * p_before) / sum(n)",
                mean_after="sum(n * p_intent) / sum(n)",
                crossed_up=f"sum(IF({class_after} > {class_before}, n, 0))",
                crossed_down=f"sum(IF({class_after} < {class_before}, n, 0))",
            )
        )
    )


def evaluate_interventions(network: Network, scenarios: DataFrame) -> DataFrame:
    """Compute marginal probabilities before and after intervention per ``scenario_id``, ``node`` and ``state``.

    An intervention fixes a feature's value regardless of its parents and leaves all other CPTs unchanged.
    ``p_after`` is null for every row of a scenario that sets an unknown state.
    """
    layout = network.layout
    query_keys = [*evidence_columns(layout, scenarios), "node_no"]
    nodes = scenarios.selectExpr(
        "*", f"explode(sequence(0, {len(layout.features)})) AS node_no"
    )
    before = layout.decode(marginals(network, prior_queries(layout)))
    after = marginals(
        network, nodes.select(*quote_identifiers(query_keys)).distinct(), forced=True
    )
    before, after = (
        materialize(joint.selectExpr("* EXCEPT (_p0, _p1)", f"_p0 + _p1 AS {name}"))
        for joint, name in ((before, "p_before"), (after, "p_after"))
    )
    # A fixed feature's other states have no row and default to 0. Scenarios with unknown values have no rows at all.
    valid_queries = after.view(
        after.frame.selectExpr(
            *quote_identifiers(query_keys), "0D AS _ruled_out"
        ).distinct()
    )
    states = lookup_join(nodes, before, [*layout.by, "node_no"], "inner")
    return lookup_join(
        lookup_join(states, after, [*query_keys, "state_no"]), valid_queries, query_keys
    ).selectExpr(
        "scenario_id",
        f"{string_array_literal(layout.variables)}[node_no] AS node",
        "state",
        "p_before",
        "coalesce(p_after, _ruled_out) AS p_after",
    )


def compute_flag_effects(
    table: DataFrame, flags: Sequence[str] = FLAGS, parents: Sequence[str] = SIGNALS
) -> DataFrame:
    """Compute mean scores with each flag on and off, and their difference, weighted by the intent table's counts.

    Combinations that differ only in that flag are grouped together, so each group contains both scores.
    """
    masked_parents = {
        name: f"IF(feature = {text(name)}, NULL, {quote_identifier(name)})"
        for name in parents
    }

    def score_expr(state: int) -> str:
        return f"coalesce(max(IF(state = '{state}', p_intent, NULL)), {double(UNINFORMED_SCORE)})"

    def flag_summary_sql(flag: str) -> str:
        weight = f"IF(feature = {text(flag)}, n, 0)"
        means = (
            f"try_divide(sum({weight} * {score}), sum({weight}))"
            for score in ("p_on", "p_off")
        )
        return ", ".join([f"coalesce(sum({weight}), 0)", *means])

    return (
        table.selectExpr("*", stack_feature_states(table.schema, flags))
        .groupBy("feature", *alias_expressions(**masked_parents))
        .agg(*alias_expressions(n="sum(n)", p_on=score_expr(1), p_off=score_expr(0)))
        .selectExpr(
            stack_rows(
                {flag: flag_summary_sql(flag) for flag in flags},
                "flag",
                "sessions",
                "mean_on",
                "mean_off",
            )
        )
        .selectExpr(
            "flag AS feature",
            "sessions",
            "mean_on",
            "mean_off",
            "mean_on - mean_off AS effect",
        )
    )


def explain_scores(
    network: Network, sessions: DataFrame, patterns: DataFrame | None = None
) -> DataFrame:
    """Add ``p_intent`` and the observed feature with the largest leave-one-out effect, breaking ties by name.

    ``top_feature`` and ``top_state`` identify the feature and its value; ``p_without`` is the score with it masked.
    Sessions with no observed features, or with a value unseen in training, are dropped.
    """
    layout = network.layout
    columns = evidence_columns(layout, sessions)
    features = [name for name in columns if name not in layout.by]
    evidence = materialize(
        (sessions if patterns is None else patterns)
        .select(*quote_identifiers(columns))
        .distinct()
    )

    def mask_each_feature(df: DataFrame, *passthrough_cols: str) -> DataFrame:
        masked_exprs = (
            f"IF(feature = {text(name)}, NULL, {quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        )
        observed = df.selectExpr("*", stack_feature_states(df.schema, features)).where(
            "state IS NOT NULL"
        )
        return observed.selectExpr(*masked_exprs, *passthrough_cols)

    scores = score_patterns(
        network, evidence.frame.union(mask_each_feature(evidence.frame))
    )
    baseline = lookup_join(evidence.frame, scores, columns, "inner").selectExpr(
        "*", "struct(*) AS _whole"
    )
    sort_key = (
        f"struct(-{round_for_comparison('abs(p_intent - _whole.p_intent)')}, feature)"
    )
    explanation_expr = (
        "struct(feature AS top_feature, state AS top_state, p_intent AS p_without)"
    )
    explanations = (
        lookup_join(
            mask_each_feature(baseline, "_whole", "feature", "state"), scores, columns
        )
        .groupBy("_whole")
        .agg(*alias_expressions(_reason=f"min_by({explanation_expr}, {sort_key})"))
        .selectExpr("_whole.*", "_reason.*")
    )
    return lookup_join(sessions, materialize(explanations), columns, "inner")
