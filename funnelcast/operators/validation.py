"""Model selection and validation on held-out sessions.

Counts are additive, so every fold, week and prior weight is fitted from a single aggregation of the sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.hashing import NUM_FOLDS, assign_fold
from funnelcast.functions.probability import (
    bdeu,
    combination_count,
    round_for_comparison,
    log_loss,
    squared_error,
)
from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    alias_expressions,
    over,
    text,
)
from funnelcast.functions.states import stack_feature_states
from funnelcast.operators import metrics
from funnelcast.operators.graphs import counts_per_graph
from funnelcast.operators.inference import score
from funnelcast.operators.intent_table import count_labels
from funnelcast.operators.network import count_patterns, fit_graphs
from funnelcast.plans.joins import lookup_join, with_scalar_columns
from funnelcast.plans.ordering import CUMULATIVE_FRAME, with_running_totals
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import CUSTOM_GRAPH_PRIOR_WEIGHT, LABEL, SEED, SIGNALS

PRIOR_WEIGHTS = (0.1, 1.0, 10.0, 100.0, 1000.0)
GRAPH_LOSS_DECIMALS = 9


def sweep_prior_weights(
    sessions: DataFrame,
    weights: Sequence[float] = PRIOR_WEIGHTS,
    parents: Sequence[str] = SIGNALS,
) -> DataFrame:
    """Compute the intent table's losses on ``held_out`` complete sessions for each prior weight and flag the best."""
    counts = materialize(
        sessions.groupBy(*quote_identifiers(parents)).agg(
            *alias_expressions(
                train_n="count_if(NOT held_out)",
                train_positives=f"count_if(NOT held_out AND {LABEL} = 1)",
                positives=f"count_if(held_out AND {LABEL} = 1)",
                negatives=f"count_if(held_out AND {LABEL} = 0)",
            )
        )
    )
    cardinality = counts.frame.where("train_n > 0").selectExpr(
        f"{combination_count(parents)} AS q"
    )
    return (
        with_scalar_columns(counts.frame, cardinality)
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(double, sorted(set(weights))))})) AS prior_weight",
        )
        .selectExpr(
            "*", f"{bdeu('train_positives', 'train_n', 'q', 'prior_weight')} AS score"
        )
        .groupBy("prior_weight")
        .agg(
            *alias_expressions(
                sessions=metrics.ROWS, log_loss=metrics.LOG_LOSS, brier=metrics.BRIER
            )
        )
        .selectExpr(
            "*",
            f"row_number() OVER (ORDER BY {round_for_comparison('log_loss')}, prior_weight) = 1 AS is_best",
        )
    )


def cross_validate(
    sessions: DataFrame,
    parents: Sequence[str] = SIGNALS,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each non-empty fold of complete sessions with an intent table fitted on the other folds."""
    with_folds = sessions.selectExpr(
        "*", f"{assign_fold(folds=num_folds, seed=seed)} AS fold"
    )
    counts = materialize(count_labels(with_folds, [*parents, "fold"]))
    cardinalities = (
        _state_rows(counts, parents, "fold")
        .groupBy("feature", "state")
        .agg(*alias_expressions(found_in="collect_set(fold)"))
        .selectExpr(
            "feature",
            f"explode(filter(sequence(0, {num_folds - 1}), fold -> found_in != array(fold))) AS fold",
        )
        .groupBy("fold")
        .agg(*alias_expressions(q=_combination_count_expr(parents, "sum({})")))
    )
    train_count_exprs = (
        f"sum({name}) {over(parents)} - {name} AS train_{name}"
        for name in ("n", "positives")
    )
    scored = lookup_join(
        counts.frame.selectExpr("*", *train_count_exprs),
        counts.bounding(cardinalities),
        ["fold"],
    ).selectExpr("*", f"{bdeu('train_positives', 'train_n', 'q')} AS p_intent")
    # Scores are rounded for ranking only. Losses use the unrounded scores, which can be very close to 0.
    loss_args = ("p_intent", "positives", "n - positives")
    histogram = metrics.histogram_from_counts(
        scored,
        ["fold"],
        loss=f"sum({log_loss(*loss_args)})",
        error=f"sum({squared_error(*loss_args)})",
    )
    return metrics.summarize_histogram(
        histogram,
        ["fold"],
        sessions=metrics.ROWS,
        log_loss=f"sum(loss) / {metrics.ROWS}",
        brier=f"sum(error) / {metrics.ROWS}",
        auroc=metrics.AUROC,
    )


def backtest_weekly(sessions: DataFrame, parents: Sequence[str] = SIGNALS) -> DataFrame:
    """Evaluate each week of complete sessions with an intent table fitted on the data available as of its Monday.

    A session enters the training set on the first Monday that is after its start and on or after its ``loaded_on``.
    Training counts are running totals over those Mondays, so each window holds one row per week.
    """
    with_weeks = sessions.where("started_at IS NOT NULL").selectExpr(
        "*",
        "date_sub(next_day(started_at, 'Monday'), 7) AS week_start",
        "greatest(next_day(started_at, 'Monday'), next_day(date_sub(loaded_on, 1), 'Monday')) AS known_from",
    )
    counts = materialize(
        count_labels(with_weeks, [*parents, "week_start", "known_from"])
    )
    stack_expr = """stack(2, week_start, positives, n - positives, 0L, 0L, known_from, 0L, 0L, n, positives)
        AS (week_start, positives, negatives, new_n, new_positives)"""
    weekly = (
        counts.frame.selectExpr(*quote_identifiers(parents), stack_expr)
        .groupBy(*quote_identifiers(parents), "week_start")
        .agg(
            *alias_expressions(
                **{
                    name: f"sum({name})"
                    for name in ("positives", "negatives", "new_n", "new_positives")
                }
            )
        )
    )
    new_states = (
        _state_rows(counts, parents, "known_from")
        .groupBy("feature", "state")
        .agg(*alias_expressions(week_start="min(known_from)"))
    )
    global_window = over([], "week_start", CUMULATIVE_FRAME)
    train_totals = (
        weekly.select("week_start", "new_n")
        .unionByName(new_states, allowMissingColumns=True)
        .groupBy("week_start")
        .agg(
            *alias_expressions(
                train_rows=f"sum(sum(new_n)) {global_window}",
                q=_combination_count_expr(parents, f"sum(sum({{}})) {global_window}"),
            )
        )
    )
    parent_window = over(parents, "week_start", CUMULATIVE_FRAME)
    with_train_counts = weekly.selectExpr(
        "*",
        *(
            f"sum(new_{name}) {parent_window} AS train_{name}"
            for name in ("n", "positives")
        ),
    )
    return (
        lookup_join(with_train_counts, counts.bounding(train_totals), ["week_start"])
        .where("train_rows > 0 AND positives + negatives > 0")
        .selectExpr("*", f"{bdeu('train_positives', 'train_n', 'q')} AS score")
        .groupBy("week_start", "train_rows")
        .agg(
            *alias_expressions(
                sessions=metrics.ROWS,
                unseen="sum(IF(train_n = 0, positives + negatives, 0))",
                mean_pred=metrics.MEAN_SCORE,
                emp_rate=metrics.POSITIVE_RATE,
                brier=metrics.BRIER,
            )
        )
    )


def rank_graphs(
    sessions: DataFrame,
    graphs: Materialized,
    features: Sequence[str] = SIGNALS,
    prior_weight: float = CUSTOM_GRAPH_PRIOR_WEIGHT,
) -> DataFrame:
    """Fit each usable graph on the training sessions, compute its ``held_out`` losses and rank it by log loss."""
    counts = counts_per_graph(
        count_patterns(sessions, [*features, LABEL, "held_out"]).frame, graphs, features
    )
    networks = fit_graphs(counts.where("NOT held_out"), graphs, features, prior_weight)
    losses = (
        score(networks, counts.frame.where("held_out"))
        .selectExpr(
            "graph_id",
            "p_intent AS score",
            f"n * {LABEL} AS positives",
            f"n * (1 - {LABEL}) AS negatives",
        )
        .groupBy("graph_id")
        .agg(
            *alias_expressions(
                sessions=metrics.ROWS, log_loss=metrics.LOG_LOSS, brier=metrics.BRIER
            )
        )
    )
    order_by = [f"round(log_loss, {GRAPH_LOSS_DECIMALS})", "graph_id"]
    ranked = with_running_totals(graphs.bounding(losses), [], order_by, position="1")
    return ranked.selectExpr(*losses.columns, "CAST(position AS INT) AS graph_rank")


def _state_rows(counts: Materialized, parents: Sequence[str], column: str) -> DataFrame:
    return counts.frame.selectExpr(
        column, stack_feature_states(counts.frame.schema, parents)
    )


def _combination_count_expr(parents: Sequence[str], agg_template: str) -> str:
    """Build SQL multiplying the parents' state counts, each an ``agg_template`` over one row per ``feature`` state."""
    return " * ".join(
        [
            "1D",
            *(
                agg_template.format(f"IF(feature = {text(name)}, 1, 0)")
                for name in parents
            ),
        ]
    )
