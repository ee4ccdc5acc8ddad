"""Sparse conditional probability table (CPT) for intent given its parents.

When every parent is observed, the network's posterior is a single cell of this table, so jobs on complete sessions
need no further inference. Only combinations seen in training are stored; the full Cartesian product of parent
states is represented only by its size, ``q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.probability import bdeu, combination_count
from funnelcast.functions.sql import (
    all_not_null,
    double,
    quote_identifiers,
    alias_expressions,
    quote_identifier,
)
from funnelcast.operators.inference import with_scores
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import FUNNEL_PRIOR_WEIGHT, LABEL, SIGNALS


def count_labels(
    sessions_df: DataFrame,
    columns: Sequence[str] = SIGNALS,
    label: str = LABEL,
    **extra_aggs: str,
) -> DataFrame:
    """Group labelled sessions by ``columns`` and compute the count ``n``, ``positives`` and any extra aggregates."""
    return sessions_df.groupBy(*quote_identifiers(columns)).agg(
        *alias_expressions(
            n="count(*)", positives=f"sum({quote_identifier(label)})", **extra_aggs
        )
    )


def with_bdeu_estimate(
    counts: Materialized,
    parents: Sequence[str] = SIGNALS,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``q`` and the BDeu estimate ``p_intent`` to the output of ``count_labels``, per ``by`` group.

    Rows with a null parent are dropped from the result, but their non-null states still count towards ``q``.
    """
    combination_counts_df = counts.frame.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(q=combination_count(parents))
    )
    cells_df = lookup_join(
        counts.frame.where(all_not_null(parents)),
        counts.bounding(combination_counts_df),
        by,
    )
    return cells_df.selectExpr(
        "*", f"{bdeu('positives', 'n', 'q', double(prior_weight))} AS p_intent"
    )


def fit_intent_table(
    sessions_df: DataFrame,
    parents: Sequence[str] = SIGNALS,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit the intent table on labelled sessions.

    Returns one row per ``by`` group and observed parent combination, with ``n, positives, q, p_intent``.
    """
    return with_bdeu_estimate(
        materialize(count_labels(sessions_df, [*by, *parents])),
        parents,
        prior_weight,
        by,
    )


def score_held_out(
    split_df: DataFrame,
    parents: Sequence[str] = SIGNALS,
    prior_weight: float = FUNNEL_PRIOR_WEIGHT,
) -> DataFrame:
    """Fit on the training split and return the ``held_out`` sessions with ``p_intent``; unseen combinations get 0.5."""
    train_counts = materialize(count_labels(split_df.where("NOT held_out"), parents))
    intent_table_df = with_bdeu_estimate(train_counts, parents, prior_weight).select(
        *quote_identifiers(parents), "p_intent"
    )
    return with_scores(
        split_df.where("held_out"), train_counts.bounding(intent_table_df)
    )
