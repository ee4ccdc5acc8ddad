"""Distributed isotonic calibration for any number of models at once.

The pool adjacent violators algorithm (PAVA) finds the least-squares non-decreasing fit by merging adjacent scores
whose positive rates do not increase. Merge order does not matter (Ayer et al., 1955), so score ranges are pooled
independently across the cluster and the few remaining blocks are merged in a second pass. MLlib's estimator is not
used because it fits one model per call and runs its final pass on a single machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from funnelcast.functions.sql import quote_identifiers, over, quote_identifier
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import Materialized, materialize

# Number of equal-width buckets over [0, 1]. The bucket is the equi-join key between scores and calibration segments.
SCORE_BUCKETS = 64


def fit_isotonic(histogram: Materialized, by: Sequence[str] = ()) -> DataFrame:
    """Fit an isotonic regression per group, returning blocks that map scores from ``low`` to ``high`` to ``fitted``."""
    keys = quote_identifiers(by)
    blocks = histogram.frame.selectExpr(
        *keys,
        "score AS low",
        "score AS high",
        "positives + negatives AS n",
        "positives",
    )
    pool_blocks = _make_block_pooler(by)
    if not histogram.small:
        range_partitioned = blocks.repartitionByRange(*keys, "low")
        blocks = range_partitioned.sortWithinPartitions(*keys, "low").mapInPandas(
            pool_blocks, blocks.schema
        )
    # Block rates are distinct fractions, so a range of n rows yields at most about n^(2/3) blocks.
    group_partitioned = blocks.repartition(*keys) if keys else blocks.repartition(1)
    pooled = group_partitioned.sortWithinPartitions(*keys, "low").mapInPandas(
        pool_blocks, blocks.schema
    )
    return pooled.selectExpr(*keys, "low", "high", "positives / n AS fitted")


def build_calibration_map(blocks: DataFrame, by: Sequence[str] = ()) -> Materialized:
    """Convert blocks to linear segments covering [0, 1], with one row per segment and overlapping score bucket.

    The map is constant within each block and beyond the outermost blocks, and interpolates linearly between blocks.
    """
    keys = quote_identifiers(by)
    window = over(by, "low")
    segments_expr = """array(
        struct(start AS _from, IF(next_low IS NULL, 2D, high) AS _to, fitted AS _at_from, fitted AS _at_to),
        struct(high AS _from, next_low AS _to, fitted AS _at_from, next_fitted AS _at_to)
    )"""
    return materialize(
        blocks.selectExpr(
            "*",
            f"IF(lag(low) {window} IS NULL, 0D, low) AS start",
            f"lead(low) {window} AS next_low",
            f"lead(fitted) {window} AS next_fitted",
        )
        .selectExpr(*keys, f"inline({segments_expr})")
        .where("_from < _to")
        .selectExpr(
            "*",
            f"explode(sequence({_score_bucket('_from')}, {_score_bucket('least(_to, 1D)')})) AS _bucket",
        )
    )


def apply_calibration(
    df: DataFrame,
    segments: Materialized,
    score_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the calibrated ``score_col`` probability, or null if the group has no calibration map."""
    score_expr = quote_identifier(score_col)
    bucketed = df.selectExpr("*", f"{_score_bucket(score_expr)} AS _bucket")
    joined = lookup_join(
        bucketed,
        segments,
        [*by, "_bucket"],
        where=f"{score_expr} >= _from AND {score_expr} < _to",
    )
    fraction_expr = f"({score_expr} - _from) / (_to - _from)"
    return joined.selectExpr(
        *quote_identifiers(df.columns),
        f"least(_at_from + (_at_to - _at_from) * ({fraction_expr}), _at_to) AS {quote_identifier(output_col)}",
    )


def _score_bucket(score_expr: str) -> str:
    return f"floor({score_expr} * {SCORE_BUCKETS})"


def _make_block_pooler(
    by: Sequence[str],
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that runs PAVA on blocks sorted by group and score.

    Only one batch and one group's pooled blocks are held in memory at a time.
    """

    def pool_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            blocks = pd.concat([pending, batch], ignore_index=True)
            group_ids = (
                blocks.groupby(list(by), dropna=False).ngroup().to_numpy()
                if by
                else np.zeros(len(blocks))
            )
            first_idx = np.arange(len(blocks))
            n = blocks["n"].to_numpy()
            positives = blocks["positives"].to_numpy()
            while not (
                is_boundary := (np.diff(positives / n) > 0)
                | (np.diff(group_ids[first_idx]) != 0)
            ).all():
                starts = np.flatnonzero(np.append(True, is_boundary))
                first_idx = first_idx[starts]
                n = np.add.reduceat(n, starts)
                positives = np.add.reduceat(positives, starts)
            last_idx = np.append(first_idx[1:], len(blocks)) - 1
            pooled = blocks.iloc[first_idx].assign(
                high=blocks["high"].to_numpy()[last_idx], n=n, positives=positives
            )
            in_last_group = group_ids[first_idx] == group_ids[-1]
            pending = pooled[in_last_group]
            yield pooled[~in_last_group]
        if pending is not None:
            yield pending

    return pool_blocks
