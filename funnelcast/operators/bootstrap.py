"""Poisson bootstrap confidence intervals for AUROC and Brier score.

Giving each row a Poisson(1) weight approximates sampling with replacement and needs no coordination between
tasks. Each model's score histogram is split into chunks of consecutive scores. Each chunk is resampled
independently and reduced to four partial sums per resample, which Spark aggregates into the metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    join_identifiers,
    alias_expressions,
)
from funnelcast.operators.metrics import (
    AUROC,
    AUROC_OF_RUNS,
    BRIER,
    ROWS,
    with_cumulative_counts,
)
from funnelcast.plans.expansion import repartition_across_cores
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import materialize
from funnelcast.schema import SEED

NUM_RESAMPLES = 400
SCORES_PER_CHUNK = 8192

# Percentile intervals are unreliable, and therefore omitted, if either class has fewer rows than this.
MIN_CLASS_SIZE = 30

_RESAMPLE_SUMS_SCHEMA = "resample INT, positives BIGINT, negatives BIGINT, ordered_pairs DOUBLE, squared_error DOUBLE"


def metric_intervals(
    histogram: DataFrame,
    by: Sequence[str],
    confidence: float = 0.95,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
    scores_per_run: int = SCORES_PER_CHUNK,
) -> DataFrame:
    """Compute ``n``, the exact AUROC and Brier score, and their ``_low`` and ``_high`` confidence bounds per group.

    Chunking and sampling depend only on the data and the seed, so reruns and task retries are deterministic.
    """
    keys = quote_identifiers(by)
    scores = materialize(with_cumulative_counts(materialize(histogram), by))
    point_estimates = materialize(
        scores.frame.groupBy(*keys).agg(
            *alias_expressions(
                n=ROWS,
                auroc=AUROC,
                brier=BRIER,
                smaller_class="least(sum(positives), sum(negatives))",
            )
        )
    )
    eligible_groups = point_estimates.bounding(
        point_estimates.frame.where(f"smaller_class >= {MIN_CLASS_SIZE}").select(*keys)
    )
    chunks = (
        lookup_join(scores.frame, eligible_groups, by, "inner")
        .selectExpr(
            *keys,
            f"(point_no - 1) div {scores_per_run} AS run",
            "score",
            "positives",
            "negatives",
        )
        .selectExpr("*", f"xxhash64({join_identifiers([*by, 'run'])}, {seed}L) AS seed")
    )
    partial_sums = (
        repartition_across_cores(chunks, *by, "run")
        .groupBy(*keys, "run")
        .applyInPandas(
            _make_resampler([*by, "run"], num_resamples),
            f"{chunks.select(*keys, 'run').schema.toDDL()}, {_RESAMPLE_SUMS_SCHEMA}",
        )
    )
    percentiles = (
        f"array({double((1 - confidence) / 2)}, {double((1 + confidence) / 2)})"
    )
    intervals = (
        with_running_totals(
            materialize(partial_sums), [*by, "resample"], ["run"], tp="positives"
        )
        .groupBy(*keys, "resample")
        .agg(
            *alias_expressions(
                auroc=AUROC_OF_RUNS, brier=f"try_divide(sum(squared_error), {ROWS})"
            )
        )
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                auroc_ends=f"percentile(auroc, {percentiles})",
                brier_ends=f"percentile(brier, {percentiles})",
            )
        )
    )
    return lookup_join(
        point_estimates.frame, point_estimates.bounding(intervals), by
    ).selectExpr(
        *keys,
        "n",
        "auroc",
        "auroc_ends[0] AS auroc_low",
        "auroc_ends[1] AS auroc_high",
        "brier",
        "brier_ends[0] AS brier_low",
        "brier_ends[1] AS brier_high",
    )


def _make_resampler(
    key_names: Sequence[str], num_resamples: int
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def resample(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("score", ascending=False)
        score = chunk["score"].to_numpy()
        rng = np.random.default_rng(int(chunk["seed"].iloc[0]) % 2**64)
        # Poisson(1) weights of rows with the same score and label sum to a single Poisson(count) draw.
        positives = rng.poisson(
            chunk["positives"].to_numpy(), (num_resamples, len(chunk))
        )
        negatives = rng.poisson(
            chunk["negatives"].to_numpy(), (num_resamples, len(chunk))
        )
        return pd.DataFrame(
            {
                **dict(zip(key_names, key)),
                "resample": np.arange(num_resamples),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "ordered_pairs": (
                    negatives * (positives.cumsum(axis=1) - positives / 2)
                ).sum(axis=1),
                "squared_error": (
                    positives * (1 - score) ** 2 + negatives * score**2
                ).sum(axis=1),
            }
        )

    return resample
