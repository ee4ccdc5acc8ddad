"""Evaluation metrics for predicted probabilities, grouped by any number of models or segments.

Predictions have a score ``p_intent`` and a label ``y``. Exact metrics are computed from a histogram that counts
``positives`` and ``negatives`` per group and distinct ``score``. Metrics that are undefined because a class is
absent are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from funnelcast.functions.probability import (
    round_for_comparison,
    log_loss,
    predicted_class,
    squared_error,
)
from funnelcast.functions.sql import (
    double,
    quote_identifiers,
    alias_expressions,
    over,
    quote_identifier,
)
from funnelcast.functions.states import stack_rows, to_state_string
from funnelcast.plans.bands import BAND_COLUMNS, UNCUT, repartition_by_bands
from funnelcast.plans.joins import lookup_join, salted_join
from funnelcast.plans.ordering import CUMULATIVE_FRAME, with_running_totals
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.schema import DECISION_THRESHOLD, KEY

REPORTED_DECIMALS = 4
RELIABILITY_BINS = 10

# Bin count and guaranteed error bounds for approximate ranking metrics.
ESTIMATE_BINS = 4096
AUROC_TOLERANCE = 0.005
AUPR_TOLERANCE = 0.01

VALID_SCORE = "p_intent BETWEEN 0 AND 1"
USABLE = f"y IN (0, 1) AND {VALID_SCORE}"

# Histogram aggregates. The last two also require ``tp`` and ``fp`` from ``with_cumulative_counts``.
ROWS = "sum(positives + negatives)"
MEAN_SCORE = f"try_divide(sum((positives + negatives) * score), {ROWS})"
POSITIVE_RATE = f"try_divide(sum(positives), {ROWS})"
BRIER = f"try_divide(sum({squared_error('score', 'positives', 'negatives')}), {ROWS})"
LOG_LOSS = f"try_divide(sum({log_loss('score', 'positives', 'negatives')}), {ROWS})"
AUROC = "try_divide(sum(negatives * (tp - positives / 2)), 1D * sum(positives) * sum(negatives))"
AVERAGE_PRECISION = "try_divide(sum(positives * (tp / (tp + fp))), sum(positives))"

# AUROC from partial aggregates of contiguous score ranges in descending order, each with its own ``ordered_pairs``.
# Each negative also ranks below every positive in the preceding ranges.
AUROC_OF_RUNS = "try_divide(sum(ordered_pairs + 1D * negatives * (tp - positives)), 1D * sum(positives) * sum(negatives))"


def usable_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a 0/1 label and a score in [0, 1], which excludes NaN."""
    return predictions.where(USABLE)


def score_histogram(
    predictions: DataFrame, by: Sequence[str] = (), score: str = "p_intent"
) -> DataFrame:
    """Count valid positives and negatives per group and distinct value of the ``score`` expression."""
    return (
        usable_predictions(predictions)
        .groupBy(*quote_identifiers(by), *alias_expressions(score=score))
        .agg(
            *alias_expressions(positives="count_if(y = 1)", negatives="count_if(y = 0)")
        )
    )


def histogram_from_counts(
    counts: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Build a score histogram, plus any extra aggregates, from newly scored ``n`` and ``positives`` counts."""
    return counts.groupBy(
        *quote_identifiers(by),
        *alias_expressions(score=round_for_comparison("p_intent")),
    ).agg(
        *alias_expressions(
            positives="sum(positives)", negatives="sum(n - positives)", **extra_aggs
        )
    )


def with_cumulative_counts(
    histogram: Materialized, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``point_no`` and cumulative ``tp`` and ``fp`` counts in descending score order."""
    return with_running_totals(
        histogram, by, ["-score"], point_no="1", tp="positives", fp="negatives"
    )


def summarize_histogram(
    histogram: DataFrame, by: Sequence[str], **metrics: str
) -> DataFrame:
    """Compute the named aggregates per group over the output of ``with_cumulative_counts``."""
    return (
        with_cumulative_counts(materialize(histogram), by)
        .groupBy(*quote_identifiers(by))
        .agg(*alias_expressions(**metrics))
    )


def probability_quality(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``positives``, AUROC (ties count half), step-wise average precision and Brier score per group."""
    return summarize_histogram(
        histogram,
        by,
        n=ROWS,
        positives="sum(positives)",
        auroc=AUROC,
        aupr=AVERAGE_PRECISION,
        brier=BRIER,
    )


def classification_report(
    histogram: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix at ``threshold``, classification metrics and score metrics per group.

    Precision, recall and F1 refer to the positive class and are 0 when undefined.
    """

    def confusion_count_expr(count_col: str, predicted: int) -> str:
        return f"coalesce(sum(IF({predicted_class('score', threshold)} = {predicted}, {count_col}, 0)), 0)"

    def safe_divide_expr(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    confusion_matrix = {
        "tn": confusion_count_expr("negatives", 0),
        "fp": confusion_count_expr("negatives", 1),
        "fn": confusion_count_expr("positives", 0),
        "tp": confusion_count_expr("positives", 1),
    }
    score_metrics = {
        "roc_auc": AUROC,
        "pr_auc": AVERAGE_PRECISION,
        "log_loss": LOG_LOSS,
        "brier": BRIER,
    }
    return summarize_histogram(
        histogram, by, **confusion_matrix, **score_metrics
    ).selectExpr(
        *quote_identifiers(by),
        *confusion_matrix,
        "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy",
        f"{safe_divide_expr('tp', 'tp + fp')} AS precision_score",
        f"{safe_divide_expr('tp', 'tp + fn')} AS recall",
        f"{safe_divide_expr('2 * tp', '2 * tp + fp + fn')} AS f1",
        *score_metrics,
    )


def round_metrics(metrics: DataFrame, decimals: int = REPORTED_DECIMALS) -> DataFrame:
    """Round all double columns half to even for reporting."""
    double_cols = {
        field.name for field in metrics.schema if isinstance(field.dataType, DoubleType)
    }
    return metrics.selectExpr(
        *(
            (
                f"bround({quote_identifier(name)}, {decimals}) AS {quote_identifier(name)}"
                if name in double_cols
                else quote_identifier(name)
            )
            for name in metrics.columns
        )
    )


def reliability_bins(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the mean score and observed positive rate per group and non-empty score bin.

    Bin edges are the doubles ``i * (1 / bins)``. Bins are left-closed; the last also includes its right edge.
    """
    width = 1 / bins
    bin_no = " + ".join(
        [
            "0",
            *(
                f"IF(p_intent >= {double(edge * width)}, 1, 0)"
                for edge in range(1, bins)
            ),
        ]
    )
    return (
        usable_predictions(predictions)
        .selectExpr(*quote_identifiers(by), "p_intent", "y", f"{bin_no} AS bin_no")
        .groupBy(*quote_identifiers(by), "bin_no")
        .agg(
            *alias_expressions(
                bin_left=f"bin_no * {double(width)}",
                bin_right=f"(bin_no + 1) * {double(width)}",
                n="count(*)",
                mean_pred="avg(p_intent)",
                emp_rate="avg(y)",
            )
        )
    )


def weekly_calibration(
    predictions: DataFrame, sessions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the expected calibration error ``ece`` per group and ``week_start`` (Monday of the session's start week).

    ECE is the absolute difference between mean score and observed rate, averaged over ``reliability_bins`` and
    weighted by bin size.
    """
    weeks = sessions.where("started_at IS NOT NULL").selectExpr(
        KEY, "trunc(date(started_at), 'week') AS week_start"
    )
    weekly_predictions = salted_join(usable_predictions(predictions), weeks, [KEY])
    bin_metrics = {
        "mean_pred": "mean_pred",
        "emp_rate": "emp_rate",
        "ece": "abs(mean_pred - emp_rate)",
    }
    return (
        reliability_bins(weekly_predictions, [*by, "week_start"])
        .groupBy(*quote_identifiers(by), "week_start")
        .agg(
            *alias_expressions(
                n="sum(n)",
                **{
                    name: f"sum(n * {expr}) / sum(n)"
                    for name, expr in bin_metrics.items()
                },
            )
        )
    )


def threshold_points(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute full ROC and precision-recall curves. ``is_best`` marks the highest threshold that maximizes F1."""
    scores = materialize(histogram)
    class_totals = scores.frame.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(_p="sum(positives)", _n="sum(negatives)")
    )
    curve = materialize(
        lookup_join(
            with_cumulative_counts(scores, by), scores.bounding(class_totals), by
        ).selectExpr(
            *quote_identifiers(by),
            "point_no",
            "score AS threshold",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision_score",
            "coalesce(try_divide(tp, _p), 0D) AS recall",
            "coalesce(try_divide(fp, _n), 0D) AS fp_rate",
            "2 * tp / (tp + fp + _p) AS f1",
        )
    )
    best_points = curve.frame.groupBy(*quote_identifiers(by)).agg(
        *alias_expressions(_best="max_by(point_no, struct(f1, threshold))")
    )
    return lookup_join(curve.frame, scores.bounding(best_points), by).selectExpr(
        *quote_identifiers(curve.frame.columns), "point_no = _best AS is_best"
    )


def segment_metrics(
    predictions: DataFrame,
    sessions: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ranking and calibration metrics per group, ``dimension`` (a session column) and ``segment`` (its value).

    Predictions are repartitioned before being exploded by dimension, then counted and ranked within each partition.
    Only the partial aggregates of groups that were split into score bands are shuffled again.
    """
    segment_exprs = {
        name: to_state_string(sessions.schema[name]) for name in dimensions
    }
    valid_predictions = usable_predictions(predictions)
    joined = salted_join(
        valid_predictions, sessions.select(KEY, *quote_identifiers(dimensions)), [KEY]
    )
    segmented = (
        repartition_by_bands(
            joined,
            by,
            "p_intent",
            same_keys=valid_predictions,
            fan_out=len(segment_exprs),
        )
        .selectExpr(
            *quote_identifiers(by),
            *BAND_COLUMNS,
            "p_intent",
            "y",
            stack_rows(segment_exprs, "dimension", "segment"),
        )
        .where("segment IS NOT NULL")
    )
    group_keys = [*by, "dimension", "segment"]
    band_keys = [*group_keys, *BAND_COLUMNS]
    partial_stats = materialize(
        _partial_ranking_stats(score_histogram(segmented, band_keys), band_keys)
    ).frame
    merged_stats = _merge_ranking_stats(
        partial_stats.where(f"_band != {UNCUT}"), group_keys
    )
    return merged_stats.unionByName(
        partial_stats.where(f"_band = {UNCUT}").drop(*BAND_COLUMNS)
    ).selectExpr(
        *quote_identifiers(group_keys),
        "positives + negatives AS n",
        "score_sum / (positives + negatives) AS mean_pred",
        "positives / (positives + negatives) AS emp_rate",
        "error_sum / (positives + negatives) AS brier",
        "try_divide(ordered_pairs, 1D * positives * negatives) AS auroc",
    )


def _partial_ranking_stats(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ranking statistics for groups that each fit in one task.

    ``ordered_pairs`` counts pairs where a positive scores above a negative; ties count half. Totals are read from
    each group's last cumulative row, because an aggregation would hold a hash table in memory alongside the sort.
    """
    terms = {
        "positives": "positives",
        "negatives": "negatives",
        "score_sum": "(positives + negatives) * score",
        "error_sum": squared_error("score", "positives", "negatives"),
        "ordered_pairs": "negatives * (tp - positives / 2)",
    }
    cumulative_window = over(by, "score DESC", CUMULATIVE_FRAME)
    is_last = f"lead(score) {over(by, 'score DESC')} IS NULL"
    return (
        histogram.selectExpr(
            "*", f"sum(positives) {cumulative_window} AS tp", f"{is_last} AS _is_last"
        )
        .selectExpr(
            *quote_identifiers(by),
            "_is_last",
            *(
                f"sum({term}) {cumulative_window} AS {name}"
                for name, term in terms.items()
            ),
        )
        .where("_is_last")
        .drop("_is_last")
    )


def _merge_ranking_stats(partial_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's ``_partial_ranking_stats`` across bands. Pairs in a tied (single-score) band count half."""
    sum_exprs = {
        name: f"sum({name})"
        for name in ("positives", "negatives", "score_sum", "error_sum")
    }
    tied_aggs = alias_expressions(
        **sum_exprs, ordered_pairs="sum(positives) / 2 * sum(negatives)"
    )
    tied_bands = (
        partial_stats.where("_tied")
        .groupBy(*quote_identifiers(by), "_band")
        .agg(*tied_aggs)
    )
    bands = tied_bands.union(
        partial_stats.where("NOT _tied").select(*quote_identifiers(tied_bands.columns))
    ).withColumnRenamed("_band", "score")
    return summarize_histogram(
        bands,
        by,
        **sum_exprs,
        ordered_pairs="sum(ordered_pairs + 1D * negatives * (tp - positives))",
    )


def estimate_ranking_metrics(
    predictions: DataFrame, by: Sequence[str], bins: int = ESTIMATE_BINS
) -> DataFrame:
    """Estimate ``approx_auroc`` and ``approx_aupr`` per group, within tolerance, without sorting the scores.

    Scores are counted in fixed-width bins. Only the order within a bin is lost, so its best and worst cases bound
    the error. The few groups whose scores are too concentrated to meet the tolerance fall back to exact computation.
    """
    keys = quote_identifiers(by)
    window = over(by, "bin DESC", CUMULATIVE_FRAME)
    # In a bin with distinct scores, precision is lowest for the first positive ranked after all the bin's negatives,
    # and highest for the last positive ranked before them.
    min_precision = (
        "IF(tied, tp / (tp + fp), (tp - positives + 1) / (tp - positives + 1 + fp))"
    )
    max_precision = "IF(tied, tp / (tp + fp), try_divide(tp, tp + fp - negatives))"
    auroc_error = "try_divide(sum(IF(tied, 0D, positives / 2 * negatives)), 1D * sum(positives) * sum(negatives))"
    aupr_error = f"try_divide(sum(positives * ({max_precision} - {min_precision}) / 2), sum(positives))"
    estimates = materialize(
        usable_predictions(predictions)
        .groupBy(*keys, *alias_expressions(bin=f"floor(p_intent * {bins})"))
        .agg(
            *alias_expressions(
                positives="count_if(y = 1)",
                negatives="count_if(y = 0)",
                tied="min(p_intent) = max(p_intent)",
            )
        )
        .selectExpr(
            "*", f"sum(positives) {window} AS tp", f"sum(negatives) {window} AS fp"
        )
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                n=ROWS,
                positives="sum(positives)",
                approx_auroc=AUROC,
                approx_aupr=f"try_divide(sum(positives * ({max_precision} + {min_precision}) / 2), sum(positives))",
                too_rough=f"coalesce({auroc_error} >= {AUROC_TOLERANCE} OR {aupr_error} >= {AUPR_TOLERANCE}, false)",
            )
        ),
        rough_groups="count_if(too_rough)",
    )
    within_tolerance = estimates.frame.where("NOT too_rough").drop("too_rough")
    if not estimates.measures["rough_groups"]:
        return within_tolerance
    fallback_groups = estimates.bounding(
        estimates.frame.where("too_rough").select(*keys)
    )
    exact_metrics = probability_quality(
        score_histogram(lookup_join(predictions, fallback_groups, by, "inner"), by), by
    )
    return within_tolerance.union(exact_metrics.drop("brier"))
