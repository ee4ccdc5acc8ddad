"""Queries to evaluate, calibrate and apply saved predictions, and to validate models on holdout sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.hashing import assign_fold
from funnelcast.functions.probability import predicted_class
from funnelcast.jobs.promotion import run_promotion
from funnelcast.jobs.reporting import write_metrics_table
from funnelcast.operators import metrics
from funnelcast.operators.bootstrap import metric_intervals
from funnelcast.operators.calibration import (
    apply_calibration,
    build_calibration_map,
    fit_isotonic,
)
from funnelcast.operators.comparison import compare_model_pairs
from funnelcast.operators.graphs import validate_graphs
from funnelcast.operators.replay import metrics_by_elapsed_time
from funnelcast.operators.selection import (
    session_scores,
    visitor_scores,
    select_weighted_sessions,
)
from funnelcast.operators.sessions import complete, filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.operators.validation import (
    backtest_weekly,
    cross_validate,
    rank_graphs,
    sweep_prior_weights,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.storage import materialize, unique_folder_path
from funnelcast.schema import KEY, LABEL, SIGNALS
from funnelcast.sources.artifacts import MODEL_KEYS, read_archived_tables
from funnelcast.sources.tables import read_table


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC, average precision and Brier score of each model's saved predictions."""
    return _write_metrics_report(
        metrics.probability_quality(_histogram(spark, data_dir), MODEL_KEYS),
        "probability-metrics",
    )


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and full classification report at a threshold of 0.5."""
    return _write_metrics_report(
        metrics.classification_report(_histogram(spark, data_dir), MODEL_KEYS),
        "classification-summary",
    )


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid predictions with their predicted class."""
    valid_predictions = metrics.usable_predictions(_read_predictions(spark, data_dir))
    return valid_predictions.selectExpr("*", f"{predicted_class('p_intent')} AS y_pred")


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score and observed purchase rate in ten equal-width score bins."""
    return metrics.reliability_bins(_read_predictions(spark, data_dir), MODEL_KEYS)


def calibration_error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly expected calibration error to detect when it needs recalibration."""
    return metrics.weekly_calibration(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "web_sessions"),
        MODEL_KEYS,
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, flagging the threshold that maximizes F1."""
    return metrics.threshold_points(_histogram(spark, data_dir), MODEL_KEYS)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking and calibration metrics by traffic source, device and shop."""
    sessions = read_table(spark, data_dir, "web_sessions")
    dimensions = ["traffic_source", "device", "shop_id"]
    return metrics.segment_metrics(
        _read_predictions(spark, data_dir), sessions, dimensions, MODEL_KEYS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUROC (within 0.005) and average precision (within 0.01) without sorting scores."""
    return metrics.estimate_ranking_metrics(
        _read_predictions(spark, data_dir), MODEL_KEYS
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUROC and Brier score with 95% bootstrap confidence intervals."""
    return metric_intervals(_histogram(spark, data_dir), MODEL_KEYS)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the sessions scored by both."""
    return compare_model_pairs(_read_predictions(spark, data_dir))


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per model and return the fitted purchase rate for each distinct score."""
    histogram = materialize(_histogram(spark, data_dir))
    calibration_map = build_calibration_map(
        fit_isotonic(histogram, MODEL_KEYS), MODEL_KEYS
    )
    scores = histogram.frame.selectExpr(
        *MODEL_KEYS, "score", "positives + negatives AS n", "positives"
    )
    return apply_calibration(scores, calibration_map, "score", "fitted", MODEL_KEYS)


def isotonic_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration on one fold of each model's sessions and apply it to the other four."""
    predictions = _read_predictions(spark, data_dir)
    histogram = materialize(
        metrics.score_histogram(predictions.where(f"{assign_fold()} = 0"), MODEL_KEYS)
    )
    calibration_map = build_calibration_map(
        fit_isotonic(histogram, MODEL_KEYS), MODEL_KEYS
    )
    holdout_scores = session_scores(
        predictions.where(f"{assign_fold()} != 0"), MODEL_KEYS
    ).withColumnRenamed("p_intent", "p_raw")
    return apply_calibration(
        holdout_scores, calibration_map, "p_raw", "p_calibrated", MODEL_KEYS
    )


def select_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's high-intent sessions and weight them by score for pricing."""
    return select_weighted_sessions(_read_predictions(spark, data_dir), MODEL_KEYS)


def visitor_intent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's session scores by visitor to support visitor-level selection."""
    return visitor_scores(
        _read_predictions(spark, data_dir),
        read_table(spark, data_dir, "web_sessions"),
        MODEL_KEYS,
    )


def prior_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout losses across five prior weights to tune the intent table's smoothing."""
    return sweep_prior_weights(
        assign_holdout(
            _read_complete_sessions(spark, data_dir).select(KEY, *SIGNALS, LABEL)
        )
    )


def cross_validate_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the intent table and return per-fold metrics."""
    return cross_validate(_read_complete_sessions(spark, data_dir))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a table fitted only on previously loaded data."""
    return backtest_weekly(_read_complete_sessions(spark, data_dir))


def compare_supplied_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the valid proposed graphs by how well they predict intent on holdout sessions."""
    split, graphs = run_concurrently(
        spark,
        lambda: assign_holdout(
            filter_labelled(read_table(spark, data_dir, "web_sessions")).select(
                KEY, *SIGNALS, LABEL
            )
        ),
        lambda: validate_graphs(read_table(spark, data_dir, "network_edges")),
    )
    return rank_graphs(split, graphs)


def decision_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's live scores by time since session start to show how early they are actionable."""
    messages, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("session_feed", "session_outcomes")
    )
    return metrics_by_elapsed_time(
        messages, outcomes, read_archived_tables(spark, data_dir)
    )


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model with a retrained intent table on that model's live sessions and publish the better one."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("web_sessions", "session_feed", "session_outcomes")
    )
    return run_promotion(
        *inputs,
        read_archived_tables(spark, data_dir),
        unique_folder_path(spark, "promotion"),
    ).drop("serving")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_histogram(_read_predictions(spark, data_dir), MODEL_KEYS)


def _read_complete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(read_table(spark, data_dir, "web_sessions"))


def _write_metrics_report(metrics_df: DataFrame, report_name: str) -> DataFrame:
    return write_metrics_table(
        metrics_df,
        f"{unique_folder_path(metrics_df.sparkSession, report_name)}/metrics.csv",
    )
