"""Test metrics, confidence intervals and calibration against worked examples and brute-force references."""

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression

from funnelcast.operators import metrics
from funnelcast.operators.bootstrap import metric_intervals
from funnelcast.operators.calibration import (
    apply_calibration,
    build_calibration_map,
    fit_isotonic,
)
from funnelcast.operators.comparison import compare_model_pairs
from funnelcast.plans.storage import materialize
from funnelcast.queries import evaluation, evaluation_sql, scoring
from funnelcast.sources.literals import literal_table
from funnelcast.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, physical_plan, run_sql
from tests.odd_data import read_rows

TIED_SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]


def predictions(spark, rows):
    return literal_table(spark, rows, "p_intent DOUBLE, y INT")


def extract_scores_and_labels(rows):
    labelled_rows = [row for row in rows if row["y"] in (0, 1)]
    return np.array([row["p_intent"] for row in labelled_rows]), np.array(
        [row["y"] for row in labelled_rows]
    )


@pytest.fixture(scope="module")
def models(data_dir):
    """Return predictions with a score in [0, 1], grouped by model ID."""
    valid_rows = [
        row
        for row in read_rows(data_dir, "past_predictions")
        if 0 <= np.float64(row["p_intent"]) <= 1
    ]
    return brute_force.group_rows(valid_rows, lambda row: row["model_id"])


def test_classification_report_matches_worked_example(spark):
    report = metrics.classification_report(
        metrics.score_histogram(predictions(spark, TIED_SCORES))
    )
    assert_same_rows(
        metrics.round_metrics(report),
        [(1, 2, 1, 2, 0.5, 0.5, 0.6667, 0.5714, 0.7222, 0.7556, 0.6567, 0.24)],
    )


def test_classification_report_handles_no_valid_predictions(spark):
    report = metrics.classification_report(
        metrics.score_histogram(predictions(spark, [(None, 1)]))
    )
    assert_same_rows(
        report, [(0, 0, 0, 0, None, 0.0, 0.0, 0.0, None, None, None, None)]
    )


def test_reliability_bins_handle_boundary_scores(spark):
    scores = [0.0, 0.1, 0.3, 0.6, 0.7, 0.95, 1.0]
    curve = metrics.reliability_bins(
        predictions(spark, [(score, 1) for score in scores])
    )
    assert_same_rows(
        curve.select("bin_no", "n"), [(0, 1), (1, 1), (2, 1), (5, 1), (6, 1), (9, 2)]
    )


def test_approx_ranking_metrics_are_within_tolerance_for_skewed_scores(
    spark, data_dir, models
):
    estimates = evaluation.approx_ranking_metrics(spark, data_dir).collect()
    labelled_model_ids = {
        model_id
        for model_id, rows in models.items()
        if extract_scores_and_labels(rows)[1].size
    }
    assert {row.model_id for row in estimates} == labelled_model_ids
    for row in estimates:
        scores, labels = extract_scores_and_labels(models[row.model_id])
        assert (row.n, row.positives) == (len(labels), labels.sum())
        assert row.approx_auroc == pytest.approx(
            brute_force.auroc(scores, labels), abs=0.005
        )
        assert row.approx_aupr == pytest.approx(
            brute_force.average_precision(scores, labels), abs=0.01
        )


def test_approx_ranking_metrics_use_single_pass_for_uniform_scores(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(6000)
    labels = (rng.random(6000) < scores**2).astype(int)
    estimate = metrics.estimate_ranking_metrics(
        predictions(spark, zip(scores, labels)), []
    )
    row = estimate.first()
    assert 0 < abs(row.approx_auroc - brute_force.auroc(scores, labels)) < 0.005
    assert (
        0 < abs(row.approx_aupr - brute_force.average_precision(scores, labels)) < 0.01
    )
    assert "Union" not in physical_plan(estimate)


def test_confidence_intervals_match_reference_bootstrap(spark, data_dir, models):
    histogram = metrics.score_histogram(
        read_table(spark, data_dir, "past_predictions"), ["model_id"]
    )
    small_chunk_intervals = metric_intervals(
        histogram, ["model_id"], scores_per_run=64
    ).collect()
    intervals = evaluation.bootstrap_metric_intervals(spark, data_dir).collect()
    assert_same_rows(
        metric_intervals(histogram.repartition(3), ["model_id"]), intervals
    )
    assert sum(row.auroc_low is not None for row in intervals) >= 4
    rng = np.random.default_rng(0)
    for row in intervals + small_chunk_intervals:
        scores, labels = extract_scores_and_labels(models[row.model_id])
        metric_fns = {
            "auroc": brute_force.auroc,
            "brier": lambda p, y: np.mean((p - y) ** 2),
        }
        for name, metric_fn in metric_fns.items():
            assert row[name] == pytest.approx(metric_fn(scores, labels))
            bounds = [row[f"{name}_low"], row[f"{name}_high"]]
            if min(labels.sum(), (1 - labels).sum()) < 30:
                assert bounds == [None, None]
                continue
            sample_indices = rng.integers(len(labels), size=(2000, len(labels)))
            low, high = np.quantile(
                [metric_fn(scores[idx], labels[idx]) for idx in sample_indices],
                [0.025, 0.975],
            )
            assert bounds == pytest.approx([low, high], abs=(high - low) / 6)


def test_calibration_matches_worked_example(spark):
    segments = build_calibration_map(
        fit_isotonic(
            materialize(metrics.score_histogram(predictions(spark, TIED_SCORES)))
        )
    )
    expected = [
        (0.0, 0.0),
        (0.1, 0.0),
        (0.2, 0.25),
        (0.3, 0.5),
        (0.8, 0.5),
        (0.85, 0.75),
        (1.0, 1.0),
        (None, None),
    ]
    scores = literal_table(spark, [(score,) for score, _ in expected], "raw DOUBLE")
    assert_same_rows(apply_calibration(scores, segments, "raw", "mapped"), expected)


def test_calibration_matches_mllib(spark, models):
    train_df = predictions(spark, zip(*extract_scores_and_labels(models[2])))
    mllib_model = IsotonicRegression(featuresCol="p_intent", labelCol="y").fit(train_df)
    segments = build_calibration_map(
        fit_isotonic(materialize(metrics.score_histogram(train_df)))
    )
    grid = spark.range(501).selectExpr("id / 500 AS p_intent")
    assert_same_rows(
        apply_calibration(grid, segments, "p_intent", "prediction"),
        mllib_model.transform(grid).collect(),
    )


def test_isotonic_fit_matches_reference_for_each_model(
    spark, data_dir, models, either_size
):
    expected = []
    for model_id, rows in models.items():
        scores, labels = extract_scores_and_labels(rows)
        for score, fitted in zip(*brute_force.isotonic_regression(scores, labels)):
            expected.append(
                (
                    model_id,
                    score,
                    (scores == score).sum(),
                    labels[scores == score].sum(),
                    fitted,
                )
            )
    assert_same_rows(evaluation.isotonic_fit(spark, data_dir), expected)


def test_isotonic_apply_interpolates_holdout_folds(spark, data_dir, models):
    expected = []
    for model_id, rows in models.items():
        scores, labels = extract_scores_and_labels(
            row for row in rows if brute_force.fold_of(row["session_id"]) == 0
        )
        knots = brute_force.isotonic_regression(scores, labels) if len(scores) else None
        for session_id, session_rows in brute_force.group_rows(
            rows, lambda row: row["session_id"]
        ).items():
            if brute_force.fold_of(session_id):
                raw_score = max(row["p_intent"] for row in session_rows)
                expected.append(
                    (
                        model_id,
                        session_id,
                        raw_score,
                        np.interp(raw_score, *knots) if knots else None,
                    )
                )
    assert any(row[3] is None for row in expected)
    assert_same_rows(evaluation.isotonic_apply(spark, data_dir), expected)


def test_blockwise_model_comparison_returns_each_pair_once(spark, data_dir):
    comparison_df = compare_model_pairs(
        read_table(spark, data_dir, "past_predictions"), models_per_block=2
    )
    assert_same_rows(
        comparison_df, run_sql(evaluation_sql.PAIRED_MODEL_COMPARISON, data_dir)
    )


def test_top_sessions_limit_is_applied_before_shuffle(spark, data_dir):
    assert "20, Partial" in physical_plan(
        scoring.top_sessions_per_shop(spark, data_dir)
    )
