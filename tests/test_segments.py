"""Segment metrics are exact for any score-band partitioning, and predictions are repartitioned only once."""

import random

import pytest

from funnelcast.operators import metrics
from funnelcast.plans import bands
from funnelcast.queries import evaluation, evaluation_sql
from funnelcast.sources.files import write_table
from funnelcast.sources.literals import literal_table
from tests.comparing import assert_same_rows, physical_plan, run_sql

PREDICTIONS_SCHEMA = "model_id BIGINT, session_id BIGINT, p_intent DOUBLE, y INT"
SESSIONS_SCHEMA = "session_id BIGINT, device STRING"


@pytest.fixture
def narrow_bands(monkeypatch, nothing_is_small):
    monkeypatch.setattr(bands, "MIN_TASK_ROWS", 1)


def test_segment_metrics_match_reference_sql_with_narrow_bands(
    spark, data_dir, narrow_bands
):
    expected = run_sql(evaluation_sql.METRICS_BY_SEGMENT, data_dir)
    assert_same_rows(evaluation.metrics_by_segment(spark, data_dir), expected)


@pytest.mark.parametrize("by", [["model_id"], []])
def test_edge_case_metrics_match_unbanded_histogram(spark, tmp_path, narrow_bands, by):
    # Synthetic data: null keys, a duplicate session, empty strings, invalid rows and ties, including 0.0 vs -0.0.
    rng = random.Random(3)
    session_rows = [
        (None, "tv"),
        (1, "tv"),
        *((key, rng.choice(["tv", "", None])) for key in range(300)),
    ]
    scores = [0.0, -0.0, 0.5, 0.5, 1.0, 1.5, float("nan"), None]
    rows = [
        (
            model_id,
            rng.choice([None, *range(310)]),
            rng.choice([rng.random(), rng.choice(scores)]),
            label,
        )
        for model_id in [1] * 300 + [None] * 100 + list(range(2, 40))
        for label in (0, 0, 1, 1, 2, None)
    ]
    predictions = write_table(
        literal_table(spark, rows + rows[:50], PREDICTIONS_SCHEMA), str(tmp_path)
    )
    sessions = literal_table(spark, session_rows, SESSIONS_SCHEMA)
    joined_df = predictions.join(
        sessions, predictions.session_id.eqNullSafe(sessions.session_id)
    )
    aggregations = {
        "n": metrics.ROWS,
        "mean_pred": metrics.MEAN_SCORE,
        "emp_rate": metrics.POSITIVE_RATE,
    }
    histogram = metrics.score_histogram(
        joined_df.where("device IS NOT NULL"), [*by, "device"]
    )
    expected_df = metrics.summarize_histogram(
        histogram,
        [*by, "device"],
        **aggregations,
        brier=metrics.BRIER,
        auroc=metrics.AUROC,
    )
    actual_df = metrics.segment_metrics(predictions, sessions, ["device"], by)
    assert_same_rows(actual_df.drop("dimension"), expected_df.collect())


def test_segment_metrics_are_empty_without_valid_predictions(spark):
    predictions = literal_table(spark, [(1, 1, None, 1)], PREDICTIONS_SCHEMA)
    sessions = literal_table(spark, [(1, "tv")], SESSIONS_SCHEMA)
    assert metrics.segment_metrics(
        predictions, sessions, ["device"], ["model_id"]
    ).isEmpty()


def test_predictions_are_not_shuffled_after_unpivoting_dimensions(
    spark, data_dir, monkeypatch
):
    plans = []
    original_materialize = metrics.materialize
    monkeypatch.setattr(
        metrics,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or original_materialize(df),
    )
    evaluation.metrics_by_segment(spark, data_dir)
    last_stage = plans[0][: plans[0].index("Exchange")]
    assert "Window" in last_stage and "Generate stack" in last_stage


def test_band_partitions_are_balanced_with_skewed_models_and_scores(
    spark, narrow_bands
):
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, 1) AS model_id",
        "IF(id % 3 = 0, 0.5D, 0.25D + id * 1e-12) AS p_intent",
    )
    repartitioned_df = bands.repartition_by_bands(
        df, ["model_id"], "p_intent", df, fan_out=3
    )
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 24_000 / 8
